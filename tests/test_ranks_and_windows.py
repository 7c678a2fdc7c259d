import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlane.operators import timeseries as ts
from factorlane.operators.ic import forward_returns


def col(df, name, order="session"):
    return [r[name] for r in df.orderBy(order).collect()]


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_period_return_fill(make_panel):
    p = make_panel({"A": [100, None, 110]})
    filled = col(ts.with_period_return(p, 1, True), "ret")
    assert filled[0] is None and filled[1] == 0.0 and close_to(filled[2], 0.1)
    assert col(ts.with_period_return(p, 1, False), "ret") == [None, None, None]


def test_rolling_mean_needs_full_window(make_panel):
    p = make_panel({"A": [1, 3, None, 5, 7]})
    assert col(ts.with_rolling_stats(p, 2), "mean") == [None, 2.0, None, None, 6.0]


def test_rolling_corr_constant_side_is_null(make_panel):
    p = make_panel({"A": [1, 2, 3]}, {"A": [2, 2, 2]})
    out = p.withColumn("x", F.col("close")).select("session", ts.rolling_corr_col("x", "volume", 3).alias("c"))
    assert col(out, "c") == [None, None, None]


def test_rolling_corr_value(make_panel):
    p = make_panel({"A": [1, 2, 3, 4]}, {"A": [2, 4, 5, 9]})
    out = p.withColumn("x", F.col("close")).select("session", ts.rolling_corr_col("x", "volume", 4).alias("c"))
    import numpy as np

    assert close_to(col(out, "c")[-1], float(np.corrcoef([1, 2, 3, 4], [2, 4, 5, 9])[0, 1]), 1e-12)


def test_ema_seed_and_gap(make_panel):
    p = make_panel({"A": [10, 20, 30], "B": [10, None, 20]})
    out = ts.add_ema_columns(p, {"ema": 4})
    a = [r["ema"] for r in out.filter("ticker = 'A'").orderBy("session").collect()]
    b = [r["ema"] for r in out.filter("ticker = 'B'").orderBy("session").collect()]
    assert [round(x, 6) for x in a] == [10.0, 14.0, 20.4]
    assert [round(x, 6) for x in b] == [10.0, 10.0, 15.263158]


def test_ema_leading_gap_is_null(make_panel):
    p = make_panel({"A": [None, 10, 20]})
    out = ts.add_ema_columns(p, {"ema": 4})
    assert col(out, "ema")[0] is None


def test_running_sum_resumes(make_panel):
    p = make_panel({"A": [1, 1, 1]}, {"A": [1, None, 2]})
    out = p.select("session", ts.running_sum_col("volume").alias("t"))
    assert col(out, "t") == [1.0, None, 3.0]


def test_forward_returns_entry_lag(make_panel):
    p = make_panel({"A": [100, 110, 121, 110, 132, 165]})
    f0 = {(r["date"], r["horizon"]): r["fwd_return"] for r in forward_returns(p, None, 0).collect()}
    f1 = {(r["date"], r["horizon"]): r["fwd_return"] for r in forward_returns(p, None, 1).collect()}
    d0 = min(d for d, _ in f0)
    assert close_to(f0[(d0, 1)], 0.1) and close_to(f0[(d0, 5)], 0.65)
    assert close_to(f1[(d0, 1)], 0.0) and close_to(f1[(d0, 5)], 0.5)
    assert f0[(d0, 10)] is None


def test_price_changes_zero_close(make_panel):
    p = make_panel({"A": [10, 0, 5, 6]})
    out = ts.with_price_changes(p)
    assert col(out, "diff") == [None, -10.0, 5.0, 1.0]
    ld = col(out, "log_diff")
    assert ld[1] is None and ld[2] is None and close_to(ld[3], math.log(6 / 5))


@pytest.mark.parametrize("n", [1, 5, 7, 16])
def test_trailing_max_matches_brute_force(make_panel, n):
    import random

    rnd = random.Random(n)
    # gaps, repeated values, a ticker shorter than the window and an all-missing one
    closes = {
        "A": [None if rnd.random() < 0.1 else float(rnd.randint(1, 9)) for _ in range(60)],
        "B": [float(rnd.randint(1, 3)) for _ in range(60)],
        "C": [5.0] * min(n - 1, 3) or [5.0],
        "D": [None] * 10,
    }
    p = make_panel(closes)
    got = ts.with_trailing_max(p, "close", n, "hi")
    for t, vals in closes.items():
        want = [
            max(vals[i - n + 1 : i + 1]) if i >= n - 1 and None not in vals[i - n + 1 : i + 1] else None
            for i in range(len(vals))
        ]
        assert col(got.filter(F.col("ticker") == t), "hi") == want
        slow = p.filter(F.col("ticker") == t).withColumn("hi", ts.rolling_max(F.col("close"), n))
        assert col(slow, "hi") == want


def test_statistics_of_whole_series_equal_those_of_windows(spark, make_panel):
    rng = np.random.default_rng(3)
    x = [None if i in (9, 30) else float(v) for i, v in enumerate(rng.normal(size=50))]
    p = make_panel({"A": x, "B": x[:3] + [2.0] * 47}, {"A": list(rng.normal(size=50)), "B": x})
    made = {
        "m": (ts.series_mean(5), ("close",)), "s": (ts.series_std(5), ("close",)), "c": (ts.series_corr(5), ("close", "volume"))
    }
    got = sorted(map(tuple, ts.with_series(p, ["ticker", "date"], made).select("ticker", "date", *made).collect()), key=lambda r: r[:2])
    c = F.col("close")
    exact = p.select("ticker", "date", ts.rolling_mean(c, 5), ts.rolling_std(c, 5), ts.rolling_corr_col("close", "volume", 5))
    assert got == sorted(map(tuple, exact.collect()), key=lambda r: r[:2])
    assert sum(r[4] is not None for r in got) > 30
