import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import weekdays
from factorlane.operators import ic as ic_ops
from factorlane.operators import portfolios as pf
from factorlane.operators.correlation import factor_correlation


def wide(fwd):
    """Long (date, ticker, horizon, fwd_return) rows as one column per horizon."""
    hs = ic_ops.horizons_with_defaults()
    return fwd.groupBy("date", "ticker").pivot("horizon", hs).agg(F.first("fwd_return")).select(
        "date", "ticker", *[F.col(str(h)).alias(f"h{h}") for h in hs]
    )


def calendar_of(spark, dates):
    return spark.createDataFrame([(d, i + 1) for i, d in enumerate(dates)], "date date, session int")


def test_ic_spearman_example(spark):
    d = dt.date(2024, 1, 2)
    sig = spark.createDataFrame([("f", d, f"T{i}", float(i)) for i in range(1, 11)], "factor string, date date, ticker string, signal double")
    rets = [2, 1, 3, 4, 5, 6, 7, 8, 9, 10]
    fwd = spark.createDataFrame([(d, f"T{i}", 1, float(r)) for i, r in zip(range(1, 11), rets)], "date date, ticker string, horizon int, fwd_return double")
    cal = calendar_of(spark, [d])
    out = ic_ops.ic_series(sig, wide(fwd), cal, horizons=[1]).filter("horizon = 1").first()
    assert out["n_pairs"] == 10 and abs(out["ic"] - 0.987879) < 1e-6
    nine = ic_ops.ic_series(sig.filter("ticker != 'T10'"), wide(fwd), cal, [1]).filter("horizon = 1").first()
    assert nine["n_pairs"] == 9 and nine["ic"] is None
    flat = fwd.withColumn("fwd_return", F.lit(0.5))
    assert ic_ops.ic_series(sig, wide(flat), cal, [1]).filter("horizon = 1").first()["ic"] is None


def test_ic_keeps_dates_without_pairs(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    sig = spark.createDataFrame([("f", d1, "A", 1.0), ("f", d2, "Z", 1.0), ("f", dt.date(2024, 1, 6), "A", 1.0)],
                                "factor string, date date, ticker string, signal double")
    fwd = spark.createDataFrame([(d1, "A", 1, 0.1)], "date date, ticker string, horizon int, fwd_return double")
    out = ic_ops.ic_series(sig, wide(fwd), calendar_of(spark, [d1, d2]))
    # the Saturday signal date is not a session; both sessions keep a row per default horizon
    assert out.count() == 2 * 5
    assert out.filter("date = date'2024-01-03'").agg(F.max("n_pairs")).first()[0] == 0


def test_ic_summary_example(spark):
    ic = spark.createDataFrame([("f", 1, dt.date(2024, 1, i + 1), v) for i, v in enumerate([0.1, -0.1, 0.3, None])],
                               "factor string, horizon int, date date, ic double")
    factors = spark.createDataFrame([("f",), ("g",)], "factor string")
    rows = {r["factor"]: r for r in ic_ops.ic_summary(ic, factors).collect()}
    f = rows["f"]
    assert abs(f["mean_ic"] - 0.1) < 1e-12 and abs(f["icir"] - 7.937254) < 1e-6 and f["ic_positive"] == 0.5
    assert rows["g"]["mean_ic"] is None and rows["g"]["icir"] == 0.0


def test_rebalance_schedules(spark):
    days = [d for d in weekdays(200) if d <= dt.date(2024, 4, 30)]
    cal = calendar_of(spark, days)
    m_label = sorted(r[0] for r in pf.rebalance_schedule(cal, "month", "calendar_label").collect())
    m_last = sorted(r[0] for r in pf.rebalance_schedule(cal, "month", "last_session").collect())
    assert m_label == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 4, 30)]
    assert m_last == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 29), dt.date(2024, 4, 30)]
    assert pf.rebalance_schedule(cal, "week", "calendar_label").count() == 0
    w_last = sorted(r[0] for r in pf.rebalance_schedule(cal, "week", "last_session").collect())
    assert len(w_last) == 18 and w_last[-1] == dt.date(2024, 4, 30)
    assert sum(1 for d in w_last if d.weekday() == 4) == 17


def _signals(spark, d, values, tickers=None):
    tickers = tickers or [f"T{i:02d}" for i in range(len(values))]
    return spark.createDataFrame([("f", d, t, float(v)) for t, v in zip(tickers, values)],
                                 "factor string, date date, ticker string, signal double")


def test_bucket_sizes_and_top_set(spark):
    d = dt.date(2024, 1, 31)
    sched = spark.createDataFrame([(d,)], "rebalance_date date")
    sig = _signals(spark, d, range(12))
    b = [r["bucket"] for r in pf.quantile_buckets(sig, sched).orderBy("ticker").collect()]
    assert b == [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5]
    assert pf.top_holdings(sig, sched).count() == 2
    ties = _signals(spark, d, [1] * 10, list("ABCDEFGHIJ"))
    top_bucket = sorted(r["ticker"] for r in pf.quantile_buckets(ties, sched).filter("bucket = 5").collect())
    assert top_bucket == ["I", "J"]
    assert sorted(r["ticker"] for r in pf.top_holdings(ties, sched).collect()) == ["A", "B"]
    assert pf.quantile_buckets(_signals(spark, d, range(9)), sched).count() == 0


def test_bucket_returns_entry_cost(spark):
    days = weekdays(4)
    cal = calendar_of(spark, days)
    sched = spark.createDataFrame([(days[0],), (days[3],)], "rebalance_date date")
    periods = pf.holding_periods(cal, sched)
    assert sorted(r["date"] for r in periods.collect()) == days[1:]
    sig = _signals(spark, days[0], range(10))
    buckets = pf.quantile_buckets(sig, sched)
    top = [r["ticker"] for r in buckets.filter("bucket = 5").collect()]
    rets = [(days[1], top[0], 0.01), (days[1], top[1], 0.03)]
    daily = spark.createDataFrame(rets, "date date, ticker string, ret double")
    tickers = sig.select("ticker")
    br = pf.bucket_returns(buckets, periods, daily, tickers)
    got = {(r["bucket"], r["date"]): r["ret"] for r in br.collect()}
    assert abs(got[(5, days[1])] - 0.019) < 1e-12
    assert got[(1, days[1])] == 0.0 and got[(5, days[2])] == 0.0
    assert br.count() == 5 * 3
    ls = pf.long_short_returns(br).filter(F.col("date") == days[1]).first()["ls_return"]
    assert abs(ls - 0.019) < 1e-12


def test_equity_and_drawdown(spark):
    rows = [("f", "long_short", d, r) for d, r in zip(weekdays(3), [-0.5, 0.2, -0.25])]
    s = spark.createDataFrame(rows, "factor string, series string, date date, ret double")
    out = pf.drawdown(pf.equity_curve(s)).orderBy("date").collect()
    assert [round(r["equity"], 12) for r in out] == [0.5, 0.6, 0.45]
    assert [round(r["drawdown"], 12) for r in out] == [0.0, 0.0, -0.25]
    ls = s.select("factor", "date", F.col("ret").alias("ls_return"))
    factors = spark.createDataFrame([("f",), ("g",)], "factor string")
    dd = pf.drawdown(pf.equity_curve(s))
    md = {r["factor"]: r["max_drawdown"] for r in pf.max_drawdown(dd, factors).collect()}
    assert abs(md["f"] + 0.25) < 1e-12 and md["g"] is None
    perf = {r["factor"]: r for r in pf.long_short_performance(ls, factors).collect()}
    assert perf["g"]["n_days"] == 0 and perf["g"]["sharpe"] == 0.0 and perf["g"]["annual_return"] is None


def test_long_short_performance_example(spark):
    ls = spark.createDataFrame([("f", d, r) for d, r in zip(weekdays(3), [0.01, -0.01, 0.03])],
                               "factor string, date date, ls_return double")
    r = pf.long_short_performance(ls, spark.createDataFrame([("f",)], "factor string")).first()
    assert abs(r["sharpe"] - 7.937254) < 1e-6 and abs(r["annual_return"] - 11.274002) < 1e-6


def test_turnover_example(spark):
    days = weekdays(3)
    sets = [("A", "B"), ("B", "C"), ("B", "C")]
    rows = [("f", d, t, 2) for d, s in zip(days, sets) for t in s]
    top = spark.createDataFrame(rows, "factor string, rebalance_date date, ticker string, n_signals long")
    exits = pf.holding_exits(top).collect()
    assert [(r["ticker"], r["rebalance_date"]) for r in exits] == [("A", days[1])]
    factors = spark.createDataFrame([("f",), ("g",)], "factor string")
    t = {r["factor"]: r for r in pf.average_turnover(top, factors).collect()}
    assert t["f"]["n_transitions"] == 2 and abs(t["f"]["avg_turnover"] - 0.25) < 1e-12
    assert t["g"]["avg_turnover"] == 0.0


def test_factor_correlation_ranks_before_intersection(spark):
    d = dt.date(2024, 1, 2)
    rows = [("a", d, f"T{i:02d}", float(i)) for i in range(1, 12)]
    rows += [("b", d, f"T{i:02d}", float(i)) for i in range(1, 12) if i != 6]
    sig = spark.createDataFrame(rows, "factor string, date date, ticker string, signal double")
    out = {(r["factor_a"], r["factor_b"]): r for r in factor_correlation(sig, ["a", "b"]).collect()}
    assert out[("a", "b")]["correlation"] == 0.997 and out[("b", "a")]["correlation"] == 0.997
    assert out[("a", "a")]["correlation"] == 1.0 and out[("a", "b")]["n_dates"] == 1
    thin = sig.filter("ticker < 'T05'")
    ident = {(r["factor_a"], r["factor_b"]): r["correlation"] for r in factor_correlation(thin, ["a", "b"]).collect()}
    assert ident == {("a", "a"): 1.0, ("a", "b"): 0.0, ("b", "a"): 0.0, ("b", "b"): 1.0}


def test_correlation_of_many_factors_matches_pandas(spark):
    rng = np.random.default_rng(5)
    names, days = [f"f{i:02d}" for i in range(12)], [dt.date(2024, 1, d) for d in (2, 3, 4)]
    rows = []
    for day in days:
        for name in names:
            tickers = [f"T{i:02d}" for i in range(30) if rng.random() < 0.97]
            if day == days[2] and name == "f07":
                tickers = tickers[:9]  # too few: the date does not count
            rows += [(name, day, t, float(rng.integers(0, 12))) for t in tickers]
    ranks = pd.DataFrame(rows, columns=["factor", "date", "ticker", "signal"])
    ranks["rank"] = ranks.groupby(["factor", "date"])["signal"].rank()
    wide = ranks[ranks["date"] != days[2]].pivot(index=["date", "ticker"], columns="factor", values="rank").dropna()
    expected = sum(part.corr() for _, part in wide.groupby(level="date")) / 2
    sig = spark.createDataFrame(rows, "factor string, date date, ticker string, signal double")
    got = factor_correlation(sig, names).collect()
    assert len(got) == 144 and {r["n_dates"] for r in got} == {2}
    assert all(abs(r["correlation"] - expected.loc[r["factor_a"], r["factor_b"]]) <= 0.0005 + 1e-9 for r in got)
