from pyspark.sql import functions as F

from factorlane.operators import factors as fa


def last_raw(panel, name, params=fa.FactorParams(), ticker="A"):
    wide = fa.raw_factors_wide(panel, [name], params)
    rows = wide.filter(F.col("ticker") == ticker).orderBy("date").collect()
    return [r[name] for r in rows]


def test_momentum_is_difference_of_returns(make_panel):
    closes = [100.0] + [150.0] * 230 + [160.0] + [180.0] * 20 + [200.0]
    assert len(closes) == 253
    p = make_panel({"A": closes})
    raw = last_raw(p, "momentum")
    assert raw[251] is None
    assert abs(raw[252] - 0.75) < 1e-12


def test_rsi_simple_means(make_panel):
    params = fa.FactorParams(rsi_period=3)
    p = make_panel({"A": [10, 11, 13, 12], "B": [10, 11, 12, 13]})
    a = last_raw(p, "rsi", params, "A")
    b = last_raw(p, "rsi", params, "B")
    assert a[:3] == [None, None, None] and abs(a[3] - 75.0) < 1e-9
    assert b == [None, None, None, None]


def test_pvt_and_amihud(make_panel):
    p = make_panel({"A": [100, 110, 99]}, {"A": [5, 10, 20]})
    pvt = last_raw(p, "pvt")
    assert pvt[0] is None and abs(pvt[1] - 1.0) < 1e-12 and abs(pvt[2] + 1.0) < 1e-12
    am = last_raw(p, "amihud", fa.FactorParams(amihud_window=2))
    assert abs(am[2] - (-7.070707e-05)) < 1e-11
    p0 = make_panel({"A": [100, 110, 99]}, {"A": [5, 10, 0]})
    assert last_raw(p0, "amihud", fa.FactorParams(amihud_window=2))[2] is None


def test_bollinger(make_panel):
    params = fa.FactorParams(bollinger_window=3)
    p = make_panel({"A": [1, 2, 3], "B": [2, 2, 2]})
    assert abs(last_raw(p, "bollinger", params, "A")[2] - 0.75) < 1e-12
    assert last_raw(p, "bollinger", params, "B")[2] is None


def test_52w_high_needs_full_window(make_panel):
    p = make_panel({"A": [float(x) for x in range(1, 254)]})
    raw = last_raw(p, "52w_high")
    assert raw[250] is None and raw[251] == 1.0


def test_macd_zero_on_first_close(make_panel):
    p = make_panel({"A": [None, 10, 11, 12]})
    raw = last_raw(p, "macd")
    assert raw[0] is None and raw[1] == 0.0 and raw[2] is not None


def test_factor_panel_ranks_per_factor_and_date(make_panel):
    import random

    rnd = random.Random(3)
    p = make_panel({t: [10 + rnd.random() for _ in range(30)] for t in "ABCD"})
    long = fa.factor_panel(p, ["reversal", "bollinger"])
    bad = long.filter((F.col("signal") <= 0) | (F.col("signal") > 1)).count()
    assert bad == 0
    top = long.groupBy("factor", "date").agg(F.max("signal").alias("m")).filter(F.col("m") != 1.0).count()
    assert top == 0


def test_rsi_divergence_constant_rank_is_null(make_panel):
    # both tickers rise every day, so every rank stays constant: no correlation
    p = make_panel({"A": [10 + i for i in range(40)], "B": [100 + 2 * i for i in range(40)]})
    raw = fa.raw_factors_wide(p, ["rsi_divergence"]).agg(F.count("rsi_divergence")).first()[0]
    assert raw == 0
