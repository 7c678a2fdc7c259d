"""Portfolio backtest, turnover cost, factor premia, window sweep and store audit."""

import datetime as dt
import random

import numpy as np
import pytest

from conftest import weekdays
from factorlane.operators import portfolios as pf
from factorlane.operators.backtest import portfolio_backtest


def test_backtest_equals_a_session_by_session_run(spark, make_panel):
    rng, n = random.Random(1), 40
    closes = {t: [rng.choice([None, 0.0, *[rng.uniform(5, 20) for _ in range(8)]]) for _ in range(n)] for t in "ABCDE"}
    closes["D"][:30] = [None] * 30
    dates, rate = weekdays(n), 15 / 10_000
    picks = {"f": {3: "AB", 10: "BCD", 25: "D", 33: "E"}, "g": {0: "AX", 33: "ABCDE"}}
    expected = {}
    for factor, chosen in picks.items():
        value, shares, cash = 1.0, {}, 1.0
        for i in range(min(chosen), n):
            price = {t: next((c for c in reversed(v[: i + 1]) if c), None) for t, v in closes.items()}
            value = cash + sum(k * price[t] for t, k in shares.items())
            traded = cost = 0.0
            if i in chosen:
                names = [t for t in chosen[i] if price.get(t)]
                old = {t: k * price[t] / value for t, k in shares.items()}
                traded = sum(abs((1 / len(names) if t in names else 0) - old.get(t, 0)) for t in {*names, *old})
                cost = value * traded * rate
                value -= cost
                shares, cash = {t: value / len(names) / price[t] for t in names}, 0.0 if names else value
            expected[factor, dates[i]] = (value, traded, cost, len(shares))
    top = spark.createDataFrame(
        [(f, dates[i], t) for f, c in picks.items() for i, names in c.items() for t in names],
        "factor string, rebalance_date date, ticker string",
    )
    bars = make_panel(closes)
    rows = portfolio_backtest(top, bars, bars.select("date").distinct()).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[2:] == pytest.approx(expected[r["factor"], r["date"]], abs=1e-12)


def test_backtest_moves_the_prices_once(spark, make_panel):
    bars = make_panel({t: [float(i) for i in range(1, 30)] for t in "ABC"})
    d = weekdays(29)
    top = spark.createDataFrame([("f", d[k], t) for k in (2, 9) for t in "AAB"], "factor string, rebalance_date date, ticker string")
    found = portfolio_backtest(top, bars, bars.select("date").distinct())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS price#") == 1
    # a name that is listed twice counts twice
    assert {r["n_names"] for r in found.collect()} == {3}
    none = portfolio_backtest(top.limit(0), bars, bars.select("date").distinct())
    assert none.count() == 0


def test_legs_pay_for_the_names_they_replace(spark):
    d = weekdays(4)
    legs = {d[0]: {2: "AB", 1: "YZ"}, d[2]: {2: "BC", 1: "YZ"}}
    buckets = spark.createDataFrame(
        [("f", day, t, b) for day, leg in legs.items() for b, names in leg.items() for t in names],
        "factor string, rebalance_date date, ticker string, bucket int",
    )
    periods = spark.createDataFrame(
        [(d[1], d[0], True), (d[2], d[0], False), (d[3], d[2], True)], "date date, rebalance_date date, first_day boolean"
    )
    spread = spark.createDataFrame([("f", day, 0.01) for day in d[1:]], "factor string, date date, ls_return double")
    rows = pf.turnover_cost(spread, buckets, periods, n_buckets=2).orderBy("date").collect()
    assert [(r["long_turnover"], r["short_turnover"]) for r in rows] == [(1, 1), (0, 0), (0.5, 0)]
    assert [r["net_return"] for r in rows] == pytest.approx([0.008, 0.01, 0.0095])
