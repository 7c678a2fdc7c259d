"""Yearly blend of signals, market regimes and weights across strategies: their laws, and slow but plain versions."""

import datetime as dt
from itertools import combinations, product

import numpy as np
import pytest
from conftest import weekdays

from factorlane.operators import allocation

# --- blend ------------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def market(spark):
    """Bars, ranked features and 20-session returns of 12 made-up tickers over 560 sessions."""
    rng, dates = np.random.default_rng(4), weekdays(560, dt.date(2022, 1, 3))
    tickers = [f"T{i:02}" for i in range(12)]
    price = np.exp(np.cumsum(rng.normal(0, 0.01, (560, 12)), axis=0))
    price[100:130, 3] = np.nan
    ahead = np.full_like(price, np.nan)
    ahead[:-20] = price[20:] / price[:-20] - 1
    rows, features = [], []
    for i, date in enumerate(dates):
        order = np.argsort(np.argsort(ahead[i])) + 1
        for j, ticker in enumerate(tickers):
            defined = not np.isnan(ahead[i, j])
            rows.append((date, ticker, *(None if np.isnan(v) else float(v) for v in (price[i, j], ahead[i, j]))))
            features.append(("noise", date, ticker, float(rng.integers(1, 13)) / 12))
            if defined:
                features.append(("oracle", date, ticker, float(order[j] / (~np.isnan(ahead[i])).sum())))
    table = spark.createDataFrame(rows, "date date, ticker string, close double, fwd_return double")
    return table, spark.createDataFrame(features, "factor string, date date, ticker string, signal double")


# --- regimes ----------------------------------------------------------------------------------


# --- weights ----------------------------------------------------------------------------------


def best_of_all_subsets(mean, cov, aversion):
    """The best weights among those that solve the problem on some set of strategies, tried one by one."""
    k, best, found = len(mean), -np.inf, None
    for n in range(1, k + 1):
        for at in map(list, combinations(range(k), n)):
            system = np.ones((n + 1, n + 1))
            system[:-1, :-1], system[-1, -1] = aversion * cov[np.ix_(at, at)], 0
            w = np.zeros(k)
            w[at] = np.linalg.solve(system, np.r_[mean[at], 1])[:-1]
            value = w @ mean - aversion / 2 * w @ cov @ w
            if w.min() > -1e-12 and value > best:
                best, found = value, w
    return found


def test_weights_of_random_strategies():
    rng = np.random.default_rng(6)
    for k in (1, 2, 3, 5, 6):
        for scale in (0.01, 1, 100):
            returns = rng.normal(size=(60, k)) @ rng.normal(size=(k, k)) * 0.01 + rng.normal(size=k) * 0.001 * scale
            mean, cov = returns.mean(axis=0), np.atleast_2d(np.cov(returns, rowvar=False))
            w = allocation.risk_parity(cov)
            assert w.min() > 0 and w.sum() == pytest.approx(1)
            assert w * (cov @ w) / (w @ cov @ w) == pytest.approx(np.full(k, 1 / k))
            assert allocation.risk_parity(cov * 49) == pytest.approx(w)
            assert allocation.mean_variance(mean, cov) == pytest.approx(best_of_all_subsets(mean, cov, 5.0), abs=1e-6)


def test_allocation_takes_part_only_with_a_full_span(spark):
    dates, rng = weekdays(12), np.random.default_rng(1)
    values = {name: rng.normal(0, 0.01, 12) for name in "abcd"}
    rows = [(n, d, float(v)) for n in "ab" for d, v in zip(dates, values[n])]
    rows += [("gap", d, float(v)) for d, v in list(zip(dates, values["c"]))[:3] + list(zip(dates, values["c"]))[4:]]
    rows += [("flat", d, 0.5) for d in dates]
    returns = spark.createDataFrame(rows, "factor string, date date, ls_return double")
    calendar = spark.createDataFrame([(d,) for d in dates], "date date")
    schedule = spark.createDataFrame([(dates[i],) for i in (2, 5, 11)], "rebalance_date date")
    out = allocation.factor_allocation(returns, calendar, schedule, span=6).collect()
    taking_part = {d: sorted({r["factor"] for r in out if r["rebalance_date"] == d}) for d in dates}
    assert taking_part[dates[2]] == [] and taking_part[dates[5]] == ["a", "b"] and taking_part[dates[11]] == ["a", "b", "gap"]
    for date, scheme in {(r["rebalance_date"], r["scheme"]) for r in out}:
        own = [r for r in out if (r["rebalance_date"], r["scheme"]) == (date, scheme)]
        assert sum(r["weight"] for r in own) == pytest.approx(1) and sum(r["risk_share"] for r in own) == pytest.approx(1)


def test_strategies_that_copy_each_other_get_no_weights(spark):
    dates = weekdays(8)
    rows = [(n, d, k * (i % 3) / 100) for n, k in (("a", 1.0), ("b", 2.0)) for i, d in enumerate(dates)]
    returns = spark.createDataFrame(rows, "factor string, date date, ls_return double")
    calendar = spark.createDataFrame([(d,) for d in dates], "date date")
    schedule = spark.createDataFrame([(dates[-1],)], "rebalance_date date")
    assert allocation.factor_allocation(returns, calendar, schedule, span=8).collect() == []
