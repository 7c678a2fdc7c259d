"""Jobs over a small made-up market, against the same figures worked out with pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from conftest import weekdays

from factorlane.plans import jobs
from factorlane.sources.tables import SCHEMAS

N, HORIZONS = 270, (1, 5, 10, 20, 60)
TICKERS = [f"T{i:02}" for i in range(14)]
YEAR = 252**0.5


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """The folder of tables, closes as a date by ticker table, and two caller signals likewise."""
    rng, dates = np.random.default_rng(12), weekdays(N, dt.date(2023, 3, 1))
    close = pd.DataFrame(100 * np.exp(np.cumsum(rng.normal(0, 0.02, (N, 14)), axis=0)), dates, TICKERS)
    close.iloc[50:53, 2] = np.nan  # a halt
    close.iloc[:40, 5] = np.nan  # listed late
    daily = close.pct_change(3, fill_method=None).shift(-3).fillna(0) + rng.normal(0, 0.05, (N, 14))  # knows something
    monthly = pd.DataFrame(rng.integers(0, 5, (N, 14)).astype(float), dates, TICKERS)
    monthly = monthly[[i % 20 == 0 or i + 1 == N or dates[i].month != dates[i + 1].month for i in range(N)]]
    volume = pd.DataFrame(rng.integers(1, 1000, (N, 14)).astype(float), dates, TICKERS)
    folder = str(tmp_path_factory.mktemp("market"))

    def cells(table):
        return [(d, t, float(v)) for d, row in table.iterrows() for t, v in row.items() if v == v]

    tables = {
        "universe": [(10 * i, t) for i, t in enumerate(reversed(TICKERS))],
        "prices": cells(close) + [(dates[0], "unlisted", 5.0)],
        "volumes": cells(volume),
        "signals": [(f, *c) for f, s in (("daily", daily), ("monthly", monthly)) for c in cells(s)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder, close, {"daily": daily, "monthly": monthly}


def ics(close, signal, horizon):
    """Spearman correlation of each session's signals and forward returns, where ten pairs and more exist."""
    ahead, out = close.shift(-horizon) / close - 1, {}
    for date, row in signal.iterrows():
        pairs = pd.DataFrame({"s": row, "r": ahead.loc[date]}).dropna().rank()
        enough = len(pairs) >= 10 and (pairs.nunique() > 1).all()
        out[date] = pairs["s"].corr(pairs["r"]) if enough else np.nan
    return pd.Series(out)


def buckets(close, signal):
    """{rebalance date: {ticker: bucket}} on each month's last session."""
    out = {}
    for date in {(d.year, d.month): d for d in close.index}.values():
        if date in signal.index:
            order = sorted((v, t) for t, v in signal.loc[date].items() if v == v)
            out[date] = {t: max(1, -(-r * 5 // (len(order) - 1))) for r, (_, t) in enumerate(order)}
    return out


def bucket_returns(close, formed, cost=0.001):
    """One row per session of a holding period, one column per bucket."""
    returns, starts, out = close.ffill().pct_change(fill_method=None), sorted(formed), {}
    for start, end in zip(starts, starts[1:]):
        held = [d for d in close.index if start < d <= end]
        for date in held:
            means = [returns.loc[date, [t for t, b in formed[start].items() if b == k]].mean() for k in range(1, 6)]
            out[date] = np.array(means) - cost * (date == held[0])
    return pd.DataFrame(out, index=range(1, 6)).T


def rows_of(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_universe_history_and_benchmark(spark, market):
    folder, close, _ = market
    assert [r["ticker"] for r in jobs.select_universe(spark, folder, 3).orderBy("position").collect()] == ["T13", "T12", "T11"]
    history = jobs.ticker_history(spark, folder, "T02").orderBy("date").collect()
    assert [(r["date"], r["close"]) for r in history] == list(close["T02"].dropna().items())
    (profile,) = jobs.universe_profile(spark, folder).collect()
    assert (profile["n_tickers"], profile["n_sessions"], profile["tickers"]) == (14, N, TICKERS)
    assert (profile["first_date"], profile["last_date"], profile["n_factors"]) == (close.index[0], close.index[-1], 10)
    mean = close.ffill().pct_change(fill_method=None).mean(axis=1).dropna()
    found = rows_of(jobs.equal_weight_benchmark(spark, folder), "date")
    assert [found[d,]["ret"] for d in mean.index] == pytest.approx(mean) and len(found) == N - 1
    assert [found[d,]["equity"] for d in mean.index] == pytest.approx((1 + mean).cumprod())


def test_information_coefficients(spark, market):
    folder, close, signals = market
    paired = rows_of(jobs.pair_signal_returns(spark, folder), "factor", "date", "ticker", "horizon")
    for factor, signal in signals.items():
        for h in HORIZONS:
            both = (close.shift(-h) / close - 1).loc[signal.index].where(signal.notna()).stack().dropna()
            assert {(d, t) for f, d, t, k in paired if (f, k) == (factor, h)} == set(both.index)
            assert [paired[factor, d, t, h]["fwd_return"] for d, t in both.index] == pytest.approx(both)
    decay = rows_of(jobs.ic_decay(spark, folder), "factor", "horizon")
    smooth, months = rows_of(jobs.rolling_ic(spark, folder), "factor", "date"), rows_of(jobs.monthly_ic(spark, folder), "factor", "year", "month")
    bins = rows_of(jobs.ic_histogram(spark, folder), "factor", "bin")
    for factor, signal in signals.items():
        for h in HORIZONS:
            assert decay[factor, h]["mean_ic"] == pytest.approx(ics(close, signal, h).mean())
        ic = ics(close, signal, 1).dropna()
        rolling = ic.rolling(21).mean()
        assert sum(f == factor for f, _ in smooth) == len(ic)
        assert all(smooth[factor, d]["rolling_ic"] == (None if v != v else pytest.approx(v)) for d, v in rolling.items())
        by_month = ic.groupby(ic.index.map(lambda d: 100 * d.year + d.month)).mean()
        assert {100 * y + m: r["mean_ic"] for (f, y, m), r in months.items() if f == factor} == pytest.approx(dict(by_month))
        own = {b: r["n"] for (f, b), r in bins.items() if f == factor}
        edges = np.floor((ic.round(12) + 1) / 0.05 + 1e-9).astype(int) + 1
        assert own == edges.clip(upper=40).value_counts().to_dict()


def test_portfolios_and_summary(spark, market):
    folder, close, signals = market
    holdings = rows_of(jobs.bucket_holdings(spark, folder), "factor", "date", "ticker")
    sharpes = rows_of(jobs.rolling_sharpe(spark, folder), "factor", "date")
    summary = rows_of(jobs.summary_table(spark, folder), "factor")
    for factor, signal in signals.items():
        formed = buckets(close, signal)
        starts = sorted(formed)
        want = {
            (factor, d, t): (start, b)
            for start, end in zip(starts, starts[1:]) for d in close.index if start < d <= end for t, b in formed[start].items()
        }
        assert {k: (r["rebalance_date"], r["bucket"]) for k, r in holdings.items() if k[0] == factor} == want
        spread = bucket_returns(close, formed).pipe(lambda x: x[5] - x[1])
        rolling = spread.rolling(63).mean() / spread.rolling(63).std() * YEAR
        assert all(sharpes[factor, d]["rolling_sharpe"] == (None if v != v else pytest.approx(v)) for d, v in rolling.items())
        ic, equity, row = ics(close, signal, 1), (1 + spread).cumprod(), summary[factor,]
        # the fifth with the highest signals, ties by ticker, is replaced in part at each rebalance
        tops = [{t for t, b in formed[d].items() if b == 5} for d in starts]
        exact = {
            "mean_ic": (ic.mean(), 4), "icir": (ic.mean() / ic.std() * YEAR, 3), "ic_positive_pct": (100 * (ic > 0).mean(), 1),
            "ls_sharpe": (spread.mean() / spread.std() * YEAR, 3),
            "ls_annual_return_pct": (100 * ((1 + spread.mean()) ** 252 - 1), 2),
            "max_drawdown_pct": (100 * (equity / equity.cummax() - 1).min(), 2),
            **{f"ic_{h}d": (ics(close, signal, h).mean(), 4) for h in (1, 5, 20, 60)},
        }
        for name, (value, digits) in exact.items():
            assert row[name] == pytest.approx(value, abs=0.51 * 10**-digits), (factor, name)
            assert round(row[name], digits) == row[name]
        assert all(len(t) == 3 for t in tops) and 0 < row["avg_turnover_pct"] <= 100
    by_icir = sorted(summary.values(), key=lambda r: -r["icir"])
    assert [r["row_order"] for r in by_icir] == [1, 2]
    for row in jobs.grade_factors(spark, folder).collect():
        figures = summary[row["factor"],]
        for name, strong in [("mean_ic", 0.04), ("ic_1d", 0.04), ("ic_5d", 0.04), ("ic_20d", 0.04), ("ic_60d", 0.04), ("ls_sharpe", 0.8)]:
            label = "strong" if figures[name] > strong else "negative" if figures[name] < 0 else "neutral"
            assert row[f"{name.removeprefix('ls_')}_grade"] == label
        assert row["ic_verdict"] == ("Good" if figures["mean_ic"] > 0.04 else "Weak")
        assert row["icir_verdict"] == ("Good" if figures["icir"] > 0.5 else "Weak")


def test_built_in_factors(spark, market):
    folder, close, _ = market
    change = close.diff()
    # each window is averaged by itself: a running sum would turn "no loss at all" into a tiny one
    up, down = (x.rolling(14).apply(np.mean, raw=True) for x in (change.clip(lower=0), -change.clip(upper=0)))
    rsi_rank = (100 - 100 / (1 + up / down.where(down > 0))).rank(axis=1, pct=True)
    price_rank = close.rank(axis=1, pct=True)

    def ema(x, span):  # a halt repeats the last value, whose weight fades meanwhile
        return x.ewm(span=span, adjust=False).mean()

    macd = ema(close, 12) - ema(close, 26)
    want = {
        "reversal": -close.ffill().pct_change(5, fill_method=None),
        "low_volatility": -YEAR * np.log(close).diff().rolling(20).std(),
        "macd": macd - ema(macd, 9),
        "rsi_divergence": -rsi_rank.rolling(20).corr(price_rank).replace([np.inf, -np.inf], np.nan),
    }
    found = jobs.factor_panel(spark, folder).where(f"factor in {tuple(want)}").toPandas()
    for factor, raw in want.items():
        own = found[found["factor"] == factor]
        for column, table in (("raw", raw), ("signal", raw.round(12).rank(axis=1, pct=True))):
            got = own.pivot(index="date", columns="ticker", values=column).reindex(index=raw.index, columns=raw.columns)
            pd.testing.assert_frame_equal(got, table, check_names=False, check_freq=False, atol=1e-6, obj=f"{factor} {column}")
