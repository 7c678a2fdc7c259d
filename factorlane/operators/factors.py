"""The ten built-in price and volume factors.

Each factor computes a raw value per ticker and session from the dense panel
and is then ranked across tickers each session (average rank of ties divided by
the count of defined values), so a higher rank is more bullish.

Plan shape for :func:`factor_panel`: the panel arrives hash-partitioned by
ticker.  Spark's windows over a ticker's history give returns, changes and running
sums, and one pass over each whole history the rolling statistics, on that partitioning
without a shuffle.  The nine factors that need no more stay side by side in one row for
each ticker and session, so one shuffle by ``date`` of the panel's rows ranks them all;
only then do they become long rows.  RSI divergence moves ``(date, ticker, close, rsi)``
by ``date`` for its two cross-sectional ranks and back by ticker for its rolling
correlation, and is ranked in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlane.functions.numeric import SQRT_252, finite, ratio_minus_one, safe_div
from factorlane.functions.ranking import tie_ranks
from factorlane.operators.timeseries import (
    by_ticker,
    filled_close,
    series_corr,
    series_macd,
    series_mean,
    series_std,
    to_date,
    with_price_changes,
    with_series,
    with_trailing_max,
)

FACTOR_NAMES: tuple[str, ...] = (
    "momentum",
    "reversal",
    "low_volatility",
    "rsi",
    "rsi_divergence",
    "macd",
    "pvt",
    "amihud",
    "52w_high",
    "bollinger",
)
"""Built-in factor names, in their documented order."""


@dataclass(frozen=True)
class FactorParams:
    """Parameters of the built-in factors; the defaults are the research defaults."""

    momentum_long: int = 252
    momentum_skip: int = 21
    reversal_window: int = 5
    volatility_window: int = 20
    rsi_period: int = 14
    divergence_window: int = 20
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    amihud_window: int = 20
    high_window: int = 252
    bollinger_window: int = 20
    bollinger_n_std: float = 2.0


def _ret(k: int) -> Column:
    """k-session return on forward-filled closes (column ``_f``)."""
    return ratio_minus_one(F.col("_f"), F.lag("_f", k).over(by_ticker()))


def _with_gain_loss(panel: DataFrame) -> DataFrame:
    """Adds ``_gain`` and ``_loss``, the two directions of ``diff``."""
    d = F.col("diff")
    return panel.withColumn("_gain", F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))).withColumn(
        "_loss", F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))
    )


def _rsi() -> Column:
    """Relative strength from the mean gain and the mean loss."""
    return F.when(
        F.col("_mean_loss") != 0,
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_div("_mean_gain", "_mean_loss")),
    )


def _from_history(p: FactorParams) -> dict[str, Callable[[], Column]]:
    """Factors that need returns and running values only, as columns over the base panel
    (``_f``, ``_r1`` and, for the 52-week high, ``_high`` present)."""
    flow = F.col("_r1") * F.col("volume")
    return {
        "momentum": lambda: _ret(p.momentum_long) - _ret(p.momentum_skip),
        "reversal": lambda: F.lit(0.0) - _ret(p.reversal_window),
        "pvt": lambda: F.when(flow.isNotNull(), F.sum(flow).over(to_date())),
        "52w_high": lambda: safe_div(F.col("close"), F.col("_high")),
    }


def _rolling(p: FactorParams) -> dict[str, tuple[dict, Callable[[], Column]]]:
    """Factors of rolling statistics: the statistics, as :func:`with_series` makes them, and
    the factor's column over these."""
    gains = {"_mean_gain": (series_mean(p.rsi_period), ("_gain",)), "_mean_loss": (series_mean(p.rsi_period), ("_loss",))}
    n = p.bollinger_window
    return {
        "low_volatility": (
            {"_vol": (series_std(p.volatility_window), ("log_diff",))}, lambda: F.lit(-SQRT_252) * F.col("_vol")
        ),
        "rsi": (gains, _rsi),
        "macd": (
            {"_macd": (series_macd(p.macd_fast, p.macd_slow, p.macd_signal), ("close",))}, lambda: F.col("_macd")
        ),
        "amihud": ({"_impact": (series_mean(p.amihud_window), ("_per_dollar",))}, lambda: F.lit(0.0) - F.col("_impact")),
        "bollinger": (
            {"_mean": (series_mean(n), ("close",)), "_std": (series_std(n), ("close",))},
            lambda: _bollinger(F.col("_mean"), F.col("_std"), p.bollinger_n_std),
        ),
    }


def _bollinger(m: Column, s: Column, k: float) -> Column:
    return F.when(s > 0, safe_div(F.col("close") - (m - F.lit(k) * s), F.lit(2.0 * k) * s))


def with_base_columns(panel: DataFrame) -> DataFrame:
    """Adds the shared inputs of the factors: forward-filled close ``_f``, its
    one-session return ``_r1``, and the unfilled ``diff`` / ``log_diff``."""
    p = panel.withColumn("_f", filled_close("close"))
    p = p.withColumn("_r1", ratio_minus_one(F.col("_f"), F.lag("_f", 1).over(by_ticker())))
    return with_price_changes(p)


PER_TICKER_FACTORS = tuple(n for n in FACTOR_NAMES if n != "rsi_divergence")
"""Factors that depend on the ticker's own history alone."""


def per_ticker_raw(
    panel: DataFrame,
    names: Sequence[str] = PER_TICKER_FACTORS,
    params: FactorParams = FactorParams(),
    also: Sequence[str] = (),
) -> DataFrame:
    """``(date, ticker, <one raw column per factor>)`` for the factors that depend on the
    ticker's own history.  Non-finite raw values are NULL.  All of it runs on the panel's
    ticker partitioning without a shuffle.  The panel's columns ``also`` stay beside them."""
    names = [n for n in names if n in PER_TICKER_FACTORS]
    src = panel.select("date", "ticker", "session", "close", "volume", *also)
    if "52w_high" in names:
        src = with_trailing_max(src, "close", params.high_window, "_high")
    base = _with_gain_loss(with_base_columns(src)).withColumn(
        "_per_dollar", safe_div(F.abs(F.col("_r1")), F.col("close") * F.col("volume"))
    )
    own, rolling = _from_history(params), _rolling(params)
    wide = base.select("*", *[own[n]().alias(n) for n in names if n in own])
    made = {c: how for n in names if n in rolling for c, how in rolling[n][0].items()}
    if made:
        wide = with_series(wide, ["date", "ticker", "close", *also, *[n for n in names if n in own]], made)
    wide = wide.select("date", "ticker", *also, *[(rolling[n][1]() if n in rolling else F.col(n)).alias(n) for n in names])
    # clear non-finite values once, on materialised columns; adding 0.0 turns -0.0 into 0.0
    return wide.select("date", "ticker", *also, *[(finite(n) + F.lit(0.0)).alias(n) for n in names])


def with_session_ranks(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Adds ``rank_<name>`` for each column of ``names``: its percentile rank across the tickers of
    the date.  One task holds the tickers of a session, and sorts one column at a time."""

    def per_date(session: pa.Table) -> pa.Table:
        for name in names:
            ranks = tie_ranks(session[name].to_numpy())
            share = ranks / max(np.count_nonzero(~np.isnan(ranks)), 1)
            session = session.append_column(f"rank_{name}", pa.array(share, from_pandas=True))
        return session

    added = [T.StructField(f"rank_{name}", T.DoubleType()) for name in names]
    return rows.groupBy("date").applyInArrow(per_date, T.StructType([*rows.schema.fields, *added]))


def rsi_divergence_raw(panel: DataFrame, params: FactorParams = FactorParams()) -> DataFrame:
    """``(date, ticker, rsi_divergence)``: the negated trailing correlation of
    a ticker's cross-sectional RSI rank with its close rank."""
    changes = _with_gain_loss(with_price_changes(panel.select("date", "ticker", "close")))
    means = with_series(changes, ["date", "ticker", "close"], _rolling(params)["rsi"][0])
    slim = means.select("date", "ticker", "close", (finite(_rsi()) + F.lit(0.0)).alias("rsi"))
    ranked = with_session_ranks(slim, ["rsi", "close"])
    corr = {"corr": (series_corr(params.divergence_window), ("rank_rsi", "rank_close"))}
    out = with_series(ranked, ["date", "ticker"], corr)
    return out.select("date", "ticker", (finite(F.lit(0.0) - F.col("corr")) + F.lit(0.0)).alias("rsi_divergence"))


def raw_factors_wide(
    panel: DataFrame,
    names: Sequence[str] = FACTOR_NAMES,
    params: FactorParams = FactorParams(),
) -> DataFrame:
    """``(date, ticker, <one raw column per factor>)`` over the panel, one row
    per panel row.  Non-finite raw values are NULL.  For inspecting a few
    factors side by side; :func:`factor_panel` uses the long form."""
    wide = per_ticker_raw(panel, names, params)
    if "rsi_divergence" in names:
        wide = wide.join(rsi_divergence_raw(panel, params), ["date", "ticker"], "left")
    return wide.select("date", "ticker", *names)


def ranked_rows(sessions: DataFrame, names: Sequence[str], found: str | None = None) -> DataFrame:
    """``(factor, date, ticker, raw, signal)`` from the columns ``<name>`` and ``rank_<name>`` of each
    factor; rows without a raw value are left out.  With the prefix ``found``, another column
    ``found`` takes each factor's column of that prefix."""
    cells = [
        F.struct(
            F.lit(n).alias("factor"), F.col(n).alias("raw"), F.col(f"rank_{n}").alias("signal"),
            *([F.col(f"{found}{n}").alias("found")] if found else []),
        )
        for n in names
    ]
    long = sessions.select("date", "ticker", F.inline(F.array(*cells)))
    return long.filter(F.col("raw").isNotNull()).select(
        "factor", "date", "ticker", "raw", "signal", *(["found"] if found else [])
    )


def rank_long(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(factor, date, ticker, raw, signal)`` from one raw column per factor: ``signal`` is the
    percentile rank of ``raw`` across the date's tickers; rows without a raw value are left out."""
    return ranked_rows(with_session_ranks(wide, names), names)


def factor_panel(
    panel: DataFrame,
    names: Sequence[str] = FACTOR_NAMES,
    params: FactorParams = FactorParams(),
) -> DataFrame:
    """All requested built-in factors as one long table
    ``(factor, date, ticker, raw, signal)``, one row where raw is defined."""
    own = [n for n in names if n in PER_TICKER_FACTORS]
    parts = [rank_long(per_ticker_raw(panel, own, params), own)] if own else []
    if "rsi_divergence" in names:
        parts.append(rank_long(rsi_divergence_raw(panel, params), ["rsi_divergence"]))
    return reduce(DataFrame.unionByName, parts)


def single_factor(panel: DataFrame, name: str, params: FactorParams = FactorParams()) -> DataFrame:
    """One built-in factor as ``(date, ticker, raw, signal)``."""
    return factor_panel(panel, [name], params).select("date", "ticker", "raw", "signal")
