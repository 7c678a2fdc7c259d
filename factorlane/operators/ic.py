"""Information coefficient: how well a signal ranks next returns.

Forward returns come from the dense panel with ``lead`` over each ticker's
sessions.  The daily IC is the Spearman correlation of signal and forward
return *among the pairs present that day*: both sides are ranked after pairing
(average ranks of ties), then correlated.  Ranks are multiples of 0.5, so the
sums behind Pearson's formula are exact and the result does not depend on the
partitioning.

Plan shape: signals meet their forward returns in a join on ``(date, ticker)``;
one more shuffle brings each factor's pairs of a date together, and a task ranks and
correlates them for all horizons, so no task holds all signals of a busy date and
nothing but the ICs leaves it.  Every factor date that is a session
keeps a row per horizon, so warm-up dates show up as NULL ICs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.functions.numeric import annualised_ratio, finite, ratio_minus_one
from factorlane.functions.ranking import tie_ranks
from factorlane.operators.timeseries import by_ticker

DEFAULT_HORIZONS: tuple[int, ...] = (1, 5, 10, 20, 60)
MIN_PAIRS = 10
ROLLING_IC_WINDOW = 21
HISTOGRAM_BINS = 40


def horizons_with_defaults(horizons: Iterable[int] | None = None) -> list[int]:
    """The requested horizons plus the standard ones (1, 5, 10, 20, 60)."""
    return sorted(set(DEFAULT_HORIZONS) | set(horizons or ()))


def with_forward_returns(panel: DataFrame, horizons: Iterable[int], entry_lag: int = 0) -> DataFrame:
    """Adds one forward-return column ``h<h>`` per horizon."""
    hs, w = list(horizons), by_ticker()
    base = F.lead("close", entry_lag).over(w) if entry_lag else F.col("close")
    wide = panel.select("*", *[ratio_minus_one(F.lead("close", h).over(w), base).alias(f"h{h}") for h in hs])
    return wide.select(*panel.columns, *[finite(f"h{h}").alias(f"h{h}") for h in hs])


def forward_returns_wide(
    panel: DataFrame, horizons: Iterable[int] | None = None, entry_lag: int = 0
) -> DataFrame:
    """``(date, ticker, h<h>...)``: one forward-return column per horizon."""
    hs = horizons_with_defaults(horizons)
    return with_forward_returns(panel, hs, entry_lag).select("date", "ticker", *[f"h{h}" for h in hs])


def forward_returns(
    panel: DataFrame, horizons: Iterable[int] | None = None, entry_lag: int = 0
) -> DataFrame:
    """``(date, ticker, horizon, fwd_return)``: ``P[t+h] / P[t+entry_lag] - 1``
    on unfilled closes; NULL past the last session, on a missing close or a
    non-finite ratio.  ``entry_lag=1`` is the literal next-session timing under
    which the 1-session return is always 0."""
    hs = horizons_with_defaults(horizons)
    wide = forward_returns_wide(panel, hs, entry_lag)
    return wide.select(
        "date",
        "ticker",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(h).alias("horizon"), F.col(f"h{h}").alias("fwd_return"))
                    for h in hs
                ]
            )
        ),
    )


def pair_signal_returns(signals: DataFrame, fwd: DataFrame) -> DataFrame:
    """``(factor, date, ticker, horizon, signal, fwd_return)`` where both exist."""
    return signals.join(fwd.filter(F.col("fwd_return").isNotNull()), ["date", "ticker"]).select(
        "factor", "date", "ticker", "horizon", "signal", "fwd_return"
    )


def attach_forward_returns(signals: DataFrame, fwd_wide: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """``(factor, date, ticker, signal, h<h>...)``: each signal with its
    ticker's forward returns at every horizon (NULL where undefined or where
    the ticker has no panel row).

    Joined on ``(date, ticker)``, so a date on which every signal has a value, such
    as a month end, is spread over all tasks.
    """
    returns = fwd_wide.select("date", "ticker", *[f"h{h}" for h in horizons])
    return signals.select("date", "ticker", "factor", "signal").join(returns, ["date", "ticker"], "left")


def _rank_correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Correlation of the ranks of ``x`` and ``y``; None if one side is constant."""
    n, rx, ry = float(len(x)), tie_ranks(x), tie_ranks(y)
    sx, sy = rx.sum(), ry.sum()
    vx, vy = n * (rx * rx).sum() - sx * sx, n * (ry * ry).sum() - sy * sy
    return float((n * (rx * ry).sum() - sx * sy) / np.sqrt(vx * vy)) if vx > 0 and vy > 0 else None


def correlations_by_horizon(
    signal: np.ndarray, returns: dict[int, np.ndarray], min_pairs: int = MIN_PAIRS
) -> list[tuple[int, int, float | None]]:
    """``(horizon, n_pairs, ic)`` of one factor and session for each horizon of ``returns``."""
    found = []
    for h, later in returns.items():
        both = ~np.isnan(signal) & ~np.isnan(later)
        n = int(both.sum())
        found.append((h, n, _rank_correlation(signal[both], later[both]) if n >= max(min_pairs, 1) else None))
    return found


def ic_series(
    signals: DataFrame,
    fwd_wide: DataFrame,
    calendar: DataFrame,
    horizons: Iterable[int] | None = None,
    min_pairs: int = MIN_PAIRS,
    only: bool = False,
) -> DataFrame:
    """``(factor, horizon, date, n_pairs, ic)`` for every factor date that is a
    session and every horizon; ``ic`` is NULL under ``min_pairs`` pairs or with
    a constant side.  ``fwd_wide`` is :func:`forward_returns_wide` output.
    With ``only``, just the given horizons are evaluated (a horizon's IC does
    not depend on the others).

    The pairs of one horizon are the factor's tickers with a defined return at
    that horizon; ranks are taken among those pairs.
    """
    hs = sorted(set(horizons)) if only else horizons_with_defaults(horizons)

    def per_date(pairs: pa.Table) -> pa.Table:
        returns = {h: pairs[f"h{h}"].to_numpy() for h in hs}
        horizon, n_pairs, ic = zip(*correlations_by_horizon(pairs["signal"].to_numpy(), returns, min_pairs))
        return pa.table(
            {
                "factor": pa.array([pairs["factor"][0].as_py()] * len(hs), pairs["factor"].type),
                "horizon": pa.array(horizon, pa.int32()),
                "date": pa.array([pairs["date"][0].as_py()] * len(hs), pairs["date"].type),
                "n_pairs": pa.array(n_pairs, pa.int64()),
                "ic": pa.array(ic, pa.float64()),
            }
        )

    pairs = attach_forward_returns(signals, fwd_wide, hs).drop("ticker")  # less to move by factor and date
    ics = pairs.groupBy("factor", "date").applyInArrow(
        per_date, "factor string, horizon int, date date, n_pairs long, ic double"
    )
    return ics.join(F.broadcast(calendar.select("date")), "date", "left_semi").select(*ics.columns)


def ic_summary(ic: DataFrame, factors: DataFrame, horizon: int = 1) -> DataFrame:
    """Per factor of ``factors``: ``mean_ic``, ``ic_std``, ``icir`` (annualised
    mean over deviation, 0 unless the deviation is positive) and
    ``ic_positive`` (ICs above 0 over all rows, NULL ICs included)."""
    agg = (
        ic.filter(F.col("horizon") == horizon)
        .groupBy("factor")
        .agg(
            F.avg("ic").alias("mean_ic"),
            F.stddev_samp("ic").alias("ic_std"),
            (F.count(F.when(F.col("ic") > 0, 1)) / F.count(F.lit(1))).alias("ic_positive"),
        )
    )
    return factors.select("factor").join(agg, "factor", "left").select(
        "factor",
        "mean_ic",
        "ic_std",
        annualised_ratio(F.col("mean_ic"), F.col("ic_std")).alias("icir"),
        "ic_positive",
    )


def ic_decay(ic: DataFrame, factors: DataFrame, horizons: Iterable[int] | None = None) -> DataFrame:
    """``(factor, horizon, mean_ic)`` for every factor and horizon."""
    hs = horizons_with_defaults(horizons)
    grid = factors.select("factor", F.explode(F.array(*[F.lit(h) for h in hs])).alias("horizon"))
    means = ic.groupBy("factor", "horizon").agg(F.avg("ic").alias("mean_ic"))
    return grid.join(means, ["factor", "horizon"], "left").select("factor", "horizon", "mean_ic")


def ic_half_life(decay: DataFrame) -> DataFrame:
    """``(factor, mean_ic_1, first_half, half_life)`` from the rows of :func:`ic_decay`.

    ``first_half`` is the shortest horizon at which the mean IC is at most half its
    1-session value, ``half_life`` where a straight line from the horizon before it
    crosses one half.  Both are NULL if that never happens or the 1-session IC is
    missing or zero."""
    points = decay.groupBy("factor").agg(
        F.max(F.when(F.col("horizon") == 1, F.col("mean_ic"))).alias("mean_ic_1"),
        F.sort_array(F.collect_list(F.when(F.col("mean_ic").isNotNull(), F.struct("horizon", "mean_ic")))).alias("p"),
    )
    ratios = points.withColumn(
        "p",
        F.transform("p", lambda x: F.struct(x["horizon"].alias("h"), F.try_divide(x["mean_ic"], "mean_ic_1").alias("r"))),
    )
    crossed = ratios.withColumn("at", F.array_position(F.transform("p", lambda x: F.coalesce(x["r"] <= 0.5, F.lit(False))), True))
    after, before = F.get("p", F.col("at").cast("int") - 1), F.get("p", F.col("at").cast("int") - 2)
    line = before["h"] + (before["r"] - 0.5) / (before["r"] - after["r"]) * (after["h"] - before["h"])
    return crossed.select("factor", "mean_ic_1", after["h"].alias("first_half"), line.alias("half_life"))


def rolling_ic(ic: DataFrame, window: int = ROLLING_IC_WINDOW, horizon: int = 1) -> DataFrame:
    """``(factor, date, ic, rolling_ic)``: mean of the last ``window`` defined
    ICs, NULL until that many exist."""
    w = Window.partitionBy("factor").orderBy("date").rowsBetween(-(window - 1), 0)
    defined = ic.filter((F.col("horizon") == horizon) & F.col("ic").isNotNull())
    return defined.select(
        "factor",
        "date",
        "ic",
        F.when(F.count("ic").over(w) == window, F.avg("ic").over(w)).alias("rolling_ic"),
    )


def monthly_ic(ic: DataFrame, horizon: int = 1) -> DataFrame:
    """``(factor, year, month, mean_ic)`` over months with a defined IC."""
    return (
        ic.filter((F.col("horizon") == horizon) & F.col("ic").isNotNull())
        .groupBy("factor", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.avg("ic").alias("mean_ic"))
        .select("factor", F.col("year").cast("int"), F.col("month").cast("int"), "mean_ic")
    )


def ic_histogram(ic: DataFrame, bins: int = HISTOGRAM_BINS, horizon: int = 1) -> DataFrame:
    """``(factor, bin, n, mean_ic)``: defined ICs in ``bins`` equal bins on
    [-1, 1) (an IC of exactly 1 goes in the last bin), with the factor's mean."""
    defined = ic.filter((F.col("horizon") == horizon) & F.col("ic").isNotNull())
    b = F.least(F.floor((F.col("ic") + 1.0) * (bins / 2.0)) + 1, F.lit(bins))
    b = F.greatest(b, F.lit(1)).cast("int")
    counts = defined.groupBy("factor", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    means = defined.groupBy("factor").agg(F.avg("ic").alias("mean_ic"))
    return counts.join(means, "factor").select("factor", "bin", "n", "mean_ic")
