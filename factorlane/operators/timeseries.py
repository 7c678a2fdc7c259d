"""Per-ticker time-series operators over the dense panel.

All windows are ``partitionBy("ticker").orderBy("date")``.  The panel is
already hash-partitioned by ticker, so these windows add no shuffle, and Spark
evaluates windows with the same specification in one pass.  A rolling result
needs a full window of defined values: each one is guarded by
``count(x) == n`` over the same frame.  All deviations are sample deviations.

Exponential averages, which are recursive, and the factors' rolling statistics run
on a ticker's whole history at a time (:func:`with_series`), on the panel's existing
ticker partitioning; one ticker's history is bounded by the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlane.functions.numeric import finite, ratio_minus_one, safe_div



def by_ticker() -> Window:
    """Each ticker's sessions in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def to_date() -> Window:
    """From the ticker's first session to the current one."""
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(n: int) -> Window:
    """The current session and the ``n - 1`` before it."""
    return by_ticker().rowsBetween(-(n - 1), Window.currentRow)


def full_window(x: Column, n: int) -> Column:
    """True where all ``n`` values of the trailing window are defined."""
    return F.count(x).over(trailing(n)) == F.lit(n)


def filled_close(close: Column | str = "close") -> Column:
    """Last finite close on or before the session (forward fill)."""
    c = F.col(close) if isinstance(close, str) else close
    return F.last(c, ignorenulls=True).over(to_date())


def period_return_col(k: int = 1, fill_gaps: bool = True, close: str = "close") -> Column:
    """``P[t] / P[t-k] - 1`` on (optionally forward-filled) closes.

    With gaps filled, a gap or a delisting yields 0 afterwards.  NULL when
    either close is missing, there is no session ``t-k``, or the ratio is not
    finite.
    """
    p = filled_close(close) if fill_gaps else F.col(close)
    return ratio_minus_one(p, F.lag(p, k).over(by_ticker()))


def with_period_return(panel: DataFrame, k: int = 1, fill_gaps: bool = True, name: str = "ret") -> DataFrame:
    if fill_gaps:
        panel = panel.withColumn("_filled", filled_close("close"))
        out = panel.withColumn(
            name, ratio_minus_one(F.col("_filled"), F.lag("_filled", k).over(by_ticker()))
        )
        return out.drop("_filled")
    return panel.withColumn(name, period_return_col(k, False))


def with_price_changes(panel: DataFrame) -> DataFrame:
    """Adds ``diff`` and ``log_diff``: one-session change of close and of
    ln(close), unfilled; NULL on a gap, the first session or a zero close."""
    prev = F.lag("close", 1).over(by_ticker())
    ln = F.when(F.col("close") > 0, F.log(F.col("close")))
    prev_ln = F.lag(ln, 1).over(by_ticker())
    return panel.withColumn("diff", F.col("close") - prev).withColumn(
        "log_diff",
        F.when((F.col("close") > 0) & (F.lag("close", 1).over(by_ticker()) > 0), ln - prev_ln),
    )


def rolling_mean(x: Column, n: int) -> Column:
    return F.when(full_window(x, n), F.avg(x).over(trailing(n)))


def rolling_std(x: Column, n: int) -> Column:
    return F.when(full_window(x, n), F.stddev_samp(x).over(trailing(n)))


def rolling_max(x: Column, n: int) -> Column:
    return F.when(full_window(x, n), F.max(x).over(trailing(n)))


def with_trailing_max(df: DataFrame, x: str, n: int, name: str) -> DataFrame:
    """Adds ``name``: the maximum of the ticker's last ``n`` values of ``x``,
    NULL unless all ``n`` are defined; the same values as :func:`rolling_max`.

    A sliding frame re-aggregates its ``n`` rows at every row, which for a
    year-long window is most of the cost of the factors.  Here the maximum over
    ``2k`` rows is the larger of two ``k``-row maxima ``k`` rows apart, so
    ``log2(n)`` passes of a one-row lag build it, each linear in the rows, and
    completeness compares running counts of missing values ``n`` rows apart.
    """
    w = by_ticker()
    v = F.col(x)
    out = (
        df.withColumn("_miss", F.sum(F.when(v.isNull(), 1).otherwise(0)).over(to_date()))
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_mx", v)
    )
    span = 1
    while 2 * span <= n:
        out = out.withColumn("_mx", F.greatest(F.col("_mx"), F.lag("_mx", span).over(w)))
        span *= 2
    if span < n:
        out = out.withColumn("_mx", F.greatest(F.col("_mx"), F.lag("_mx", n - span).over(w)))
    full = (F.col("_pos") >= F.lit(n)) & (
        F.col("_miss") == F.coalesce(F.lag("_miss", n).over(w), F.lit(0))
    )
    return out.withColumn(name, F.when(full, F.col("_mx"))).drop("_miss", "_pos", "_mx")


def with_rolling_stats(panel: DataFrame, n: int = 20, x: str = "close") -> DataFrame:
    """Adds trailing ``mean``, ``std`` and ``max`` of ``x`` over ``n`` sessions."""
    c = F.col(x)
    return (
        panel.withColumn("mean", rolling_mean(c, n))
        .withColumn("std", rolling_std(c, n))
        .withColumn("max", rolling_max(c, n))
    )


def rolling_corr_col(x: str, y: str, n: int) -> Column:
    """Trailing Pearson correlation of ``x`` and ``y`` over ``n`` sessions.

    NULL unless all ``n`` pairs are defined, and NULL when either side is
    constant over the frame (tested exactly with ``max == min`` so rounding
    residue never yields a spurious value).
    """
    w = trailing(n)
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    px = F.when(both, F.col(x))
    py = F.when(both, F.col(y))
    complete = F.count(px).over(w) == F.lit(n)
    varying = (F.max(px).over(w) != F.min(px).over(w)) & (F.max(py).over(w) != F.min(py).over(w))
    corr = safe_div(
        F.covar_samp(px, py).over(w),
        F.stddev_samp(px).over(w) * F.stddev_samp(py).over(w),
    )
    return F.when(complete & varying, corr)


def running_sum_col(x: str) -> Column:
    """Sum of the ticker's defined ``x`` up to the session; NULL where ``x`` is
    NULL, after which the sum resumes."""
    return F.when(F.col(x).isNotNull(), F.sum(x).over(to_date()))


# --- whole series of a ticker ---------------------------------------------------


def with_series(
    rows: DataFrame, keep: list[str], made: dict[str, tuple[Callable[..., np.ndarray], tuple[str, ...]]]
) -> DataFrame:
    """The columns ``keep`` and, for each entry ``name: (function, inputs)`` of ``made``, a column
    of what the function makes of the ticker's inputs in date order.  Missing values are NaN there.

    A sliding frame adds up its rows anew at every row, for each statistic.  Here a whole
    history, bounded by the calendar, goes through a few vector additions instead.
    """
    fields = [f for f in rows.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField(name, T.DoubleType()) for name in made])

    def per_ticker(history: pa.Table) -> pa.Table:
        history = history.sort_by("date")
        out = history.select([f.name for f in fields])
        with np.errstate(all="ignore"):
            for name, (function, inputs) in made.items():
                out = out.append_column(name, pa.array(function(*[history[c].to_numpy() for c in inputs]), from_pandas=True))
        return out

    inputs = {c for _, used in made.values() for c in used}
    slim = rows.select(*dict.fromkeys(["date", "ticker", *[f.name for f in fields], *sorted(inputs)]))
    return slim.groupBy("ticker").applyInArrow(per_ticker, schema)


def _frames(x: np.ndarray, n: int) -> list[np.ndarray]:
    """The first, second, ... value of every full window of ``n`` values."""
    return [x[i : len(x) - n + 1 + i] for i in range(n)] if len(x) >= n else [x[:0]] * n


def _aligned(values: np.ndarray, n: int, size: int) -> np.ndarray:
    return np.concatenate([np.full(min(n - 1, size), np.nan), values])


def series_mean(n: int) -> Callable[[np.ndarray], np.ndarray]:
    """:func:`rolling_mean` of a whole series."""
    return lambda x: _aligned(sum(_frames(x, n)) / n, n, len(x))


def _moments(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """Sample covariance in every full window, updated value by value as Spark does."""
    mean_x = mean_y = total = 0.0
    for i, (a, b) in enumerate(zip(_frames(x, n), _frames(y, n)), 1):
        dx, dy = a - mean_x, b - mean_y
        mean_x, mean_y = mean_x + dx / i, mean_y + dy / i
        total = total + dx * (b - mean_y)
    return total / (n - 1)


def _deviation(x: np.ndarray, n: int) -> np.ndarray:
    mean = total = 0.0
    for i, a in enumerate(_frames(x, n), 1):
        delta = a - mean
        mean = mean + delta / i
        total = total + delta * (delta - delta / i)
    return np.sqrt(total / (n - 1))


def series_std(n: int) -> Callable[[np.ndarray], np.ndarray]:
    """:func:`rolling_std` of a whole series."""
    return lambda x: _aligned(_deviation(x, n), n, len(x))


def series_corr(n: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """:func:`rolling_corr_col` of two whole series."""

    def corr(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        varying = np.ones(max(len(x) - n + 1, 0), bool)
        for v in (x, y):
            frames = _frames(v, n)
            varying &= np.maximum.reduce(frames) != np.minimum.reduce(frames)
        r = _moments(x, y, n) / (_deviation(x, n) * _deviation(y, n))
        return _aligned(np.where(varying, r, np.nan), n, len(x))

    return corr


# --- exponential moving averages ------------------------------------------------


def ewm(values: np.ndarray, span: float) -> np.ndarray:
    """Exponential average with ``a = 2 / (span + 1)``, seeded with the first
    defined value, no warm-up.  A gap repeats the last value; after ``g``
    missing values the next one is weighted with ``w = (1 - a) ** (g + 1)`` as
    ``(w * e_prev + a * x) / (w + a)``.  Leading missing values stay missing.
    This is pandas' ``adjust=False`` recursion, run in compiled code.
    """
    return pd.Series(values, dtype="float64").ewm(span=span, adjust=False).mean().to_numpy()


def series_macd(fast: int, slow: int, signal: int) -> Callable[[np.ndarray], np.ndarray]:
    """``m - ema(m, signal)`` with ``m = ema(close, fast) - ema(close, slow)``; 0 on the first close."""

    def macd(close: np.ndarray) -> np.ndarray:
        m = ewm(close, fast) - ewm(close, slow)
        return m - ewm(m, signal)

    return macd


def add_ema_columns(
    panel: DataFrame,
    spans: dict[str, int],
) -> DataFrame:
    """Adds exponential averages of close per ticker; ``spans`` maps an output
    column to a span.  The panel is already partitioned by ticker, so no shuffle is added.
    """
    made = {name: (partial(ewm, span=span), ("close",)) for name, span in spans.items()}
    out = with_series(panel, panel.columns, made)
    return out.select(*panel.columns, *[finite(name).alias(name) for name in spans])
