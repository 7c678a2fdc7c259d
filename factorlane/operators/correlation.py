"""Cross-factor rank correlation.

On each date where every factor has enough defined signals and enough tickers
are defined in all of them, each factor is ranked among *all* its defined
signals that date (before narrowing to the common tickers), and the Pearson
correlation of every pair of factors' ranks over the common tickers is taken.
The matrix is the mean over those dates.

Plan shape: ranks and per-factor counts are one window by ``(factor, date)``;
an aggregate by ``(date, ticker)`` puts a ticker's ranks into one array; and the
Pearson sums are a partial/final aggregate by date and block pair.  Factors are
taken in blocks of ``BLOCK``: each common row is repeated once per pair of blocks,
so the number of sum columns stays the same however many factors there are.
No pairs of rows are emitted.  Ranks are multiples of 0.5, so the sums
``n * S_ab - S_a * S_b`` are exact and the result does not depend on the
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlane.functions.ranking import average_rank

MIN_NAMES = 10
#: Factors whose pair sums are computed side by side.
BLOCK = 5


def factor_ranks(signals: DataFrame) -> DataFrame:
    """``(factor, date, ticker, rk, n_defined)``: average rank among the
    factor's defined signals that date, and how many there are."""
    whole = Window.partitionBy("factor", "date")
    return signals.filter(F.col("signal").isNotNull()).select(
        "factor",
        "date",
        "ticker",
        average_rank("signal", ["factor", "date"]).alias("rk"),
        F.count(F.lit(1)).over(whole).alias("n_defined"),
    )


def comparable_dates(signals: DataFrame, names: Sequence[str], min_names: int = MIN_NAMES) -> DataFrame:
    """``(date)``: where every factor in ``names`` has at least ``min_names`` defined signals.  Only
    counts are moved to find them; with a monthly factor, most dates need no ranks."""
    defined = signals.filter(F.col("signal").isNotNull() & F.col("factor").isin(list(names)))
    counts = defined.groupBy("factor", "date").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= F.lit(min_names))
    return counts.groupBy("date").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == F.lit(len(names))).select("date")


def _common_rows(signals: DataFrame, names: Sequence[str], min_names: int) -> DataFrame:
    """``(date, ticker, ranks)``: one row per ticker defined in every factor on a
    date where every factor has at least ``min_names`` defined signals;
    ``ranks[i]`` is the rank of ``names[i]`` among all its signals."""
    ranked = factor_ranks(signals.filter(F.col("factor").isin(list(names))))
    wide = ranked.groupBy("date", "ticker").agg(
        F.min("n_defined").alias("fewest"),
        *[F.max(F.when(F.col("factor") == F.lit(n), F.col("rk"))).alias(f"r{i}") for i, n in enumerate(names)],
    )
    ranks = F.array(*[f"r{i}" for i in range(len(names))])
    whole = (F.col("fewest") >= F.lit(min_names)) & ~F.exists(ranks, F.isnull)
    return wide.filter(whole).select("date", "ticker", ranks.alias("ranks"))


def common_universe(signals: DataFrame, names: Sequence[str], min_names: int = MIN_NAMES) -> DataFrame:
    """``(date, ticker, n_common)``: dates on which every factor in ``names``
    has at least ``min_names`` defined signals, restricted to tickers defined in
    all of them, keeping dates with at least ``min_names`` such tickers."""
    rows = _common_rows(signals, names, min_names)
    n_common = F.count(F.lit(1)).over(Window.partitionBy("date"))
    return (
        rows.select("date", "ticker", n_common.alias("n_common"))
        .filter(F.col("n_common") >= F.lit(min_names))
    )


def _pair_sums(rows: DataFrame, k: int) -> DataFrame:
    """``(date, a, b, n, s_a, s_b, s_aa, s_bb, s_ab)`` for every pair ``a <= b`` of
    ``k`` factors: the count of common tickers and the sums of ranks and products."""
    starts = range(0, k, BLOCK)
    blocks = F.array(*[F.struct(F.lit(a).alias("a0"), F.lit(b).alias("b0")) for a in starts for b in starts if a <= b])
    cells = range(min(k, BLOCK))
    x = [f"x{i}" for i in cells]
    y = [f"y{i}" for i in cells]
    paired = rows.select("date", "ranks", F.inline(blocks)).select(
        "date", "a0", "b0",
        *[F.get("ranks", F.col("a0") + i).alias(x[i]) for i in cells],
        *[F.get("ranks", F.col("b0") + i).alias(y[i]) for i in cells],
    )
    sums = [F.count(F.lit(1)).alias("n")]
    for c in x + y:
        sums += [F.sum(c).alias(f"s_{c}"), F.sum(F.col(c) * F.col(c)).alias(f"q_{c}")]
    sums += [F.sum(F.col(x[i]) * F.col(y[j])).alias(f"p{i}_{j}") for i in cells for j in cells]
    pairs = F.array(
        *[
            F.struct(
                (F.col("a0") + i).alias("a"), (F.col("b0") + j).alias("b"), "n",
                F.col(f"s_{x[i]}").alias("s_a"), F.col(f"s_{y[j]}").alias("s_b"),
                F.col(f"q_{x[i]}").alias("s_aa"), F.col(f"q_{y[j]}").alias("s_bb"),
                F.col(f"p{i}_{j}").alias("s_ab"),
            )
            for i in cells
            for j in cells
        ]
    )
    summed = paired.groupBy("date", "a0", "b0").agg(*sums)
    return summed.select("date", F.inline(pairs)).filter(f"a <= b and b < {k}")


def _rho() -> Column:
    """Pearson correlation of one pair's ranks from its per-date sums; NULL
    when either side is constant over the date's common tickers."""
    n = F.col("n").cast("double")
    cov = n * F.col("s_ab") - F.col("s_a") * F.col("s_b")
    var_a = n * F.col("s_aa") - F.col("s_a") * F.col("s_a")
    var_b = n * F.col("s_bb") - F.col("s_b") * F.col("s_b")
    return F.when((var_a > 0) & (var_b > 0), cov / F.sqrt(var_a * var_b))


def factor_correlation(
    signals: DataFrame, names: Sequence[str], min_names: int = MIN_NAMES, decimals: int = 3
) -> DataFrame:
    """``(factor_a, factor_b, n_dates, correlation)`` for every ordered pair of
    ``names``, diagonal included.  NULL for a pair whose correlation is
    undefined (a constant side) on any qualifying date; the identity matrix
    when no date qualifies."""
    names = list(names)
    signals = signals.join(F.broadcast(comparable_dates(signals, names, min_names)), "date", "left_semi")
    sums = _pair_sums(_common_rows(signals, names, min_names), len(names))
    pairs = sums.filter(F.col("n") >= F.lit(min_names)).select("a", "b", _rho().alias("rho"))
    listed = F.array(*[F.lit(n) for n in names])
    named = pairs.select(F.get(listed, "a").alias("factor_a"), F.get(listed, "b").alias("factor_b"), "rho")
    return mean_correlations(named, names, decimals)


def mean_correlations(pairs: DataFrame, names: Sequence[str], decimals: int = 3) -> DataFrame:
    """The matrix of :func:`factor_correlation` from each session's correlations ``(factor_a, factor_b,
    rho)``; of two factors, only the pair in the order of ``names`` is read."""
    agg = pairs.groupBy("factor_a", "factor_b").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count("rho").alias("n_defined"),
        F.avg("rho").alias("mean_rho"),
    )
    grid = pairs.sparkSession.createDataFrame(
        [(names[min(i, j)], names[max(i, j)], a, b) for i, a in enumerate(names) for j, b in enumerate(names)],
        "factor_a string, factor_b string, row_a string, row_b string",
    )
    out = grid.join(agg, ["factor_a", "factor_b"], "left")
    n_dates = F.coalesce("n_dates", F.lit(0)).cast("bigint")
    corr = (
        F.when(n_dates == 0, F.when(F.col("row_a") == F.col("row_b"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(F.col("n_defined") == F.col("n_dates"), F.bround("mean_rho", decimals) + F.lit(0.0))
    )
    return out.select(
        F.col("row_a").alias("factor_a"), F.col("row_b").alias("factor_b"), n_dates.alias("n_dates"), corr.alias("correlation")
    )
