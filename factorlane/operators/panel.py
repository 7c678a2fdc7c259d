"""The research panel: every kept ticker on every trading date.

Input tables are long ``(date, ticker, value)`` rows.  All time-series
operators count *sessions of the shared trading calendar*, not a ticker's own
observations, so the panel is made dense first: a ticker gets a row on every
trading date, with a NULL close where it has no price.

Plan shape.  The calendar is one row per trading date; its size is bounded by
the number of days in the history (at most 366 a year), not by the data, so it
is broadcast.  The dense grid is generated per ticker with ``sequence`` rather
than a cartesian join, then unioned with the price and volume rows and
hash-partitioned by ticker once.  The final aggregate by ``(ticker, session)``
and every later window by ticker reuse that partitioning, so building the panel
and computing all per-ticker time series costs one shuffle of the bars.

The number of partitions follows the number of listed tickers.  Left to adaptive
execution it would follow the shuffled bytes, and rows of the grid take next to none
there but as much memory as any other once they are aggregated and sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.functions.numeric import finite
from factorlane.session import partitions_for

MIN_HISTORY = 200
"""Closes a ticker needs over the whole history to enter the panel."""

TICKERS_PER_TASK = 250
"""Histories that one task builds and sorts: about 600,000 rows over ten years."""


def in_universe(rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows whose ticker is listed in ``universe`` (exact, case-sensitive)."""
    return rows.join(universe.select("ticker"), "ticker", "left_semi")


def select_universe(universe: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` listed symbols with the smallest position (all if fewer)."""
    return universe.select("position", "ticker").orderBy("position").limit(n)


def ticker_history(prices: DataFrame, ticker: str) -> DataFrame:
    """One ticker's stored rows whose close is a finite number.

    The ticker filter reaches the Parquet scan as a pushed predicate.
    """
    return (
        prices.filter(F.col("ticker") == F.lit(ticker))
        .select("date", finite("close").alias("close"))
        .filter(F.col("close").isNotNull())
    )


def min_history_filter(
    prices: DataFrame, universe: DataFrame, min_closes: int = MIN_HISTORY
) -> DataFrame:
    """Per listed ticker with stored rows: its count of finite closes and
    whether that reaches ``min_closes``.  Partial aggregation runs before the
    shuffle, so only one row per ticker and task moves."""
    return (
        in_universe(prices, universe)
        .groupBy("ticker")
        .agg(F.count(finite("close")).alias("n_closes"))
        .withColumn("kept", F.col("n_closes") >= F.lit(min_closes))
    )


def trading_calendar(prices: DataFrame, universe: DataFrame, volumes: DataFrame | None = None) -> DataFrame:
    """Trading dates ``(date, session, has_volume_rows)``.

    A trading date has at least one finite close of a listed ticker.
    ``session`` numbers them from 1.  ``has_volume_rows`` says whether the
    volume table has any row that date.  The numbering window runs on a single
    partition, which is fine because the calendar holds one row per day.
    """
    dates = (
        in_universe(prices, universe)
        .filter(finite("close").isNotNull())
        .select("date")
        .distinct()
    )
    cal = dates.withColumn("session", F.row_number().over(Window.orderBy("date")))
    if volumes is None:
        return cal.withColumn("has_volume_rows", F.lit(False))
    vol_dates = volumes.select("date").distinct().withColumn("has_volume_rows", F.lit(True))
    return cal.join(F.broadcast(vol_dates), "date", "left").select(
        "date", "session", F.coalesce("has_volume_rows", F.lit(False)).alias("has_volume_rows")
    )


def _dense(
    calendar: DataFrame,
    tickers: DataFrame,
    closes: DataFrame,
    volumes: DataFrame | None,
    universe: DataFrame,
) -> DataFrame:
    """Dense ``(date, ticker, session, close, volume)`` grid, clustered by ticker."""
    n_parts = partitions_for(universe.sparkSession, universe.count(), TICKERS_PER_TASK)
    cal = F.broadcast(calendar)
    n_sessions = calendar.select(F.max("session")).scalar()
    grid = tickers.select(
        "ticker",
        F.explode(F.sequence(F.lit(1), F.coalesce(n_sessions, F.lit(0)))).alias("session"),
        F.lit(None).cast("double").alias("close"),
        F.lit(None).cast("double").alias("volume"),
        F.lit(True).alias("on_grid"),
    ).filter(F.col("session") >= 1)
    parts = [
        grid,
        closes.join(cal, "date").select(
            "ticker",
            "session",
            finite("close").alias("close"),
            F.lit(None).cast("double").alias("volume"),
            F.lit(False).alias("on_grid"),
        ),
    ]
    if volumes is not None:
        parts.append(
            volumes.join(cal, "date").select(
                "ticker",
                "session",
                F.lit(None).cast("double").alias("close"),
                finite("volume").alias("volume"),
                F.lit(False).alias("on_grid"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    dense = (
        rows.repartition(n_parts, "ticker")
        .groupBy("ticker", "session")
        .agg(
            F.max("close").alias("close"),
            F.max("volume").alias("volume"),
            F.max("on_grid").alias("on_grid"),
        )
        .filter("on_grid")
        .join(cal, "session")
    )
    volume = (
        F.coalesce("volume", F.when(F.col("has_volume_rows"), F.lit(0.0)))
        if volumes is not None
        else F.lit(None).cast("double")
    )
    return dense.select("date", "ticker", "session", "close", volume.alias("volume"))


def align_calendar(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Every listed ticker with a finite close, on every trading date.

    ``close`` is NULL where the ticker has no finite close that date.  No
    history filter is applied.
    """
    px = in_universe(prices, universe)
    cal = trading_calendar(prices, universe)
    tickers = px.filter(finite("close").isNotNull()).select("ticker").distinct()
    return _dense(cal, tickers, px, None, universe).select("date", "ticker", "close")


def load_panel(
    prices: DataFrame,
    volumes: DataFrame,
    universe: DataFrame,
    min_closes: int = MIN_HISTORY,
) -> DataFrame:
    """The research panel ``(date, ticker, session, close, volume)``.

    Only listed tickers count.  Trading dates have at least one finite close.
    Kept tickers have at least ``min_closes`` finite closes; dates are never
    dropped.  One row per trading date and kept ticker; ``close`` is NULL where
    missing.  ``volume`` is the stored volume when finite, else 0 on dates the
    volume table has any row, else NULL.  The result is hash-partitioned by
    ticker, ready for per-ticker windows.
    """
    return ResearchPanel(prices, volumes, universe, min_closes).bars


def align_volumes(prices: DataFrame, volumes: DataFrame, universe: DataFrame) -> DataFrame:
    """Panel volume per ``(date, ticker)``, zero-filled on dates the volume
    table has rows, NULL on dates it has none."""
    return load_panel(prices, volumes, universe).select("date", "ticker", "volume")


def sessions(panel: DataFrame) -> DataFrame:
    """Distinct ``(date, session)`` of a panel: the trading calendar."""
    return panel.select("date", "session").distinct()


class ResearchPanel:
    """The panel with its calendar and kept tickers, built once and shared.

    ``bars`` is ``(date, ticker, session, close, volume)`` partitioned by
    ticker; ``calendar`` is ``(date, session, has_volume_rows)``; ``tickers``
    the kept tickers.  ``daily_returns`` is the gap-filled one-session return
    used by portfolios and the benchmark.
    """

    def __init__(
        self,
        prices: DataFrame,
        volumes: DataFrame,
        universe: DataFrame,
        min_closes: int = MIN_HISTORY,
    ):
        self.calendar = trading_calendar(prices, universe, volumes)
        self.tickers = min_history_filter(prices, universe, min_closes).filter("kept").select("ticker")
        self.bars = _dense(
            self.calendar, self.tickers, in_universe(prices, universe), in_universe(volumes, universe), universe
        )

    def pin(self) -> "ResearchPanel":
        """Checkpoint the panel, calendar and tickers to the shared folder so
        every branch of a report reads them instead of recomputing them.  The
        checkpoint keeps the ticker partitioning, so later windows still need
        no shuffle."""
        from factorlane.session import checkpoint_partitioned, ensure_checkpoint_dir

        ensure_checkpoint_dir(self.bars.sparkSession)
        self.calendar = self.calendar.checkpoint()
        self.tickers = self.tickers.checkpoint()
        self.bars = checkpoint_partitioned(self.bars)
        return self

    @property
    def daily_returns(self) -> DataFrame:
        from factorlane.operators.timeseries import with_period_return

        return with_period_return(self.bars, 1, True).select(
            "date", "ticker", finite("ret").alias("ret")
        )
