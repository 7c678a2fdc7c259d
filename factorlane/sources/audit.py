"""What a researcher should know about the store before relying on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.functions.numeric import finite
from factorlane.sources.store import BATCH_ORDER, incoming_values


def tickers_per_session(prices: DataFrame) -> DataFrame:
    """``(date, n_tickers)``: tickers with a close, for every date on which any has one."""
    return prices.where(finite("close").isNotNull()).groupBy("date").agg(F.count_distinct("ticker").alias("n_tickers"))


def audit_store(prices: DataFrame, volumes: DataFrame, bars: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per ticker of the universe, the stored prices or the landed ``bars``.

    Returns ``listed``; ``first_date``, ``last_date`` and ``n_closes`` of its stored closes;
    ``missing_sessions`` between them and the ``longest_gap``; ``zero_closes``; ``no_volume``,
    closes without a volume above or below 0; ``new_closes`` and ``changed_closes``, which
    merging ``bars`` would add or change.
    """
    closes = prices.select("date", "ticker", finite("close").alias("close")).where("close is not null")
    sessions = tickers_per_session(prices).select("date", F.row_number().over(Window.orderBy("date")).alias("no"))
    traded = volumes.where(finite("volume") != 0).select("date", "ticker", F.lit(True).alias("traded")).distinct()
    gap = F.col("no") - F.lag("no").over(Window.partitionBy("ticker").orderBy("no")) - 1
    stored = (
        closes.join(F.broadcast(sessions), "date").join(traded, ["date", "ticker"], "left").withColumn("gap", gap)
        .groupBy("ticker").agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_closes"),
            F.sum("gap").alias("missing_sessions"),
            F.max("gap").alias("longest_gap"),
            F.count_if(F.col("close") == 0).alias("zero_closes"),
            F.count_if(F.col("traded").isNull()).alias("no_volume"),
        )
    )
    landed = incoming_values(bars, "prices").groupBy("date", "ticker").agg(F.max(F.struct(*BATCH_ORDER, "value")).alias("v"))
    merged = (
        landed.join(closes, ["date", "ticker"], "left").groupBy("ticker").agg(
            F.count_if(F.col("close").isNull()).alias("new_closes"),
            F.count_if(F.col("close") != F.col("v.value")).alias("changed_closes"),
        )
    )
    listed = universe.select("ticker").distinct().withColumn("listed", F.lit(True))
    tickers = listed.select("ticker").union(prices.select("ticker")).union(bars.select("ticker")).distinct()
    counts = ["n_closes", "missing_sessions", "longest_gap", "zero_closes", "no_volume", "new_closes", "changed_closes"]
    return (
        tickers.join(listed, "ticker", "left").join(stored, "ticker", "left").join(merged, "ticker", "left")
        .select(
            "ticker", F.coalesce("listed", F.lit(False)).alias("listed"), "first_date", "last_date",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        )
    )
