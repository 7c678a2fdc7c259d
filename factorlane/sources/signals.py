"""Validation of caller-supplied signals.

A caller signal is a long table ``(factor, date, ticker, signal)``; higher
means more bullish and values need not be ranks.  Validation keeps one usable
value per ``(factor, date, ticker)``:

* NULL, NaN and infinite values are missing and their rows are dropped;
* exact repeats count once;
* a key carrying two or more different values is set aside in quarantine with
  its conflicting rows and left out of the clean output.

Conflicts are found with one aggregation by key (``min != max``), which Spark
pre-aggregates map-side, so no key's rows are ever gathered in one place and a
factor holding most of the rows spreads over all tasks by date and ticker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.functions.numeric import finite

KEY = ["factor", "date", "ticker"]


@dataclass
class ValidatedSignals:
    clean: DataFrame
    """``(factor, date, ticker, signal)``: one usable value per key."""
    quarantine: DataFrame
    """``(factor, date, ticker, signal, n_values)``: the distinct conflicting
    values of every quarantined key."""
    key_stats: DataFrame
    """Per key over usable rows: ``n_rows``, ``lo``, ``hi`` and ``n_values``
    (1 for a clean key, 2 for a conflicting one)."""
    raw: DataFrame

    def counts(self) -> DataFrame:
        """Row counts as ``(metric, value)``: input rows, rows dropped as
        missing, exact repeats, quarantined keys and rows, clean keys."""
        raw = self.raw.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(finite("signal").isNull(), 1)).alias("missing_rows_dropped"),
        )
        keys = self.key_stats.agg(
            F.coalesce(F.sum(F.when(F.col("n_values") == 1, F.col("n_rows") - 1)), F.lit(0)).alias(
                "repeated_rows"
            ),
            F.count(F.when(F.col("n_values") > 1, 1)).alias("quarantined_keys"),
            F.coalesce(F.sum(F.when(F.col("n_values") > 1, F.col("n_rows"))), F.lit(0)).alias(
                "quarantined_rows"
            ),
            F.count(F.when(F.col("n_values") == 1, 1)).alias("clean_keys"),
        )

        def long(df: DataFrame) -> DataFrame:
            return df.unpivot([], df.columns, "metric", "value").select(
                "metric", F.col("value").cast("bigint").alias("value")
            )

        return long(raw).unionByName(long(keys))


def usable_signals(signals: DataFrame) -> DataFrame:
    """Signal rows with a finite value; ``-0.0`` is normalised to ``0.0``."""
    return signals.select(
        "factor", "date", "ticker", (finite("signal") + F.lit(0.0)).alias("signal")
    ).filter(F.col("signal").isNotNull())


def validate_signals(signals: DataFrame) -> ValidatedSignals:
    usable = usable_signals(signals)
    stats = usable.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("signal").alias("lo"),
        F.max("signal").alias("hi"),
    ).withColumn("n_values", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(2)))
    clean = stats.filter(F.col("lo") == F.col("hi")).select(*KEY, F.col("lo").alias("signal"))
    bad = stats.filter(F.col("lo") != F.col("hi")).select(*KEY)
    quarantine = (
        usable.distinct()
        .join(bad, KEY, "inner")
        .withColumn("n_values", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
    )
    return ValidatedSignals(clean=clean, quarantine=quarantine, key_stats=stats, raw=signals)


def carry_forward(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """``(factor, date, ticker, signal, signal_date, age_days)``: for every factor and row of
    ``bars`` (date, ticker), the ticker's latest signal on or before that date.

    Signals and sessions stand in one table, and a window over each factor and ticker carries
    the last signal on, so the work grows with the rows."""
    marked = signals.select("factor", "ticker", "date", F.struct("signal", F.col("date").alias("signal_date")).alias("held"))
    asked = signals.select("factor", "ticker").distinct().join(bars.select("ticker", "date"), "ticker")
    both = marked.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("factor", "ticker").orderBy("date")  # equal dates included
    rows = both.withColumn("held", F.last("held", ignorenulls=True).over(so_far)).where("asked and held is not null")
    age = F.date_diff("date", "held.signal_date").alias("age_days")
    return rows.select("factor", "date", "ticker", "held.signal", "held.signal_date", age)
