"""Declared schemas of the input tables and readers that apply them.

Every table is read with its declared schema instead of inferring one, so a
reader never scans files to guess types and a missing column fails loudly.
Tables are Parquet datasets addressed as ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

UNIVERSE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("ticker", T.StringType()),
    ]
)

PRICES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
    ]
)

VOLUMES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

PRICE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("requested", T.ArrayType(T.StringType())),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("factor", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("signal", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "universe": UNIVERSE_SCHEMA,
    "prices": PRICES_SCHEMA,
    "volumes": VOLUMES_SCHEMA,
    "price_feed": PRICE_FEED_SCHEMA,
    "signals": SIGNALS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The five input tables of one dataset folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def universe(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "universe")

    @property
    def prices(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "prices")

    @property
    def volumes(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "volumes")

    @property
    def price_feed(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "price_feed")

    @property
    def signals(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "signals")
