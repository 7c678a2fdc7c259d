"""The common drivers behind ticker returns, learned for each calendar year.

The drivers are the leading eigenvectors of the correlations between tickers.  That matrix
grows with the square of the tickers and is never built.  The products of a year's sessions
with one another, added up over all tickers, have the same eigenvalues and fit in a task
whatever the number of tickers, as a year has at most 366 sessions.  A ticker's loading on
a driver then follows from its own returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_DRIVERS = 5
#: Eigenvalues under this are rounding.
MIN_VARIANCE = 1e-6


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def yearly_profiles(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(year, ticker, z, deviation)``: each ticker's returns of a year in date order, centred and of length 1.

    ``returns`` is (date, ticker, ret).  The first session of history has no return and is left
    out; so is a ticker that lacks a return on any other session of the year, or whose returns
    never change.
    """
    sessions = calendar.join(F.broadcast(calendar.agg(F.min("date").alias("first"))), F.col("date") > F.col("first"))
    sessions = sessions.groupBy(F.year("date").alias("year")).agg(F.count("*").alias("sessions"))
    held = (
        returns.where("ret is not null")
        .groupBy(F.year("date").alias("year"), "ticker")
        .agg(F.sort_array(F.collect_list(F.struct("date", "ret")))["ret"].alias("r"))
    )
    whole = held.join(F.broadcast(sessions), "year").where("size(r) = sessions and array_min(r) < array_max(r)")
    centred = whole.withColumn("mean", _total(F.col("r")) / F.col("sessions")).withColumn(
        "r", F.transform("r", lambda x: x - F.col("mean"))
    )
    scaled = centred.withColumn("length", F.sqrt(_total(F.transform("r", lambda x: x * x)))).where("length > 0")
    return scaled.select(
        "year",
        "ticker",
        F.transform("r", lambda x: x / F.col("length")).alias("z"),
        (F.col("length") / F.sqrt(F.col("sessions") - 1)).alias("deviation"),
    )


def _add_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of sums for each session: its products with all sessions; row -1 sums the profiles themselves."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for year, at in batch.groupby("year").indices.items():
            z = np.stack(batch["z"].iloc[at])
            sums[year] = sums.get(year, 0.0) + np.vstack([z.sum(axis=0), z.T @ z])
    for year, total in sums.items():
        yield pd.DataFrame({"year": year, "session": np.arange(-1, len(total) - 1), "products": list(total)})


def _sum_rows(parts: pd.DataFrame) -> pd.DataFrame:
    return parts.iloc[:1].assign(products=[np.sum(np.stack(parts["products"]), axis=0)])


def year_drivers(profiles: DataFrame, n_drivers: int = N_DRIVERS) -> DataFrame:
    """``(year, driver, variance, direction)``: a ticker's loading is the product of ``direction`` and its ``z``.

    Driver 1 has the largest variance; a driver's loadings sum to 0 or more.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        total, *products = rows.sort_values("session")["products"]
        variances, vectors = np.linalg.eigh(np.stack(products))
        kept = [i for i in np.argsort(variances)[::-1][:n_drivers] if variances[i] >= MIN_VARIANCE]
        directions = [vectors[:, i] / np.sqrt(variances[i]) * (-1 if vectors[:, i] @ total < 0 else 1) for i in kept]
        return pd.DataFrame(
            {
                "year": rows["year"].iloc[0],
                "driver": np.arange(1, len(kept) + 1),
                "variance": variances[kept],
                "direction": directions,
            }
        )

    schema = "year int, session int, products array<double>"
    parts = profiles.select("year", "z").mapInPandas(_add_products, schema)
    products = parts.groupBy("year", "session").applyInPandas(_sum_rows, schema)
    return products.groupBy("year").applyInPandas(solve, "year int, driver int, variance double, direction array<double>")


def driver_loadings(profiles: DataFrame, drivers: DataFrame) -> DataFrame:
    """``(year, driver, ticker, variance, loading, explained, holding)``.

    ``explained`` is the share of the ticker's variance that the driver accounts for.
    ``holding`` is the loading per unit of the ticker's own deviation: what a portfolio that
    follows the driver holds of it.
    """
    loading = _total(F.zip_with("z", "direction", lambda a, b: a * b))
    # a few rows for each year
    return profiles.join(F.broadcast(drivers), "year").withColumn("loading", loading).select(
        "year",
        "driver",
        "ticker",
        "variance",
        "loading",
        (F.col("variance") * F.col("loading") ** 2).alias("explained"),
        (F.col("loading") / F.col("deviation")).alias("holding"),
    )


def driver_returns(loadings: DataFrame, returns: DataFrame) -> DataFrame:
    """``(driver, date, ret)``: each session's return of the portfolio that follows a driver, all holdings adding up to 1 in size."""
    sizes = loadings.groupBy("year", "driver").agg(F.sum(F.abs("holding")).alias("size"))
    returns = returns.where("ret is not null").withColumn("year", F.year("date"))
    held = loadings.select("year", "driver", "ticker", "holding").join(returns, ["year", "ticker"])
    daily = held.groupBy("year", "driver", "date").agg(F.sum(F.col("holding") * F.col("ret")).alias("total"))
    return daily.join(F.broadcast(sizes), ["year", "driver"]).select("driver", "date", (F.col("total") / F.col("size")).alias("ret"))
