import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from factorlane.operators import co_movers


def test_pairs_match_all_correlations(spark):
    rng = np.random.default_rng(4)
    dates = [d.date() for d in pd.bdate_range("2023-01-02", periods=300)]
    groups = rng.normal(size=(30, 300))
    # six tickers of each group, some of them moving against it, and one that never moves
    returns = np.array([groups[i % 30] * (-1) ** (i // 60) + rng.normal(size=300) * 0.5 for i in range(180)] + [np.ones(300)])
    returns[:, 7] = 0
    returns[-1] = 1
    rows = [(d, f"T{i}", None if r[t] == 0 else float(r[t])) for i, r in enumerate(returns) for t, d in enumerate(dates)]
    table = spark.createDataFrame(rows, "date date, ticker string, ret double")
    found = co_movers.co_movers(table).toPandas()
    exact = np.corrcoef(returns[:-1])
    wanted = {tuple(sorted((f"T{i}", f"T{j}"))) for i, j in zip(*np.nonzero(np.triu(np.abs(exact) >= 0.7, 1)))}
    pairs = set(zip(found["ticker_a"], found["ticker_b"]))
    assert len(pairs) == len(found) and pairs <= wanted and len(pairs) >= 0.95 * len(wanted) > 300
    assert all(abs(exact[int(a[1:]), int(b[1:])] - c) < 1e-9 for a, b, c in found.itertuples(index=False))
    assert (found["corr"] < 0).any() and (found["corr"] > 0).any()
    assert co_movers.co_movers(table.limit(0)).count() == 0


def test_time_of_profiles_grows_with_the_length_of_a_history(spark):
    sessions = spark.range(60_000).select(
        F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        F.lit("T").alias("ticker"), F.sin("id").alias("ret"),
    )
    began = time.monotonic()
    (profile,) = co_movers.return_profiles(sessions).collect()
    assert time.monotonic() - began < 30
    returns = np.sin(np.arange(60_000))
    assert np.allclose(profile["z"], (returns - returns.mean()) / np.linalg.norm(returns - returns.mean()))
