import datetime as dt

import numpy as np
import pandas as pd
import pytest

from factorlane.operators import risk_drivers
from factorlane.plans import jobs
from tests.conftest import data_dir


def days(values):
    return pd.DataFrame({"date": pd.date_range("2020-01-01", periods=len(values)), "value": values})


def test_drivers_are_eigenvectors_of_the_correlations(spark):
    rng = np.random.default_rng(8)
    dates = [d.date() for d in pd.bdate_range("2022-12-01", "2023-03-31")]
    market = rng.normal(size=len(dates))
    returns = {f"T{i:02}": (market * i + rng.normal(size=len(dates)) * 5) * 10.0 ** (i % 3 - 3) for i in range(12)}
    returns["FLAT"] = np.zeros(len(dates))
    returns["GAP"] = np.where(np.arange(len(dates)) == 50, np.nan, market)  # lacks a session of 2023 only
    rows = [(d, t, None if i == 0 or np.isnan(r[i]) else float(r[i])) for t, r in returns.items() for i, d in enumerate(dates)]
    table = spark.createDataFrame(rows, "date date, ticker string, ret double")
    profiles = risk_drivers.yearly_profiles(table, table.select("date").distinct())
    loadings = risk_drivers.driver_loadings(profiles, risk_drivers.year_drivers(profiles, 3))
    found = loadings.toPandas()
    for year, group in found.groupby("year"):
        names = sorted(group["ticker"].unique())
        assert ("GAP" in names) == (year == 2022) and "FLAT" not in names
        of_year = np.array([i > 0 and d.year == year for i, d in enumerate(dates)])
        matrix = np.corrcoef([returns[t][of_year] for t in names])
        vectors = group.pivot(index="ticker", columns="driver", values="loading").loc[names].to_numpy()
        variances = group.groupby("driver")["variance"].first().to_numpy()
        assert variances == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:3])
        assert np.abs(matrix @ vectors - vectors * variances).max() < 1e-9
        assert vectors.T @ vectors == pytest.approx(np.eye(3)) and (vectors.sum(axis=0) >= -1e-12).all()
        assert group.groupby("ticker")["explained"].sum().max() <= 1 + 1e-9
    daily = risk_drivers.driver_returns(loadings, table).toPandas()
    assert len(daily) == 3 * (len(dates) - 1)
    first = daily[daily["driver"] == 1].sort_values("date")["ret"]
    assert abs(np.corrcoef(first, market[1:])[0, 1]) > 0.8


def test_jobs_over_a_dataset(spark):
    folder = data_dir("sf0.001")
    intervals = jobs.signal_confidence(spark, folder).toPandas()
    assert not intervals.duplicated(["factor", "metric"]).any() and (intervals.groupby("factor").size() == 3).all()
    known = intervals.dropna()
    assert len(known) and (known["low"] <= known["high"]).all()
    drivers = jobs.risk_drivers(spark, folder).toPandas()
    assert drivers.columns.tolist() == ["year", "driver", "ticker", "variance", "loading", "explained"]
    assert len(drivers) and drivers.groupby(["year", "ticker"])["explained"].sum().max() <= 1 + 1e-9
