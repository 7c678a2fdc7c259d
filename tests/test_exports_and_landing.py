"""Wide exports, carried signals, IC half-life, conflicting feed bars and landed files."""

import datetime as dt
import os

import pytest

from factorlane.operators.ic import ic_half_life
from factorlane.plans import diagnostics, jobs
from factorlane.sources.signals import carry_forward

D = dt.date


def test_wide_export_gives_rows_back_in_both_forms(spark):
    cells = [(D(2024, 1, 2), "A", 1.0), (D(2024, 1, 2), "B-B", None), (D(2024, 1, 3), "B-B", 2.0), (D(2024, 1, 3), "C", float("nan"))]
    rows = spark.createDataFrame(cells, "date date, ticker string, close double")
    expected = [(D(2024, 1, 2), "A", 1.0), (D(2024, 1, 3), "B-B", 2.0)]
    by_map = diagnostics.pivot_wide(rows)
    assert by_map.columns == ["date", "by_ticker"] and by_map.first()["by_ticker"] == {"A": 1.0, "B-B": None}
    for wide in (by_map, diagnostics.pivot_wide(rows, tickers=["A", "B-B", "C"])):
        assert sorted(map(tuple, diagnostics.unpivot_bars(wide).collect())) == expected


def test_half_life_is_read_off_the_line_that_crosses_one_half(spark):
    means = {"f": [0.1, 0.08, 0.04, 0.09, 0.0], "neg": [-0.1, -0.08, -0.04, -0.09, 0.0], "slow": [0.1, None, 0.09, 0.08, 0.07], "zero": [0.0] * 5}
    rows = [(f, h, m) for f, v in means.items() for h, m in zip([1, 5, 10, 20, 60], v)]
    got = {r["factor"]: r for r in ic_half_life(spark.createDataFrame(rows, "factor string, horizon int, mean_ic double")).collect()}
    assert [got[f]["first_half"] for f in means] == [10, 10, None, None]
    assert abs(got["f"]["half_life"] - 8.75) < 1e-9 and abs(got["neg"]["half_life"] - 8.75) < 1e-9
    assert got["slow"]["half_life"] is None and got["zero"]["half_life"] is None


def test_signals_are_carried_to_the_next_value(spark):
    signals = spark.createDataFrame(
        [("f", D(2024, 3, 29), "A", 1.0), ("f", D(2024, 3, 31), "A", 2.0)], "factor string, date date, ticker string, signal double"
    )
    sessions = [D(2024, 3, 28), D(2024, 3, 29), D(2024, 4, 1), D(2024, 4, 2)]
    bars = spark.createDataFrame([(d, "A") for d in sessions] + [(sessions[0], "B")], "date date, ticker string")
    rows = carry_forward(signals, bars).orderBy("date").collect()
    assert [(r["date"], r["signal"], r["age_days"]) for r in rows] == [
        (D(2024, 3, 29), 1.0, 0), (D(2024, 4, 1), 2.0, 1), (D(2024, 4, 2), 2.0, 2),
    ]


def test_absent_store_reads_as_no_rows(spark, tmp_path):
    assert jobs.scan_bars(spark, str(tmp_path)).count() == 0
