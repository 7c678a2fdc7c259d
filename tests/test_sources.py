import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlane.operators import panel as pn
from factorlane.sources.signals import validate_signals

D1, D2, D3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)


def feed_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "batch_id long, run_id long, fetched_at timestamp, requested array<string>, bar_ts timestamp_ntz, "
        "ticker string, close double, adj_close double, volume double",
    )


def ts(d, hour=0):
    return dt.datetime(d.year, d.month, d.day, hour)


def test_validate_signals(spark):
    rows = [
        ("f", D1, "A", 1.0), ("f", D1, "A", 1.0),  # exact repeat
        ("f", D1, "B", 1.0), ("f", D1, "B", 2.0),  # conflict
        ("f", D1, "C", float("nan")), ("f", D1, "D", None), ("f", D1, "E", float("inf")),
        ("F", D1, "A", 3.0), ("f", D1, "a", 4.0),  # case counts
    ]
    df = spark.createDataFrame(rows, "factor string, date date, ticker string, signal double")
    v = validate_signals(df)
    clean = sorted((r["factor"], r["ticker"], r["signal"]) for r in v.clean.collect())
    assert clean == [("F", "A", 3.0), ("f", "A", 1.0), ("f", "a", 4.0)]
    assert sorted(r["signal"] for r in v.quarantine.collect()) == [1.0, 2.0]
    counts = {r["metric"]: r["value"] for r in v.counts().collect()}
    assert counts["missing_rows_dropped"] == 3 and counts["quarantined_keys"] == 1 and counts["repeated_rows"] == 1


def test_panel_history_filter_and_volume_fill(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(210)]
    prices = [(d, "A", 10.0) for d in dates] + [(d, "B", 5.0) for d in dates[:199]]
    prices += [(dates[0], "Z", 1.0), (dates[1], "A", float("nan"))]
    pdf = spark.createDataFrame(prices, "date date, ticker string, close double").filter(
        ~((F.col("ticker") == "A") & (F.col("date") == dates[1]) & ~F.isnan("close"))
    )
    vols = spark.createDataFrame([(dates[0], "A", 7.0), (dates[2], "Q", 1.0)], "date date, ticker string, volume double")
    uni = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "position long, ticker string")
    hist = {r["ticker"]: (r["n_closes"], r["kept"]) for r in pn.min_history_filter(pdf, uni).collect()}
    assert hist == {"A": (209, True), "B": (199, False)}
    panel = pn.ResearchPanel(pdf, vols, uni)
    bars = {(r["date"], r["ticker"]): r for r in panel.bars.collect()}
    assert len(bars) == 210 and {t for _, t in bars} == {"A"}
    assert bars[(dates[0], "A")]["volume"] == 7.0
    assert bars[(dates[1], "A")]["close"] is None
    assert bars[(dates[2], "A")]["volume"] == 0.0
    assert bars[(dates[3], "A")]["volume"] is None
