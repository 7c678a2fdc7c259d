"""Plan-shape checks: work keyed like the data must not shuffle it again."""
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from factorlane.operators import panel
from factorlane.operators.correlation import common_universe
from factorlane.operators.factors import factor_panel
from factorlane.operators.ic import forward_returns_wide, ic_series
from factorlane.operators.timeseries import by_ticker
from factorlane.plans import jobs
from factorlane.plans.report import ReportConfig
from factorlane.session import checkpoint_partitioned


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_keeps_ticker_partitioning(spark, make_panel):
    p = make_panel({t: [float(i) for i in range(1, 30)] for t in "ABCDE"}).repartition(4, "ticker")
    pinned = checkpoint_partitioned(p)
    assert "hashpartitioning(ticker" in pinned._jdf.queryExecution().executedPlan().outputPartitioning().toString()
    windowed = pinned.withColumn("prev", F.lag("close", 1).over(by_ticker()))
    assert "Exchange" not in _plan(windowed)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert windowed.filter(F.col("prev").isNull()).count() == 5


def test_no_task_holds_all_signals_of_a_date(spark, make_panel):
    panel = make_panel({t: [float(i) for i in range(1, 30)] for t in "ABCDE"})
    signals = panel.select(F.lower("ticker").alias("factor"), "date", "ticker", F.col("close").alias("signal"))
    ic = ic_series(signals, forward_returns_wide(panel), panel.select("date", "session").distinct())
    common = common_universe(signals, ["a", "b"])
    for plan in (_plan(ic), _plan(common)):
        assert "hashpartitioning(factor#" in plan and "REPARTITION_BY_COL" not in plan


def test_ranks_are_taken_before_factors_become_rows(spark, make_panel):
    panel = make_panel({t: [float(i) for i in range(1, 30)] for t in "ABCDE"})
    factors = factor_panel(panel)
    assert "hashpartitioning(factor#" not in _plan(factors)
    ic = ic_series(factors, forward_returns_wide(panel), panel.select("date", "session").distinct())
    assert _plan(ic).count("hashpartitioning(factor#") == 1  # signals are ranked for all horizons in one pass


def _dataset(spark, make_panel, tmp_path):
    bars = make_panel({t: [float(i) for i in range(1, 30)] for t in "ABC"}, {t: [1.0] * 29 for t in "ABC"})
    bars.select("date", "ticker", "close").write.parquet(str(tmp_path / "prices.parquet"))
    bars.select("date", "ticker", "volume").write.parquet(str(tmp_path / "volumes.parquet"))
    listed = [(i, t) for i, t in enumerate("ABC")]
    spark.createDataFrame(listed, "position long, ticker string").write.parquet(str(tmp_path / "universe.parquet"))
    signals = bars.select(F.lit("f").alias("factor"), "date", "ticker", F.col("close").alias("signal"))
    signals.write.parquet(str(tmp_path / "signals.parquet"))
    return str(tmp_path)


@pytest.fixture
def two_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_more_tickers_make_more_tasks_not_larger_ones(spark, make_panel, tmp_path, monkeypatch, two_partitions):
    folder = _dataset(spark, make_panel, tmp_path)
    monkeypatch.setattr(panel, "TICKERS_PER_TASK", 1)
    for job in (jobs.running_sum, jobs.ema, jobs.align_calendar, jobs.factor_macd, jobs.pivot_wide):
        assert re.search(r"hashpartitioning\(ticker#\d+, 3\), REPARTITION_BY_NUM", _plan(job(spark, folder)))


def test_factors_that_are_read_once_are_not_stored(spark, make_panel, tmp_path):
    folder = _dataset(spark, make_panel, tmp_path)
    for job in (jobs.common_universe, jobs.factor_correlation, jobs.window_sweep):
        assert "rank_bollinger" in _plan(job(spark, folder))


def test_results_that_are_read_twice_are_computed_once(spark, make_panel, tmp_path):
    folder = _dataset(spark, make_panel, tmp_path)
    assert "rank_bollinger" not in _plan(jobs.factor_allocation(spark, folder))
    assert "FlatMapGroupsInArrow" not in _plan(jobs.ic_histogram(spark, folder))


def test_report_settings_and_universe_size_take_effect(spark):
    report = jobs.builtin_report(spark, data_dir("sf0.001"), ReportConfig(freq="week", n_buckets=3), n_tickers=12)
    assert report.count() == 10
    series = spark.read.parquet(report.inputFiles()[0].rsplit("/", 2)[0] + "/bucket_returns")
    assert series.select("bucket").distinct().count() == 3
