import numpy as np
import pytest
from factorlane.operators import ic as ic_ops
from factorlane.operators.correlation import factor_correlation
from factorlane.plans import jobs
from test_plans import _dataset, _plan


@pytest.fixture
def panel(make_panel):
    rng = np.random.default_rng(3)
    closes = {f"T{i:02d}": list(50 + np.abs(rng.normal(size=275).cumsum()).round(1)) for i in range(14)}
    closes["T03"][260] = None  # no close that session
    closes["T04"] = closes["T05"]  # ties
    return make_panel(closes, {t: list(rng.integers(1, 9, 275) * 100.0) for t in closes})


def _rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_correlated_factors_are_not_moved_as_rows(spark, make_panel, tmp_path):
    plan = _plan(jobs.factor_correlation(spark, _dataset(spark, make_panel, tmp_path)))
    assert "hashpartitioning(factor#" not in plan


def test_report_does_not_join_stored_factors_with_returns(spark, make_panel, tmp_path, monkeypatch):
    monkeypatch.delattr(ic_ops, "attach_forward_returns")
    assert jobs.builtin_report(spark, _dataset(spark, make_panel, tmp_path)).count() == 10


def test_built_in_factors_are_not_moved_to_leave_out_replaced_ones(spark, make_panel, tmp_path):
    folder = _dataset(spark, make_panel, tmp_path)
    panel = jobs.research_panel(spark, folder, pin=True)
    signals, ics = jobs.all_signals(spark, folder, panel, str(tmp_path / "out"), [1])
    assert "SortMergeJoin" not in _plan(signals) and ics.count() == 29
