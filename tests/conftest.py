import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="factorlane-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("factorlane-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def weekdays(n, start=dt.date(2024, 1, 1)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


@pytest.fixture
def make_panel(spark):
    """Dense panel (date, ticker, session, close, volume) from per-ticker lists."""

    def build(closes: dict, volumes: dict | None = None):
        n = max(len(v) for v in closes.values())
        dates = weekdays(n)
        rows = []
        for t, vals in closes.items():
            vols = (volumes or {}).get(t, [None] * len(vals))
            for i, (c, v) in enumerate(zip(vals, vols)):
                rows.append((dates[i], t, i + 1, None if c is None else float(c), None if v is None else float(v)))
        return spark.createDataFrame(
            rows, "date date, ticker string, session int, close double, volume double"
        )

    return build


def data_dir(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)
