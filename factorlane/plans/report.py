"""Factor evaluation: IC, bucket portfolios, turnover, correlation, summary.

:class:`FactorReport` evaluates any set of named signals, built-in or
caller-supplied, in one plan: the signal name is a grouping column, so every
factor is evaluated by the same shuffles instead of one loop per factor.  Its
parts are lazy DataFrames; :meth:`FactorReport.write` materialises them as
tables, which also cuts the lineage the later parts would otherwise recompute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.operators import ic as ic_ops
from factorlane.operators import portfolios as pf
from factorlane.operators.correlation import factor_correlation, mean_correlations
from factorlane.operators.panel import ResearchPanel
from factorlane.session import ensure_checkpoint_dir

SUMMARY_COLUMNS = [
    "factor",
    "row_order",
    "mean_ic",
    "icir",
    "ic_positive_pct",
    "ls_sharpe",
    "ls_annual_return_pct",
    "max_drawdown_pct",
    "avg_turnover_pct",
    "ic_1d",
    "ic_5d",
    "ic_20d",
    "ic_60d",
]
SUMMARY_HORIZONS = (1, 5, 20, 60)


@dataclass(frozen=True)
class ReportConfig:
    """Evaluation settings; the defaults are the research defaults."""

    horizons: tuple[int, ...] = ic_ops.DEFAULT_HORIZONS
    entry_lag: int = 0
    n_buckets: int = pf.N_BUCKETS
    freq: str = "month"
    schedule: str = "last_session"
    tcost_bps: float = pf.TCOST_BPS
    correlation_names: tuple[str, ...] | None = field(default=None)


class FactorReport:
    """Evaluation of ``signals`` ``(factor, date, ticker, signal)`` against the
    closes of ``panel``.  ``factors`` is the list of names that get a row in
    every per-factor output, even one with no usable data.  ``ics`` and ``correlations``
    are the signals' ICs and each session's correlations, where the caller has them already."""

    def __init__(
        self,
        panel: ResearchPanel,
        signals: DataFrame,
        factors: DataFrame | None = None,
        config: ReportConfig = ReportConfig(),
        ics: DataFrame | None = None,
        correlations: DataFrame | None = None,
    ):
        self.panel = panel
        self.signals = signals
        self.factors = factors if factors is not None else signals.select("factor").distinct()
        self.config = config
        self.correlations = correlations
        if ics is not None:
            self.ic_series = ics

    def pin(self, *parts: str) -> FactorReport:
        """Compute the named parts once; whatever is derived from them later reads
        the result from the shared folder."""
        ensure_checkpoint_dir(self.signals.sparkSession)
        for part in parts:
            self.__dict__[part] = getattr(self, part).checkpoint()
        return self

    # --- information coefficient -------------------------------------------------
    @cached_property
    def forward_returns(self) -> DataFrame:
        return ic_ops.forward_returns(self.panel.bars, self.config.horizons, self.config.entry_lag)

    @cached_property
    def forward_returns_wide(self) -> DataFrame:
        return ic_ops.forward_returns_wide(self.panel.bars, self.config.horizons, self.config.entry_lag)

    @cached_property
    def ic_series(self) -> DataFrame:
        return ic_ops.ic_series(
            self.signals, self.forward_returns_wide, self.panel.calendar, self.config.horizons
        )

    @cached_property
    def ic_summary(self) -> DataFrame:
        return ic_ops.ic_summary(self.ic_series, self.factors)

    @cached_property
    def ic_decay(self) -> DataFrame:
        return ic_ops.ic_decay(self.ic_series, self.factors, self.config.horizons)

    # --- portfolios -------------------------------------------------------------
    @cached_property
    def schedule(self) -> DataFrame:
        return pf.rebalance_schedule(self.panel.calendar, self.config.freq, self.config.schedule)

    @cached_property
    def periods(self) -> DataFrame:
        return pf.holding_periods(self.panel.calendar, self.schedule)

    @cached_property
    def buckets(self) -> DataFrame:
        return pf.quantile_buckets(self.signals, self.schedule, self.config.n_buckets)

    @cached_property
    def bucket_returns(self) -> DataFrame:
        return pf.bucket_returns(
            self.buckets,
            self.periods,
            self.panel.daily_returns,
            self.panel.tickers,
            self.config.n_buckets,
            self.config.tcost_bps,
        )

    @cached_property
    def long_short_returns(self) -> DataFrame:
        return pf.long_short_returns(self.bucket_returns, self.config.n_buckets)

    @cached_property
    def equity(self) -> DataFrame:
        """``(factor, series, date, ret, equity, drawdown)`` for every bucket
        and the long/short spread."""
        series = pf.series_returns(self.bucket_returns, self.long_short_returns)
        return pf.drawdown(pf.equity_curve(series)).select(
            "factor", "series", "date", "ret", "equity", "drawdown"
        )

    @cached_property
    def long_short_drawdown(self) -> DataFrame:
        ls = self.long_short_returns.select(
            "factor", F.lit("long_short").alias("series"), "date", F.col("ls_return").alias("ret")
        )
        return pf.drawdown(pf.equity_curve(ls)).select("factor", "date", "equity", "peak", "drawdown")

    @cached_property
    def performance(self) -> DataFrame:
        return pf.long_short_performance(self.long_short_returns, self.factors)

    @cached_property
    def max_drawdown(self) -> DataFrame:
        return pf.max_drawdown(self.long_short_drawdown, self.factors)

    @cached_property
    def top_holdings(self) -> DataFrame:
        return pf.top_holdings(self.signals, self.schedule, self.config.n_buckets)

    @cached_property
    def turnover(self) -> DataFrame:
        return pf.average_turnover(self.top_holdings, self.factors)

    # --- correlation and summary ----------------------------------------------------
    def correlation(self, names: Sequence[str]) -> DataFrame:
        if self.correlations is not None:
            return mean_correlations(self.correlations, names)
        return factor_correlation(self.signals, names)

    @cached_property
    def summary(self) -> DataFrame:
        return summary_table(
            self.factors, self.ic_summary, self.ic_decay, self.performance, self.max_drawdown, self.turnover
        )

    def write(self, out_dir: str, names: Sequence[str] | None = None) -> dict[str, str]:
        """Write the IC series, return series, correlation matrix and summary
        under ``out_dir``, in that order, and return their paths.  Each table is
        committed whole before the next starts, so a failure leaves the earlier
        outputs intact."""
        spark = self.signals.sparkSession
        paths = {}
        derived = ("ic_summary", "ic_decay", "long_short_returns", "long_short_drawdown", "performance",
                   "max_drawdown", "turnover", "summary", "equity")
        for name in ("ic_series", "bucket_returns", "equity"):
            path = f"{out_dir}/{name}"
            getattr(self, name).write.mode("overwrite").parquet(path)
            paths[name] = path
            # later parts read the written table instead of recomputing its plan
            for k in derived:
                self.__dict__.pop(k, None)
            self.__dict__[name] = spark.read.parquet(path)
        if names is not None:
            path = f"{out_dir}/correlation"
            self.correlation(names).write.mode("overwrite").parquet(path)
            paths["correlation"] = path
        self.pin("top_holdings")
        path = f"{out_dir}/summary"
        self.summary.write.mode("overwrite").parquet(path)
        paths["summary"] = path
        return paths


def summary_table(
    factors: DataFrame,
    ic_summary: DataFrame,
    ic_decay: DataFrame,
    performance: DataFrame,
    max_drawdown: DataFrame,
    turnover: DataFrame,
) -> DataFrame:
    """One row per factor, rounded half to even, ordered by ICIR."""
    decay = ic_decay.groupBy("factor").agg(
        *[F.max(F.when(F.col("horizon") == h, F.col("mean_ic"))).alias(f"ic_{h}d") for h in SUMMARY_HORIZONS]
    )
    joined = (
        factors.select("factor")
        .join(ic_summary, "factor", "left")
        .join(performance, "factor", "left")
        .join(max_drawdown, "factor", "left")
        .join(turnover, "factor", "left")
        .join(decay, "factor", "left")
    )

    def r(c, d, scale=1.0):
        x = F.col(c) * F.lit(scale) if scale != 1.0 else F.col(c)
        return F.bround(x, d) + F.lit(0.0)

    rounded = joined.select(
        "factor",
        r("mean_ic", 4).alias("mean_ic"),
        r("icir", 3).alias("icir"),
        r("ic_positive", 1, 100.0).alias("ic_positive_pct"),
        r("sharpe", 3).alias("ls_sharpe"),
        r("annual_return", 2, 100.0).alias("ls_annual_return_pct"),
        r("max_drawdown", 2, 100.0).alias("max_drawdown_pct"),
        r("avg_turnover", 1, 100.0).alias("avg_turnover_pct"),
        *[r(f"ic_{h}d", 4).alias(f"ic_{h}d") for h in SUMMARY_HORIZONS],
    )
    order = Window.orderBy(F.desc_nulls_last("icir"), F.asc("factor"))
    return rounded.withColumn("row_order", F.row_number().over(order).cast("int")).select(*SUMMARY_COLUMNS)


def grade_factors(summary: DataFrame) -> DataFrame:
    """Labels per factor on the rounded summary: each IC figure and the Sharpe
    ratio are 'strong', 'negative' or 'neutral'; mean IC and ICIR get a
    'Good' / 'Weak' verdict."""

    def grade(c, strong):
        x = F.col(c)
        return F.when(x > strong, "strong").when(x < 0, "negative").otherwise("neutral")

    return summary.select(
        "factor",
        grade("mean_ic", 0.04).alias("mean_ic_grade"),
        *[grade(f"ic_{h}d", 0.04).alias(f"ic_{h}d_grade") for h in SUMMARY_HORIZONS],
        grade("ls_sharpe", 0.8).alias("sharpe_grade"),
        F.when(F.col("mean_ic") > 0.04, "Good").otherwise("Weak").alias("ic_verdict"),
        F.when(F.col("icir") > 0.5, "Good").otherwise("Weak").alias("icir_verdict"),
    )
