"""Research-page views built from the panel, the factor table and reports.

These are small reshapes and summaries of the distributed results: exports as
wide tables, coverage of the panel, the equal-weight benchmark, one ticker's
factor ranks, the best factor's equity curve, and the per-factor tearsheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlane.functions.numeric import annualised_ratio
from factorlane.operators import factors as fa
from factorlane.operators import ic as ic_ops
from factorlane.operators import portfolios as pf
from factorlane.operators.evaluated import evaluated_factors, found_correlations, found_ics
from factorlane.operators.panel import ResearchPanel
from factorlane.plans.report import FactorReport, ReportConfig


def pivot_wide(rows: DataFrame, value: str = "close", tickers: list[str] | None = None) -> DataFrame:
    """One row per date, dates ascending, with the values of that date's tickers.

    Without ``tickers``, column ``by_ticker`` maps each ticker to its value, however many
    there are.  With a list, each of its tickers gets a column of its own."""
    if tickers is not None:
        return rows.groupBy("date").pivot("ticker", tickers).agg(F.first(value)).orderBy("date")
    cells = rows.filter(F.col("ticker").isNotNull()).groupBy("date", "ticker").agg(F.max(value).alias("v"))
    by_ticker = F.map_from_entries(F.sort_array(F.collect_list(F.struct("ticker", "v"))))
    return cells.groupBy("date").agg(by_ticker.alias("by_ticker")).orderBy("date")


def unpivot_bars(wide: DataFrame, value: str = "close") -> DataFrame:
    """Long ``(date, ticker, <value>)`` rows from a table that :func:`pivot_wide`
    made in either form, dropping NULL and NaN cells."""
    if "by_ticker" in wide.columns:
        long = wide.select("date", F.explode("by_ticker").alias("ticker", value))
    else:
        cols = [c for c in wide.columns if c != "date"]
        long = wide.unpivot("date", [F.col(f"`{c}`") for c in cols], "ticker", value)
    v = F.col(value)
    return long.filter(v.isNotNull() & ~F.isnan(v)).select("date", "ticker", value)


def universe_profile(panel: ResearchPanel, n_factors: int = len(fa.FACTOR_NAMES)) -> DataFrame:
    """One row: kept ticker count, first and last session, session count,
    factor count and the sorted kept tickers."""
    rows = panel.tickers.select("ticker", F.lit(None).cast("date").alias("date")).unionByName(
        panel.calendar.select(F.lit(None).cast("string").alias("ticker"), "date")
    )
    return rows.agg(
        F.count("ticker").alias("n_tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("n_sessions"),
        F.lit(n_factors).cast("int").alias("n_factors"),
        F.sort_array(F.collect_list("ticker")).alias("tickers"),
    )


def equal_weight_benchmark(daily_returns: DataFrame) -> DataFrame:
    """``(date, n_tickers, ret, equity)``: mean of the defined daily returns
    each session, re-weighted equally every day, and its compounded curve.
    The running product is a calendar-sized single-partition window."""
    daily = daily_returns.groupBy("date").agg(
        F.count("ret").alias("n_tickers"), F.avg("ret").alias("ret")
    ).filter(F.col("n_tickers") > 0)
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("equity", F.product(F.lit(1.0) + F.col("ret")).over(w))


def ic_slice(ic: DataFrame, horizon: int) -> DataFrame:
    """One row summarising a single factor's IC at ``horizon``."""
    one = ic.filter(F.col("horizon") == horizon)
    agg = one.agg(
        F.count("ic").alias("ic_dates"),
        F.avg("ic").alias("mean_ic"),
        F.stddev_samp("ic").alias("_std"),
        (F.count(F.when(F.col("ic") > 0, 1)) / F.count(F.lit(1))).alias("ic_positive"),
    )
    return agg.select(
        "ic_dates", "mean_ic", annualised_ratio(F.col("mean_ic"), F.col("_std")).alias("icir"), "ic_positive"
    )


def ticker_factor_view(signals: DataFrame, ticker: str, names=fa.FACTOR_NAMES) -> DataFrame:
    """For one ticker, each session's rank under every factor, on sessions where
    all are defined.  Ranks are taken over the whole cross-section first; the
    ticker filter only narrows the output."""
    one = signals.filter(F.col("ticker") == F.lit(ticker))
    wide = one.groupBy("date").pivot("factor", list(names)).agg(F.first("signal"))
    return wide.dropna().orderBy("date")


def builtin_report(
    spark: SparkSession,
    panel: ResearchPanel,
    out_dir: str,
    config: ReportConfig = ReportConfig(),
    correlate: bool = True,
) -> DataFrame:
    """Evaluate the ten built-in factors: write the factor table, then the IC
    series, return series, correlation matrix (unless ``correlate`` is off) and
    summary; return the summary."""
    horizons = ic_ops.horizons_with_defaults(config.horizons)
    evaluated_factors(panel.bars, horizons, config.entry_lag).write.parquet(f"{out_dir}/factors")
    factors = spark.read.parquet(f"{out_dir}/factors")
    names = spark.createDataFrame([(n,) for n in fa.FACTOR_NAMES], "factor string")
    signals = factors.select("factor", "date", "ticker", "signal")
    report = FactorReport(panel, signals, names, config, found_ics(factors), found_correlations(factors))
    paths = report.write(out_dir, fa.FACTOR_NAMES if correlate else None)
    return spark.read.parquet(paths["summary"])


def best_factor(spark: SparkSession, panel: ResearchPanel, out_dir: str) -> DataFrame:
    """The built-in factor with the highest rounded long/short Sharpe (ties to
    the earlier summary row) with its long/short returns and equity curve."""
    summary = builtin_report(spark, panel, out_dir, correlate=False)
    best = summary.orderBy(F.desc_nulls_last("ls_sharpe"), F.asc("row_order")).limit(1)
    equity = spark.read.parquet(f"{out_dir}/equity").filter(F.col("series") == "long_short")
    return F.broadcast(best.select("factor", F.col("ls_sharpe").alias("sharpe"))).join(
        equity, "factor"
    ).select("factor", "date", F.col("ret").alias("ls_return"), "equity", "sharpe")


def factor_tearsheet(report: FactorReport) -> DataFrame:
    """Everything a per-factor research page shows, as one long table
    ``(factor, section, date, key, value)``:

    * ``ic``: daily 1-session IC; ``rolling_ic``: its 21-IC mean;
    * ``monthly_ic``: mean IC per month (date = first of the month);
    * ``ic_histogram``: count per bin (key = bin), ``ic_decay``: mean IC per
      horizon (key = horizon);
    * ``equity``: compounded curve per series (key = ``bucket_N`` or
      ``long_short``); ``drawdown``: long/short drawdown;
    * ``rolling_sharpe``: 63-session Sharpe of the spread.
    """
    ic = report.ic_series
    h1 = ic.filter((F.col("horizon") == 1) & F.col("ic").isNotNull())
    null_key = F.lit(None).cast("string")
    parts = [
        h1.select("factor", F.lit("ic").alias("section"), "date", null_key.alias("key"), F.col("ic").alias("value")),
        ic_ops.rolling_ic(ic).select(
            "factor", F.lit("rolling_ic").alias("section"), "date", null_key.alias("key"),
            F.col("rolling_ic").alias("value"),
        ),
        ic_ops.monthly_ic(ic).select(
            "factor", F.lit("monthly_ic").alias("section"),
            F.make_date("year", "month", F.lit(1)).alias("date"), null_key.alias("key"),
            F.col("mean_ic").alias("value"),
        ),
        ic_ops.ic_histogram(ic).select(
            "factor", F.lit("ic_histogram").alias("section"), F.lit(None).cast("date").alias("date"),
            F.col("bin").cast("string").alias("key"), F.col("n").cast("double").alias("value"),
        ),
        report.ic_decay.select(
            "factor", F.lit("ic_decay").alias("section"), F.lit(None).cast("date").alias("date"),
            F.col("horizon").cast("string").alias("key"), F.col("mean_ic").alias("value"),
        ),
        report.equity.select(
            "factor", F.lit("equity").alias("section"), "date", F.col("series").alias("key"),
            F.col("equity").alias("value"),
        ),
        report.long_short_drawdown.select(
            "factor", F.lit("drawdown").alias("section"), "date", null_key.alias("key"),
            F.col("drawdown").alias("value"),
        ),
        pf.rolling_sharpe(report.long_short_returns).select(
            "factor", F.lit("rolling_sharpe").alias("section"), "date", null_key.alias("key"),
            F.col("rolling_sharpe").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Factors with look-back windows that a researcher may vary.
WINDOWED = ("reversal", "low_volatility", "rsi", "rsi_divergence", "macd", "amihud", "bollinger")


def window_sweep(panel: ResearchPanel, scales: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(factor, scale, horizon, n_ics, mean_ic, icir)``: IC figures of the factors
    with windows, all their windows at each scale of the defaults.  Pass a pinned panel."""
    horizons = ic_ops.horizons_with_defaults(None)
    varied = None
    for scale in scales:
        defaults = fa.FactorParams()
        windows = {k: v * scale for k, v in vars(defaults).items() if k != "bollinger_n_std"}
        signals = fa.factor_panel(panel.bars, WINDOWED, fa.FactorParams(**windows)).select(
            F.concat_ws("@", "factor", F.lit(scale)).alias("factor"), "date", "ticker", "signal"
        )
        varied = signals if varied is None else varied.unionByName(signals)
    ic = ic_ops.ic_series(varied, ic_ops.forward_returns_wide(panel.bars, horizons), panel.calendar)
    stats = ic.groupBy("factor", "horizon").agg(
        F.count("ic").alias("n_ics"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("ic_std")
    )
    grid = panel.bars.sparkSession.createDataFrame(
        [(f"{f}@{s}", f, s, h) for f in WINDOWED for s in scales for h in horizons],
        "key string, name string, scale int, horizon int",
    )
    return grid.join(stats.withColumnRenamed("factor", "key"), ["key", "horizon"], "left").select(
        F.col("name").alias("factor"), "scale", "horizon", F.coalesce("n_ics", F.lit(0)).cast("long").alias("n_ics"),
        "mean_ic", annualised_ratio(F.col("mean_ic"), F.col("ic_std")).alias("icir"),
    )
