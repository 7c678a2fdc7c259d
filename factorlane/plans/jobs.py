"""Ready-to-run jobs over a dataset folder.

Each function takes a session and the folder holding the input tables
(``universe``, ``prices``, ``volumes``, ``price_feed``, ``signals``) and returns
a DataFrame.  Jobs that maintain the store or publish reports write their
outputs under the shared folder named by ``spark.checkpoint.dir`` and return
the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlane.functions.numeric import finite
from factorlane.operators import allocation
from factorlane.operators import blend as bl
from factorlane.operators import factors as fa
from factorlane.operators import ic as ic_ops
from factorlane.operators import panel as pn
from factorlane.operators import portfolios as pf
from factorlane.operators import ranks
from factorlane.operators import regimes as rg
from factorlane.operators import risk_drivers as rd
from factorlane.operators import timeseries as ts
from factorlane.operators.backtest import portfolio_backtest as _backtest
from factorlane.operators.confidence import confidence_intervals
from factorlane.operators.correlation import common_universe as _common_universe
from factorlane.operators.correlation import mean_correlations
from factorlane.operators.evaluated import evaluated_factors, found_correlations, found_ics
from factorlane.operators.premia import factor_premia as _premia
from factorlane.operators.premia import session_premia
from factorlane.plans import diagnostics as dg
from factorlane.plans.report import FactorReport, ReportConfig, grade_factors as _grade
from factorlane.session import ensure_checkpoint_dir, job_dir, partitions_for, run_dir
from factorlane.sources import store as st
from factorlane.sources.audit import audit_store, tickers_per_session
from factorlane.sources.feed import normalize_feed as _normalize_feed
from factorlane.sources.signals import carry_forward as _carry_forward
from factorlane.sources.signals import validate_signals as _validate
from factorlane.sources.tables import Tables

# --- shared inputs -----------------------------------------------------------------


def research_panel(
    spark: SparkSession, tables_dir: str, pin: bool = False, n_tickers: int | None = None
) -> pn.ResearchPanel:
    """The research panel of a dataset; ``pin`` checkpoints it for jobs that
    read it from several branches.  ``n_tickers`` keeps the first so many of the
    universe list."""
    t = Tables(spark, tables_dir)
    universe = t.universe if n_tickers is None else pn.select_universe(t.universe, n_tickers)
    panel = pn.ResearchPanel(t.prices, t.volumes, universe)
    return panel.pin() if pin else panel


def caller_signals(spark: SparkSession, tables_dir: str, pin: bool = False) -> DataFrame:
    clean = _validate(Tables(spark, tables_dir).signals).clean
    if pin:
        ensure_checkpoint_dir(spark)
        clean = clean.checkpoint()
    return clean


def signal_report_of(
    spark: SparkSession, tables_dir: str, config: ReportConfig = ReportConfig(), n_tickers: int | None = None
) -> FactorReport:
    """Evaluation of the validated caller signals; the panel and the signals
    are pinned because every part of the report reads them."""
    return FactorReport(
        research_panel(spark, tables_dir, pin=True, n_tickers=n_tickers),
        caller_signals(spark, tables_dir, pin=True),
        config=config,
    )


def builtin_signals(panel: pn.ResearchPanel) -> DataFrame:
    """The ten built-in factors; pass a pinned panel, since the factor
    branches each read it."""
    return fa.factor_panel(panel.bars)


def all_signals(
    spark: SparkSession, tables_dir: str, panel: pn.ResearchPanel, out: str, horizons: list[int], entry_lag: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Built-in factors, written to ``out``, and caller signals together, and the ICs of all of
    them; a caller signal named like a built-in factor replaces it."""
    evaluated_factors(panel.bars, horizons, entry_lag).write.parquet(f"{out}/factors")
    caller = caller_signals(spark, tables_dir, pin=True)
    replaced = F.broadcast(caller.select("factor").distinct())  # a few names; otherwise all factors would be moved by name
    builtin = spark.read.parquet(f"{out}/factors").join(replaced, "factor", "left_anti")
    signals = builtin.select("factor", "date", "ticker", "signal").unionByName(caller)
    returns = ic_ops.forward_returns_wide(panel.bars, horizons, entry_lag)
    ics = ic_ops.ic_series(caller, returns, panel.calendar, horizons, only=True)
    return signals, found_ics(builtin).unionByName(ics)


def builtin_names_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(n,) for n in fa.FACTOR_NAMES], "factor string")


def first_listed_ticker(spark: SparkSession, tables_dir: str) -> str:
    row = Tables(spark, tables_dir).universe.orderBy("position").select("ticker").first()
    return row["ticker"] if row else ""


# --- store ---------------------------------------------------------------------------


def scan_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored close and volume; tables that do not exist yet have no rows."""
    prices, volumes = (st.read_bars(spark, f"{tables_dir}/{name}.parquet", name) for name in ("prices", "volumes"))
    return st.scan_bars(prices, volumes)


def normalize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_feed(Tables(spark, tables_dir).price_feed)


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.latest_date(Tables(spark, tables_dir).prices)


def _store_for(spark: SparkSession, job: str, tables_dir: str, *key: object) -> st.MarketStore:
    """The job's store, level with the dataset's stored tables."""
    store, t = st.MarketStore(spark, job_dir(spark, job, tables_dir, *key)), Tables(spark, tables_dir)
    store.seed(t.prices, t.volumes)
    return store


def refresh_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed batch into the store; rerunning changes nothing."""
    store = _store_for(spark, "refresh_store", tables_dir)
    st.refresh_all(store, Tables(spark, tables_dir).price_feed)
    return store.scan()


def latest_run_id(spark: SparkSession, tables_dir: str) -> int:
    return Tables(spark, tables_dir).price_feed.agg(F.max("run_id")).first()[0]


def upsert_bars(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Apply one run's batches (the latest run by default)."""
    r = latest_run_id(spark, tables_dir) if run_id is None else run_id
    store = _store_for(spark, "upsert_bars", tables_dir, r)
    run = Tables(spark, tables_dir).price_feed.filter(F.col("run_id") == F.lit(r))
    st.upsert_run(store, _normalize_feed(run), r)
    return store.scan()


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = _store_for(spark, "incremental_refresh", tables_dir)
    st.incremental_refresh(store, _normalize_feed(t.price_feed), t.universe)
    return store.scan()


def backfill_new_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = _store_for(spark, "backfill_new_tickers", tables_dir)
    st.backfill_new_tickers(store, _normalize_feed(t.price_feed), t.universe)
    return store.scan()


def store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, gaps and pending changes of every ticker; also writes the number of
    tickers with a close per session."""
    t = Tables(spark, tables_dir)
    tickers_per_session(t.prices).write.parquet(f"{run_dir(spark, 'store_audit')}/tickers_per_session")
    return audit_store(t.prices, t.volumes, _normalize_feed(t.price_feed), t.universe)


def unpivot_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    wide = dg.pivot_wide(t.prices.join(t.universe.select("ticker"), "ticker", "left_semi"), "close")
    return dg.unpivot_bars(wide, "close")


# --- panel -----------------------------------------------------------------------------


def select_universe(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    return pn.select_universe(Tables(spark, tables_dir).universe, n)


def ticker_history(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    tk = first_listed_ticker(spark, tables_dir) if ticker is None else ticker
    return pn.ticker_history(Tables(spark, tables_dir).prices, tk)


def min_history_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pn.min_history_filter(t.prices, t.universe)


def align_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pn.align_calendar(t.prices, t.universe)


def load_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return research_panel(spark, tables_dir).bars.select("date", "ticker", "close", "volume")


def align_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return research_panel(spark, tables_dir).bars.select("date", "ticker", "volume")


def pivot_wide(spark: SparkSession, tables_dir: str, value: str = "close") -> DataFrame:
    return dg.pivot_wide(research_panel(spark, tables_dir).bars, value)


# --- time series ---------------------------------------------------------------------------


def period_return(spark: SparkSession, tables_dir: str, k: int = 1, fill_gaps: bool = True) -> DataFrame:
    bars = research_panel(spark, tables_dir).bars
    return ts.with_period_return(bars, k, fill_gaps).select("date", "ticker", finite("ret").alias("ret"))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = research_panel(spark, tables_dir).bars
    return ts.with_price_changes(bars).select(
        "date", "ticker", finite("diff").alias("diff"), finite("log_diff").alias("log_diff")
    )


def rolling_stats(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    bars = research_panel(spark, tables_dir).bars
    return ts.with_rolling_stats(bars, n).select("date", "ticker", "mean", "std", "max")


def rolling_corr(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    bars = research_panel(spark, tables_dir).bars
    x = ts.with_period_return(bars, 1, True).withColumn("ret", finite("ret"))
    return x.select("date", "ticker", finite(ts.rolling_corr_col("ret", "volume", n)).alias("corr"))


def ema(spark: SparkSession, tables_dir: str, span: int = 12) -> DataFrame:
    bars = research_panel(spark, tables_dir).bars
    return ts.add_ema_columns(bars, {"ema": span}).select("date", "ticker", "ema")


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = research_panel(spark, tables_dir).bars
    return bars.select("date", "ticker", ts.running_sum_col("volume").alias("total"))


# --- factors ---------------------------------------------------------------------------------


def _single(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fa.single_factor(research_panel(spark, tables_dir).bars, name)

    job.__name__ = f"factor_{name}"
    job.__doc__ = f"The built-in {name} factor: ``(date, ticker, raw, signal)``."
    return job


factor_momentum = _single("momentum")
factor_reversal = _single("reversal")
factor_low_volatility = _single("low_volatility")
factor_rsi = _single("rsi")
factor_rsi_divergence = _single("rsi_divergence")
factor_macd = _single("macd")
factor_pvt = _single("pvt")
factor_amihud = _single("amihud")
factor_52w_high = _single("52w_high")
factor_bollinger = _single("bollinger")


def factor_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ten factors; the factor table is written and read back."""
    path = f"{run_dir(spark, 'factor_panel')}/factors"
    builtin_signals(research_panel(spark, tables_dir, pin=True)).write.parquet(path)
    return spark.read.parquet(path)


def common_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _common_universe(builtin_signals(research_panel(spark, tables_dir, pin=True)), fa.FACTOR_NAMES)


def factor_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    factors = evaluated_factors(research_panel(spark, tables_dir, pin=True).bars)
    return mean_correlations(found_correlations(factors), fa.FACTOR_NAMES)


def ticker_factor_view(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    tk = first_listed_ticker(spark, tables_dir) if ticker is None else ticker
    return dg.ticker_factor_view(builtin_signals(research_panel(spark, tables_dir, pin=True)), tk)


def universe_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.universe_profile(research_panel(spark, tables_dir), len(fa.FACTOR_NAMES))


def equal_weight_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.equal_weight_benchmark(research_panel(spark, tables_dir).daily_returns)


# --- caller signals -------------------------------------------------------------------------------


def validate_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate caller signals; writes the clean table, the quarantine and the
    counts, and returns the clean table."""
    out = run_dir(spark, "validate_signals")
    v = _validate(Tables(spark, tables_dir).signals)
    v.clean.write.parquet(f"{out}/clean")
    v.quarantine.write.parquet(f"{out}/quarantine")
    v.counts().write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/clean")


def cross_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank of each caller signal; rows are moved once, by factor and date, for validation and ranks."""
    signals = Tables(spark, tables_dir).signals
    n_parts = partitions_for(spark, signals.count(), ranks.ROWS_PER_TASK)
    return ranks.cross_rank(_validate(signals.repartition(n_parts, "factor", "date")).clean)


def approx_cross_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranks.approx_cross_rank(caller_signals(spark, tables_dir))


def forward_returns(spark: SparkSession, tables_dir: str, entry_lag: int = 0) -> DataFrame:
    return ic_ops.forward_returns(research_panel(spark, tables_dir).bars, None, entry_lag)


def pair_signal_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    rep = signal_report_of(spark, tables_dir)
    return ic_ops.pair_signal_returns(rep.signals, rep.forward_returns)


def ic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).ic_series


def ic_series_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir, ReportConfig(entry_lag=1)).ic_series


def ic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).ic_summary


def ic_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).ic_decay


def ic_half_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each caller signal's predictive power fades."""
    return ic_ops.ic_half_life(signal_report_of(spark, tables_dir).ic_decay)


def asof_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each caller signal carried forward over the sessions until its next value."""
    bars = research_panel(spark, tables_dir).bars.filter(F.col("close").isNotNull())
    return _carry_forward(caller_signals(spark, tables_dir), bars)


def rolling_ic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ic_ops.rolling_ic(signal_report_of(spark, tables_dir).ic_series)


def monthly_ic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ic_ops.monthly_ic(signal_report_of(spark, tables_dir).ic_series)


def ic_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ic_ops.ic_histogram(signal_report_of(spark, tables_dir).pin("ic_series").ic_series)


def momentum_ic_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does momentum predict 5-session returns: IC summary of the momentum factor."""
    panel = research_panel(spark, tables_dir, pin=True)
    sig = fa.factor_panel(panel.bars, ["momentum"]).select("factor", "date", "ticker", "signal")
    fwd = ic_ops.forward_returns_wide(panel.bars, [5])
    ic = ic_ops.ic_series(sig, fwd, panel.calendar, [5], only=True)
    return dg.ic_slice(ic, 5)


# --- portfolios ----------------------------------------------------------------------------------------


def rebalance_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.rebalance_dates(research_panel(spark, tables_dir).calendar)


def quantile_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).buckets


def bucket_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rep = signal_report_of(spark, tables_dir)
    return pf.bucket_holdings(rep.buckets, rep.periods, rep.panel.tickers)


def bucket_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).bucket_returns


def long_short_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).long_short_returns


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).pin("bucket_returns").equity.select("factor", "series", "date", "ret", "equity")


def quintile_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and spread series with equity and drawdown; written and read back."""
    path = f"{run_dir(spark, 'quintile_backtest')}/series"
    signal_report_of(spark, tables_dir).pin("bucket_returns").equity.write.parquet(path)
    return spark.read.parquet(path)


def drawdown_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).long_short_drawdown


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).max_drawdown


def long_short_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).performance


def rolling_sharpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.rolling_sharpe(signal_report_of(spark, tables_dir).long_short_returns)


def top_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).top_holdings


def holding_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.holding_exits(signal_report_of(spark, tables_dir).top_holdings)


def average_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).pin("top_holdings").turnover


def factor_turnover_cost(spark: SparkSession, tables_dir: str, tcost_bps: float = pf.TCOST_BPS) -> DataFrame:
    """Long/short return of each caller signal after paying for the names it replaces."""
    rep = signal_report_of(spark, tables_dir, ReportConfig(tcost_bps=0.0)).pin("buckets")
    return pf.turnover_cost(rep.long_short_returns, rep.buckets, rep.periods, tcost_bps=tcost_bps)


def portfolio_backtest(
    spark: SparkSession, tables_dir: str, tcost_bps: float = 10.0, slippage_bps: float = 5.0
) -> DataFrame:
    """Value of a long portfolio of each caller signal's best names, after trading cost and slippage."""
    rep = signal_report_of(spark, tables_dir).pin("top_holdings")
    return _backtest(rep.top_holdings, rep.panel.bars, rep.panel.calendar, tcost_bps, slippage_bps)


def factor_premia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each built-in factor earns a session once the other nine are held equal."""
    panel = research_panel(spark, tables_dir, pin=True)
    returns = ic_ops.forward_returns_wide(panel.bars, [1]).select("date", "ticker", F.col("h1").alias("fwd_return"))
    return _premia(session_premia(builtin_signals(panel), returns, fa.FACTOR_NAMES), builtin_names_df(spark))


def window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the built-in factors' predictive power depends on their look-back windows."""
    return dg.window_sweep(research_panel(spark, tables_dir, pin=True))


def signal_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One signal a ticker and session, blended from built-in factors and caller signals by yearly models.

    The models are written beside it, one row for each year, and their feature importances, one
    row for each year and feature; caller signals are named ``caller:<factor>`` there.
    """
    panel = research_panel(spark, tables_dir, pin=True)
    priced = panel.bars.where("close is not null")
    caller = ranks.cross_rank(_carry_forward(caller_signals(spark, tables_dir, pin=True), priced))
    caller = caller.select(F.concat(F.lit("caller:"), "factor").alias("factor"), "date", "ticker", F.col("rank").alias("signal"))
    names = [*fa.FACTOR_NAMES, *[r["factor"] for r in caller.select("factor").distinct().orderBy("factor").collect()]]
    features = builtin_signals(panel).select("factor", "date", "ticker", "signal").unionByName(caller)
    returns = ic_ops.forward_returns_wide(panel.bars, [bl.HORIZON])
    returns = returns.select("date", "ticker", F.col(f"h{bl.HORIZON}").alias("fwd_return"))
    rows = bl.feature_rows(panel.bars, features, returns, names).checkpoint()
    out = run_dir(spark, "signal_blend")
    bl.yearly_models(rows, panel.calendar, len(names)).write.parquet(f"{out}/models")
    models = spark.read.parquet(f"{out}/models")
    named = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("importances").alias("importance"))
    models.select("year", F.inline(named)).write.parquet(f"{out}/importances")
    return bl.blend(rows, models)


def regime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each built-in factor predicts in calm and in turbulent markets.

    Each session's regime and its probability are written beside the report.
    """
    panel = research_panel(spark, tables_dir, pin=True)
    found = rg.market_regimes(dg.equal_weight_benchmark(panel.daily_returns).select("date", "ret"))
    if found is None:
        regimes = spark.createDataFrame([], "regime int, mean_ret double, std_ret double, stay_prob double")
        sessions = spark.createDataFrame([], "date date, regime int, probability double")
    else:
        regimes, sessions = found
    out = f"{run_dir(spark, 'regime_report')}/sessions"
    sessions.write.parquet(out)
    ic = ic_ops.ic_series(
        builtin_signals(panel), ic_ops.forward_returns_wide(panel.bars, [1]), panel.calendar, [1], only=True
    )
    return rg.regime_report(regimes, spark.read.parquet(out), ic, builtin_names_df(spark))


def factor_allocation(
    spark: SparkSession, tables_dir: str, risk_aversion: float = allocation.RISK_AVERSION
) -> DataFrame:
    """Monthly weights across the built-in factors' long/short portfolios, by risk parity and by mean variance."""
    panel = research_panel(spark, tables_dir, pin=True)
    # the factors are read for their buckets only, which are few beside them
    report = FactorReport(panel, builtin_signals(panel), builtin_names_df(spark)).pin("buckets", "bucket_returns")
    return allocation.factor_allocation(
        report.long_short_returns, panel.calendar, report.schedule, risk_aversion=risk_aversion
    )


def signal_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% intervals of the mean IC, ICIR and Sharpe ratio of every built-in factor and caller signal."""
    panel = research_panel(spark, tables_dir, pin=True)
    signals, ic = all_signals(spark, tables_dir, panel, run_dir(spark, "signal_confidence"), [1])
    report = FactorReport(panel, signals)
    return confidence_intervals(ic, report.long_short_returns, report.factors)


def risk_drivers(spark: SparkSession, tables_dir: str, n_drivers: int = rd.N_DRIVERS) -> DataFrame:
    """The common drivers of each year's returns and what they explain of every ticker's risk.

    Each driver's return per session is written beside the loadings.
    """
    panel = research_panel(spark, tables_dir, pin=True)
    profiles = rd.yearly_profiles(panel.daily_returns, panel.calendar).checkpoint()
    out = run_dir(spark, "risk_drivers")
    rd.driver_loadings(profiles, rd.year_drivers(profiles, n_drivers)).write.parquet(f"{out}/loadings")
    loadings = spark.read.parquet(f"{out}/loadings")
    rd.driver_returns(loadings, panel.daily_returns).write.parquet(f"{out}/returns")
    return loadings.drop("holding")


# --- reports ----------------------------------------------------------------------------------------------


def summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_report_of(spark, tables_dir).pin("ic_series", "bucket_returns", "top_holdings").summary


def _publish(report: FactorReport, spark: SparkSession, job: str, names) -> DataFrame:
    paths = report.write(run_dir(spark, job), names)
    return spark.read.parquet(paths["summary"])


def builtin_report(
    spark: SparkSession, tables_dir: str, config: ReportConfig = ReportConfig(), n_tickers: int | None = None
) -> DataFrame:
    """Evaluate the ten built-in factors and publish the report tables."""
    panel = research_panel(spark, tables_dir, pin=True, n_tickers=n_tickers)
    return dg.builtin_report(spark, panel, run_dir(spark, "builtin_report"), config)


def signal_report(
    spark: SparkSession, tables_dir: str, config: ReportConfig = ReportConfig(), n_tickers: int | None = None
) -> DataFrame:
    """Evaluate the caller's validated signals and publish the report tables."""
    rep = signal_report_of(spark, tables_dir, config, n_tickers)
    names = sorted(r[0] for r in rep.factors.collect())
    return _publish(rep, spark, "signal_report", names)


def factor_report(
    spark: SparkSession, tables_dir: str, config: ReportConfig = ReportConfig(), n_tickers: int | None = None
) -> DataFrame:
    """Built-in factors and caller signals evaluated together; a caller signal
    named like a built-in factor replaces it."""
    panel = research_panel(spark, tables_dir, pin=True, n_tickers=n_tickers)
    horizons = ic_ops.horizons_with_defaults(config.horizons)
    combined, ics = all_signals(spark, tables_dir, panel, run_dir(spark, "factor_report"), horizons, config.entry_lag)
    rep = FactorReport(panel, combined, config=config, ics=ics)
    names = sorted(r[0] for r in rep.factors.collect())
    return _publish(rep, spark, "factor_report", names)


def grade_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _grade(summary_table(spark, tables_dir))


def best_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = research_panel(spark, tables_dir, pin=True)
    return dg.best_factor(spark, panel, run_dir(spark, "best_factor"))


def factor_tearsheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.factor_tearsheet(signal_report_of(spark, tables_dir).pin("ic_series", "bucket_returns"))


def daily_research_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly job: merge landed batches into the store, rebuild the factor
    table and publish the built-in report.  Rerunning with no new batches gives
    the same rows and leaves the store unchanged."""
    t = Tables(spark, tables_dir)
    store = _store_for(spark, "daily_research_run", tables_dir)
    st.refresh_all(store, t.price_feed)
    panel = pn.ResearchPanel(store.prices, store.volumes, t.universe).pin()
    return dg.builtin_report(spark, panel, run_dir(spark, "daily_research_run"))
