"""Bucket portfolios, long/short spreads and turnover.

On each rebalance date a signal's names are sorted into ``Q`` buckets (bucket
1 lowest) and held, equally weighted, over the sessions up to the next
rebalance date.  Everything keyed by session alone (the schedule, the holding
periods) is calendar-sized: at most one row per trading day, bounded by the
length of the history rather than the data, so it is broadcast and the
single-partition windows that number it are cheap.  Everything keyed by
factor and ticker stays distributed: bucket assignment ranks within
``(factor, date)``, holdings join the broadcast period map, and returns are
aggregated by ``(factor, bucket, date)`` with partial aggregation.

Series windows (equity, drawdown, rolling Sharpe) run per ``(factor, series)``;
one series holds at most one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.functions.numeric import SQRT_252, annualised_ratio, finite

N_BUCKETS = 5
TCOST_BPS = 10.0
ROLLING_SHARPE_WINDOW = 63
FREQS = ("month", "week")
SCHEDULES = ("last_session", "calendar_label")


def _period_end(freq: str) -> F.Column:
    d = F.col("date")
    if freq == "month":
        return F.last_day(d)
    if freq == "week":
        return F.date_add(F.date_trunc("week", d).cast("date"), 6)
    raise ValueError(f"freq must be one of {FREQS}, got {freq!r}")


def rebalance_schedule(calendar: DataFrame, freq: str = "month", schedule: str = "last_session") -> DataFrame:
    """``(rebalance_date)`` for one frequency and schedule.

    ``last_session``: the last session of every calendar period holding
    sessions, the final partial period included.  ``calendar_label``: the
    period's last calendar day (month end or Sunday) only when it is itself a
    session.
    """
    sessions = calendar.select("date").withColumn("period_end", _period_end(freq))
    if schedule == "last_session":
        return sessions.groupBy("period_end").agg(F.max("date").alias("rebalance_date")).select(
            "rebalance_date"
        )
    if schedule == "calendar_label":
        return sessions.filter(F.col("date") == F.col("period_end")).select(
            F.col("date").alias("rebalance_date")
        )
    raise ValueError(f"schedule must be one of {SCHEDULES}, got {schedule!r}")


def rebalance_dates(calendar: DataFrame) -> DataFrame:
    """``(freq, schedule, rebalance_date, rebalance_no)`` for all four
    combinations; ``rebalance_no`` numbers each combination's dates from 1."""
    parts = [
        rebalance_schedule(calendar, f, s).select(
            F.lit(f).alias("freq"), F.lit(s).alias("schedule"), "rebalance_date"
        )
        for f in FREQS
        for s in SCHEDULES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("freq", "schedule").orderBy("rebalance_date")
    return out.withColumn("rebalance_no", F.row_number().over(w).cast("int"))


def holding_periods(calendar: DataFrame, schedule: DataFrame) -> DataFrame:
    """``(date, rebalance_date, first_day)``: each session ``s`` with
    ``d_k < s <= d_{k+1}`` tagged with ``d_k``; sessions after the last
    rebalance date are not held.  ``first_day`` marks a period's first
    session.  Calendar-sized."""
    marks = calendar.select("date").join(
        F.broadcast(schedule.select(F.col("rebalance_date").alias("date"), F.lit(True).alias("is_rebal"))),
        "date",
        "left",
    )
    w = Window.orderBy("date")
    tagged = marks.select(
        "date",
        F.last(F.when(F.col("is_rebal"), F.col("date")), ignorenulls=True)
        .over(w.rowsBetween(Window.unboundedPreceding, -1))
        .alias("rebalance_date"),
        F.max(F.when(F.col("is_rebal"), F.col("date"))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("last_rebalance"),
    )
    held = tagged.filter(
        F.col("rebalance_date").isNotNull() & (F.col("date") <= F.col("last_rebalance"))
    )
    first = F.row_number().over(Window.partitionBy("rebalance_date").orderBy("date")) == 1
    return held.select("date", "rebalance_date", first.alias("first_day"))


def _on_rebalance(signals: DataFrame, schedule: DataFrame, n_buckets: int) -> DataFrame:
    """Signals on rebalance dates where the factor has at least ``2Q`` names."""
    on = signals.join(
        F.broadcast(schedule.select(F.col("rebalance_date").alias("date"))), "date", "left_semi"
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("factor", "date"))
    return (
        on.withColumn("n_signals", n)
        .filter(F.col("n_signals") >= 2 * n_buckets)
        .withColumnRenamed("date", "rebalance_date")
    )


def quantile_buckets(signals: DataFrame, schedule: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """``(factor, rebalance_date, ticker, n_signals, bucket)``.

    Names are numbered ``r = 1..n`` by signal, ties by ticker (binary order);
    ``bucket = max(1, ceil((r - 1) * Q / (n - 1)))``, computed in integers, so
    buckets are right-closed cuts at ``1 + (n - 1) * i / Q``.
    """
    q = _on_rebalance(signals, schedule, n_buckets)
    r = F.row_number().over(Window.partitionBy("factor", "rebalance_date").orderBy("signal", "ticker"))
    n = F.col("n_signals")
    bucket = F.greatest(
        F.lit(1), F.floor(((r - 1) * n_buckets + (n - 2)) / (n - 1))
    ).cast("int")
    return q.select("factor", "rebalance_date", "ticker", "n_signals", bucket.alias("bucket"))


def bucket_holdings(buckets: DataFrame, periods: DataFrame, panel_tickers: DataFrame) -> DataFrame:
    """``(factor, date, ticker, rebalance_date, bucket)``: buckets formed at
    ``d_k`` held on every session of ``(d_k, d_{k+1}]``; tickers outside the
    panel are left out."""
    held = buckets.join(
        F.broadcast(periods.select("date", "rebalance_date")), "rebalance_date"
    ).join(panel_tickers.select("ticker"), "ticker", "left_semi")
    return held.select("factor", "date", "ticker", "rebalance_date", "bucket")


def bucket_returns(
    buckets: DataFrame,
    periods: DataFrame,
    daily_returns: DataFrame,
    panel_tickers: DataFrame,
    n_buckets: int = N_BUCKETS,
    tcost_bps: float = TCOST_BPS,
) -> DataFrame:
    """``(factor, bucket, date, ret)`` for every session of every period in
    which the factor qualified, and every bucket ``1..Q``.

    ``ret`` is the mean of the members' defined daily returns, less
    ``tcost_bps / 10000`` on the period's first session; 0 when no member has a
    defined return or the bucket has no panel member.
    """
    # each daily return tagged with the holding period it falls in (a broadcast
    # of the calendar-sized period map), then joined to the memberships formed
    # at that period's rebalance: only returns and memberships shuffle, and the
    # partial aggregate by (factor, bucket, date) runs right after the join
    tagged = daily_returns.select("date", "ticker", "ret").join(
        F.broadcast(periods.select("date", "rebalance_date")), "date"
    )
    members = buckets.select("factor", "rebalance_date", "ticker", "bucket").join(
        panel_tickers.select("ticker"), "ticker", "left_semi"
    )
    means = (
        members.join(tagged, ["rebalance_date", "ticker"])
        .groupBy("factor", "bucket", "date")
        .agg(F.avg("ret").alias("mean_ret"))
    )
    frame = (
        buckets.select("factor", "rebalance_date")
        .distinct()
        .join(F.broadcast(periods), "rebalance_date")
        .select(
            "factor",
            "date",
            "first_day",
            F.explode(F.sequence(F.lit(1), F.lit(n_buckets))).alias("bucket"),
        )
    )
    cost = F.when(F.col("first_day"), F.lit(tcost_bps / 10000.0)).otherwise(F.lit(0.0))
    return frame.join(means, ["factor", "bucket", "date"], "left").select(
        "factor",
        F.col("bucket").cast("int").alias("bucket"),
        "date",
        F.coalesce(F.col("mean_ret") - cost, F.lit(0.0)).alias("ret"),
    )


def long_short_returns(bucket_ret: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """``(factor, date, ls_return)``: bucket ``Q`` minus bucket 1.  Both legs pay
    the same entry cost, so it cancels here."""
    return bucket_ret.groupBy("factor", "date").agg(
        (
            F.max(F.when(F.col("bucket") == n_buckets, F.col("ret")))
            - F.max(F.when(F.col("bucket") == 1, F.col("ret")))
        ).alias("ls_return")
    )


def series_returns(bucket_ret: DataFrame, ls_ret: DataFrame) -> DataFrame:
    """``(factor, series, date, ret)`` with series ``bucket_N`` and ``long_short``."""
    buckets = bucket_ret.select(
        "factor", F.concat(F.lit("bucket_"), F.col("bucket").cast("string")).alias("series"), "date", "ret"
    )
    ls = ls_ret.select("factor", F.lit("long_short").alias("series"), "date", F.col("ls_return").alias("ret"))
    return buckets.unionByName(ls)


def equity_curve(series: DataFrame) -> DataFrame:
    """Adds ``equity``: running product of ``1 + ret`` in date order per
    ``(factor, series)``, starting at ``1 + first return``."""
    w = Window.partitionBy("factor", "series").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("equity", F.product(F.lit(1.0) + F.col("ret")).over(w))


def drawdown(equity: DataFrame, keys: tuple[str, ...] = ("factor", "series")) -> DataFrame:
    """Adds ``peak`` (running maximum of equity, starting at the first equity)
    and ``drawdown = (equity - peak) / peak``, NULL where the peak is 0."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return equity.withColumn("peak", F.max("equity").over(w)).withColumn(
        "drawdown", finite(F.try_divide(F.col("equity") - F.col("peak"), F.col("peak")))
    )


def max_drawdown(ls_drawdown: DataFrame, factors: DataFrame) -> DataFrame:
    """``(factor, max_drawdown)``: worst long/short drawdown, NULL without rows."""
    worst = ls_drawdown.groupBy("factor").agg(F.min("drawdown").alias("max_drawdown"))
    return factors.select("factor").join(worst, "factor", "left")


def long_short_performance(ls_ret: DataFrame, factors: DataFrame) -> DataFrame:
    """``(factor, n_days, mean_return, std_return, sharpe, annual_return)``."""
    agg = ls_ret.groupBy("factor").agg(
        F.count("ls_return").alias("n_days"),
        F.avg("ls_return").alias("mean_return"),
        F.stddev_samp("ls_return").alias("std_return"),
    )
    return factors.select("factor").join(agg, "factor", "left").select(
        "factor",
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        "mean_return",
        "std_return",
        annualised_ratio(F.col("mean_return"), F.col("std_return")).alias("sharpe"),
        finite(F.pow(F.lit(1.0) + F.col("mean_return"), F.lit(252.0)) - F.lit(1.0)).alias("annual_return"),
    )


def rolling_sharpe(ls_ret: DataFrame, window: int = ROLLING_SHARPE_WINDOW) -> DataFrame:
    """``(factor, date, rolling_sharpe)`` over the last ``window`` returns."""
    w = Window.partitionBy("factor").orderBy("date").rowsBetween(-(window - 1), 0)
    mean = F.avg("ls_return").over(w)
    std = F.stddev_samp("ls_return").over(w)
    full = F.count("ls_return").over(w) == window
    value = F.when(full & (std > 0), finite(mean / std * F.lit(SQRT_252)))
    return ls_ret.select("factor", "date", value.alias("rolling_sharpe"))


def top_holdings(signals: DataFrame, schedule: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """``(factor, rebalance_date, ticker, n_signals)``: the ``max(1, n // Q)``
    highest signals on qualifying rebalance dates, ties to the smaller ticker."""
    q = _on_rebalance(signals, schedule, n_buckets)
    r = F.row_number().over(
        Window.partitionBy("factor", "rebalance_date").orderBy(F.desc("signal"), F.asc("ticker"))
    )
    k = F.greatest(F.lit(1), F.floor(F.col("n_signals") / n_buckets))
    return q.withColumn("_r", r).filter(F.col("_r") <= k).select(
        "factor", "rebalance_date", "ticker", "n_signals"
    )


def rebalance_transitions(top: DataFrame) -> DataFrame:
    """``(factor, rebalance_date, prev_rebalance_date, prev_size)`` for each
    qualifying rebalance after the factor's first, bridging skipped ones."""
    sets = top.groupBy("factor", "rebalance_date").agg(F.count(F.lit(1)).alias("size"))
    w = Window.partitionBy("factor").orderBy("rebalance_date")
    return (
        sets.select(
            "factor",
            "rebalance_date",
            F.lag("rebalance_date").over(w).alias("prev_rebalance_date"),
            F.lag("size").over(w).alias("prev_size"),
        ).filter(F.col("prev_rebalance_date").isNotNull())
    )


def holding_exits(top: DataFrame) -> DataFrame:
    """``(factor, rebalance_date, prev_rebalance_date, ticker)``: names in the
    previous qualifying long set but not the current one."""
    trans = rebalance_transitions(top).select("factor", "rebalance_date", "prev_rebalance_date")
    prev_members = trans.join(
        top.select("factor", F.col("rebalance_date").alias("prev_rebalance_date"), "ticker"),
        ["factor", "prev_rebalance_date"],
    )
    current = top.select("factor", "rebalance_date", "ticker")
    return prev_members.join(current, ["factor", "rebalance_date", "ticker"], "left_anti").select(
        "factor", "rebalance_date", "prev_rebalance_date", "ticker"
    )


def turnover(top: DataFrame) -> DataFrame:
    """``(factor, rebalance_date, turnover)``: the share of the previous set that
    exits, for each qualifying rebalance after the factor's first."""
    exits = holding_exits(top).groupBy("factor", "rebalance_date").agg(F.count(F.lit(1)).alias("n_exits"))
    return rebalance_transitions(top).join(exits, ["factor", "rebalance_date"], "left").select(
        "factor", "rebalance_date", (F.coalesce("n_exits", F.lit(0)) / F.col("prev_size")).alias("turnover")
    )


def turnover_cost(
    ls_ret: DataFrame, buckets: DataFrame, periods: DataFrame, n_buckets: int = N_BUCKETS, tcost_bps: float = TCOST_BPS
) -> DataFrame:
    """``(factor, date, ls_return, long_turnover, short_turnover, cost, net_return)``.

    ``ls_ret`` is the spread before any cost.  On the first session of each holding
    period both legs pay for the share of names that they replaced, for all of them
    the first time."""
    out = ls_ret.join(F.broadcast(periods), "date")
    for leg, bucket in (("long_turnover", n_buckets), ("short_turnover", 1)):
        replaced = turnover(buckets.where(F.col("bucket") == bucket)).withColumnRenamed("turnover", leg)
        out = out.join(replaced, ["factor", "rebalance_date"], "left").withColumn(
            leg, F.when(F.col("first_day"), F.coalesce(leg, F.lit(1.0))).otherwise(0.0)
        )
    cost = (F.col("long_turnover") + F.col("short_turnover")) * (tcost_bps / 10000.0)
    return out.select(
        "factor", "date", "ls_return", "long_turnover", "short_turnover",
        cost.alias("cost"), (F.col("ls_return") - cost).alias("net_return"),
    )


def average_turnover(top: DataFrame, factors: DataFrame) -> DataFrame:
    """``(factor, n_transitions, avg_turnover)``: mean share of the previous
    long set that exits at each transition; 0 with none."""
    agg = turnover(top).groupBy("factor").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.avg("turnover").alias("avg_turnover")
    )
    return factors.select("factor").join(agg, "factor", "left").select(
        "factor",
        F.coalesce("n_transitions", F.lit(0)).cast("bigint").alias("n_transitions"),
        F.coalesce("avg_turnover", F.lit(0.0)).alias("avg_turnover"),
    )
