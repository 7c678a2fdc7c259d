"""Long portfolios of a signal's best names, held with drifting weights and paid for by what is traded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.operators.timeseries import to_date
from factorlane.session import ensure_checkpoint_dir


def purchases(top: DataFrame, starts: DataFrame, prices: DataFrame) -> DataFrame:
    """``(factor, start, end, ticker, paid, grown, n_names)``: what each factor buys at ``start``, for which
    price, and what a unit of it has become at ``end``, the factor's next rebalance (NULL if none)."""
    days = top.select(F.col("rebalance_date").alias("date")).distinct()  # at most one a session
    quotes = prices.join(F.broadcast(days), "date", "left_semi")
    return (
        top.select("factor", F.col("rebalance_date").alias("start"), "ticker")
        .join(starts.select("factor", "start", "end"), ["factor", "start"])
        .join(quotes.select(F.col("date").alias("start"), "ticker", F.col("price").alias("paid")), ["start", "ticker"])
        .join(quotes.select(F.col("date").alias("end"), "ticker", F.col("price").alias("sold_for")), ["end", "ticker"], "left")
        .select(
            "factor", "start", "end", "ticker", "paid", (F.col("sold_for") / F.col("paid")).alias("grown"),
            F.count("*").over(Window.partitionBy("factor", "start")).alias("n_names"),
        )
    )


def portfolio_backtest(
    top: DataFrame, bars: DataFrame, calendar: DataFrame, tcost_bps: float = 10.0, slippage_bps: float = 5.0
) -> DataFrame:
    """``(factor, date, value, traded, cost, n_names)`` from each factor's first date in ``top`` on.

    On each of these dates the whole value goes in equal parts into the names that have had
    a close above 0 (into cash if none has); shares are kept until the next one.  ``traded``
    is the sum of all weight changes, ``cost`` its price, and ``value`` starts from 1 and is
    taken after cost.

    Costs are a share of the value, so a portfolio's value is a running product over its
    rebalances times the growth since the last one: no session has to wait for another.

    Trades need prices of rebalance dates only.  All other prices are moved once, marked with the
    last date on which any factor trades: purchases meet them by ticker and this date, and growth is
    added up where they meet.
    """
    price = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(to_date())
    prices = bars.select("date", "ticker", price.alias("price")).where("price is not null")
    # one row a session
    days = top.select(F.col("rebalance_date").alias("date"), F.col("rebalance_date").alias("trades")).distinct()
    in_order = Window.orderBy("date")
    sessions = calendar.join(F.broadcast(days), "date", "left").select(
        "date",
        F.row_number().over(in_order).alias("no"),
        F.count("*").over(Window.partitionBy()).alias("n"),
        F.last("trades", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("since"),
    )
    by_factor = Window.partitionBy("factor").orderBy("start")
    starts = (
        top.select("factor", F.col("rebalance_date").alias("start")).distinct()
        .join(F.broadcast(sessions.select(F.col("date").alias("start"), "no", "n")), "start")
        .withColumn("end", F.lead("start").over(by_factor))
        .withColumn("last", F.coalesce(F.lead("no").over(by_factor) - 1, F.col("n").cast("int")))
    )
    held = (
        starts.select("factor", "start", F.explode(F.sequence("no", "last")).alias("no"))
        .join(F.broadcast(sessions.select("date", "no", "since")), "no").drop("no")
    )

    ensure_checkpoint_dir(top.sparkSession)
    bought = purchases(top, starts, prices).checkpoint()

    # a factor that skips dates on which others trade keeps its names over several of them
    kept = held.where("date > start").select("factor", "start", "since").distinct()
    growth = (
        bought.select("factor", "start", "ticker", "paid").join(kept, ["factor", "start"])
        .join(prices.join(F.broadcast(sessions.select("date", "since")), "date"), ["since", "ticker"])
        .groupBy("factor", "start", "date").agg(F.avg(F.col("price") / F.col("paid")).alias("growth"))
    )

    sold = bought.where("end is not null")
    share = F.col("grown") / F.sum("grown").over(Window.partitionBy("factor", "start"))
    changes = bought.select("factor", "start", "ticker", (1 / F.col("n_names")).alias("w")).unionByName(
        sold.select("factor", F.col("end").alias("start"), "ticker", (-share).alias("w"))
    )
    traded = (
        changes.groupBy("factor", "start", "ticker").agg(F.abs(F.sum("w")).alias("w"))
        .groupBy("factor", "start").agg(F.sum("w").alias("traded"))
    )
    names = bought.groupBy("factor", "start").agg(F.first("n_names").alias("n_names"))
    arrived = sold.groupBy("factor", F.col("end").alias("start")).agg(F.avg("grown").alias("before"))
    rate = (tcost_bps + slippage_bps) / 10_000
    steps = (
        starts.select("factor", "start")
        .join(traded, ["factor", "start"], "left").join(names, ["factor", "start"], "left").join(arrived, ["factor", "start"], "left")
        .na.fill({"traded": 0.0, "n_names": 0, "before": 1.0})
        .withColumn("invested", F.product(F.col("before") * (1 - F.col("traded") * rate)).over(by_factor))
    )
    first_day = F.col("date") == F.col("start")
    fee = F.col("invested") * F.col("traded") * rate / (1 - F.col("traded") * rate)
    return (
        held.join(growth, ["factor", "start", "date"], "left").na.fill({"growth": 1.0}).join(steps, ["factor", "start"])
        .select(
            "factor",
            "date",
            (F.col("invested") * F.col("growth")).alias("value"),
            F.when(first_day, F.col("traded")).otherwise(0.0).alias("traded"),
            F.when(first_day, fee).otherwise(0.0).alias("cost"),
            "n_names",
        )
    )
