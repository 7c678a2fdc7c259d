"""DuckDB SQL stating what some queries return, used to test them.

Each statement runs over the input tables registered as views under their
names (``universe``, ``prices``, ``volumes``, ``price_feed``, ``signals``).
They are written independently of the Spark plans (plain cross joins,
correlated tie counts, DuckDB's own ``corr``) so that a shared misreading is
less likely.
"""

from __future__ import annotations

# the research panel: listed tickers with at least 200 finite closes, on every
# date with a finite close of a listed ticker
PANEL_CTE = """
WITH px AS (
  SELECT date, ticker, CASE WHEN isfinite(close) THEN close END AS close
  FROM prices WHERE ticker IN (SELECT ticker FROM universe)
), cal AS (
  SELECT date, row_number() OVER (ORDER BY date) AS session
  FROM (SELECT DISTINCT date FROM px WHERE close IS NOT NULL)
), kept AS (
  SELECT ticker FROM px GROUP BY ticker HAVING count(close) >= 200
), vol AS (
  SELECT date, ticker, max(CASE WHEN isfinite(volume) THEN volume END) AS volume
  FROM volumes WHERE ticker IN (SELECT ticker FROM universe) GROUP BY date, ticker
), vdates AS (
  SELECT DISTINCT date FROM volumes
), pxu AS (
  SELECT date, ticker, max(close) AS close FROM px GROUP BY date, ticker
), panel AS (
  SELECT c.date, k.ticker, c.session, p.close,
         CASE WHEN v.volume IS NOT NULL THEN v.volume
              WHEN c.date IN (SELECT date FROM vdates) THEN 0.0 END AS volume
  FROM cal c CROSS JOIN kept k
  LEFT JOIN pxu p ON p.date = c.date AND p.ticker = k.ticker
  LEFT JOIN vol v ON v.date = c.date AND v.ticker = k.ticker
)
"""

LOAD_PANEL_SQL = PANEL_CTE + "SELECT date, ticker, close, volume FROM panel"

ALIGN_VOLUMES_SQL = PANEL_CTE + "SELECT date, ticker, volume FROM panel"

MIN_HISTORY_FILTER_SQL = """
SELECT ticker, count(CASE WHEN isfinite(close) THEN 1 END) AS n_closes,
       count(CASE WHEN isfinite(close) THEN 1 END) >= 200 AS kept
FROM prices WHERE ticker IN (SELECT ticker FROM universe) GROUP BY ticker
"""

ALIGN_CALENDAR_SQL = """
WITH px AS (
  SELECT date, ticker, CASE WHEN isfinite(close) THEN close END AS close
  FROM prices WHERE ticker IN (SELECT ticker FROM universe)
), d AS (SELECT DISTINCT date FROM px WHERE close IS NOT NULL),
t AS (SELECT DISTINCT ticker FROM px WHERE close IS NOT NULL)
SELECT d.date, t.ticker, (SELECT max(close) FROM px WHERE px.date = d.date AND px.ticker = t.ticker) AS close
FROM d CROSS JOIN t
"""

LATEST_DATE_SQL = "SELECT max(date) AS latest_date FROM prices"

SELECT_UNIVERSE_SQL = "SELECT position, ticker FROM universe ORDER BY position LIMIT 30"

TICKER_HISTORY_SQL = """
SELECT date, close FROM prices
WHERE ticker = (SELECT ticker FROM universe ORDER BY position LIMIT 1) AND isfinite(close)
"""

SCAN_BARS_SQL = """
SELECT 'prices' AS store, date, ticker, close AS value FROM prices
UNION ALL SELECT 'volumes', date, ticker, volume FROM volumes
"""

# one finite value per (factor, date, ticker); keys with two values are left out
VALIDATE_SIGNALS_SQL = """
SELECT factor, date, ticker, min(signal) + 0.0 AS signal
FROM signals WHERE isfinite(signal)
GROUP BY factor, date, ticker HAVING count(DISTINCT signal) = 1
"""


# average position of the tie group: rank plus half the number of other ties
CROSS_RANK_SQL = "WITH clean AS (" + VALIDATE_SIGNALS_SQL + ")" + """
SELECT factor, date, ticker,
       (rank() OVER (PARTITION BY factor, date ORDER BY signal)
        + (count(*) OVER (PARTITION BY factor, date, signal) - 1) / 2.0)
       / count(*) OVER (PARTITION BY factor, date) AS rank
FROM clean
"""

PERIOD_RETURN_SQL = PANEL_CTE + """
, f AS (
  SELECT date, ticker, session,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY session
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM panel
), r AS (
  SELECT date, ticker,
         filled / nullif(lag(filled) OVER (PARTITION BY ticker ORDER BY session), 0) - 1 AS ret
  FROM f
)
SELECT date, ticker, CASE WHEN isfinite(ret) THEN ret END AS ret FROM r
"""

PRICE_CHANGES_SQL = PANEL_CTE + """
, l AS (
  SELECT date, ticker, close, lag(close) OVER (PARTITION BY ticker ORDER BY session) AS prev FROM panel
)
SELECT date, ticker, close - prev AS diff,
       CASE WHEN close > 0 AND prev > 0 THEN ln(close) - ln(prev) END AS log_diff
FROM l
"""

ROLLING_STATS_SQL = PANEL_CTE + """
SELECT date, ticker,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mean,
  CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS std,
  CASE WHEN count(close) OVER w = 20 THEN max(close) OVER w END AS max
FROM panel
WINDOW w AS (PARTITION BY ticker ORDER BY session ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

RUNNING_SUM_SQL = PANEL_CTE + """
SELECT date, ticker,
  CASE WHEN volume IS NOT NULL THEN sum(volume) OVER (PARTITION BY ticker ORDER BY session
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS total
FROM panel
"""

FORWARD_RETURNS_CTE = PANEL_CTE + """
, leads AS (
  SELECT p.date, p.ticker, h.horizon,
         lead(p.close, h.horizon) OVER (PARTITION BY p.ticker, h.horizon ORDER BY p.session) AS fwd_close,
         p.close
  FROM panel p CROSS JOIN (VALUES (1), (5), (10), (20), (60)) h(horizon)
), fwd AS (
  SELECT date, ticker, horizon,
         CASE WHEN isfinite(fwd_close / nullif(close, 0) - 1) THEN fwd_close / nullif(close, 0) - 1 END AS fwd_return
  FROM leads
)
"""

FORWARD_RETURNS_SQL = FORWARD_RETURNS_CTE + "SELECT date, ticker, horizon, fwd_return FROM fwd"

CLEAN_CTE = """
, clean AS (""" + VALIDATE_SIGNALS_SQL + """)
"""

PAIRS_CTE = FORWARD_RETURNS_CTE + CLEAN_CTE + """
, pairs AS (
  SELECT c.factor, c.date, c.ticker, f.horizon, c.signal, f.fwd_return
  FROM clean c JOIN fwd f ON f.date = c.date AND f.ticker = c.ticker
  WHERE f.fwd_return IS NOT NULL
)
"""

PAIR_SIGNAL_RETURNS_SQL = PAIRS_CTE + "SELECT * FROM pairs"

# Spearman correlation per factor, horizon and date over the pairs present
IC_CTE = PAIRS_CTE + """
, ranked AS (
  SELECT factor, horizon, date,
    rank() OVER (PARTITION BY factor, horizon, date ORDER BY signal)
      + (count(*) OVER (PARTITION BY factor, horizon, date, signal) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY factor, horizon, date ORDER BY fwd_return)
      + (count(*) OVER (PARTITION BY factor, horizon, date, fwd_return) - 1) / 2.0 AS ry
  FROM pairs
), stats AS (
  SELECT factor, horizon, date, count(*) AS n_pairs,
         CASE WHEN count(*) >= 10 AND var_samp(rx) > 0 AND var_samp(ry) > 0 THEN corr(rx, ry) END AS ic
  FROM ranked GROUP BY factor, horizon, date
), dates AS (
  SELECT DISTINCT c.factor, c.date, h.horizon
  FROM clean c CROSS JOIN (VALUES (1), (5), (10), (20), (60)) h(horizon)
  WHERE c.date IN (SELECT date FROM cal)
), ic AS (
  SELECT d.factor, d.horizon, d.date, coalesce(s.n_pairs, 0) AS n_pairs, s.ic
  FROM dates d LEFT JOIN stats s ON s.factor = d.factor AND s.horizon = d.horizon AND s.date = d.date
)
"""

IC_SERIES_SQL = IC_CTE + "SELECT * FROM ic"

IC_SUMMARY_SQL = IC_CTE + """
, f AS (SELECT DISTINCT factor FROM clean)
, s AS (
  SELECT factor, avg(ic) AS mean_ic, stddev_samp(ic) AS ic_std,
         -- corr leaves rounding residue where the exact rank correlation is 0
         count(CASE WHEN round(ic, 12) > 0 THEN 1 END) / count(*) AS ic_positive
  FROM ic WHERE horizon = 1 GROUP BY factor
)
SELECT f.factor, s.mean_ic, s.ic_std,
       CASE WHEN s.ic_std > 0 THEN s.mean_ic / s.ic_std * sqrt(252) ELSE 0.0 END AS icir,
       s.ic_positive
FROM f LEFT JOIN s USING (factor)
"""

IC_DECAY_SQL = IC_CTE + """
SELECT f.factor, h.horizon, avg(ic.ic) AS mean_ic
FROM (SELECT DISTINCT factor FROM clean) f CROSS JOIN (VALUES (1), (5), (10), (20), (60)) h(horizon)
LEFT JOIN ic ON ic.factor = f.factor AND ic.horizon = h.horizon
GROUP BY f.factor, h.horizon
"""

SCHEDULE_CTE = PANEL_CTE + """
, per AS (
  SELECT 'month' AS freq, date, last_day(date) AS period_end FROM cal
  UNION ALL
  SELECT 'week', date, CAST(date_trunc('week', date) AS DATE) + 6 FROM cal
), picked AS (
  SELECT freq, 'last_session' AS schedule, max(date) AS rebalance_date FROM per GROUP BY freq, period_end
  UNION ALL
  SELECT freq, 'calendar_label', date FROM per WHERE date = period_end
)
"""

REBALANCE_DATES_SQL = SCHEDULE_CTE + """
SELECT freq, schedule, rebalance_date,
       CAST(row_number() OVER (PARTITION BY freq, schedule ORDER BY rebalance_date) AS INTEGER) AS rebalance_no
FROM picked
"""

ON_REBALANCE_CTE = SCHEDULE_CTE + CLEAN_CTE + """
, on_rebal AS (
  SELECT c.*, count(*) OVER (PARTITION BY c.factor, c.date) AS n_signals
  FROM clean c
  WHERE c.date IN (SELECT rebalance_date FROM picked WHERE freq = 'month' AND schedule = 'last_session')
)
"""

QUANTILE_BUCKETS_SQL = ON_REBALANCE_CTE + """
SELECT factor, date AS rebalance_date, ticker, n_signals,
  CAST(greatest(1, ceil((row_number() OVER (PARTITION BY factor, date ORDER BY signal, ticker) - 1) * 5.0
                        / (n_signals - 1))) AS INTEGER) AS bucket
FROM on_rebal WHERE n_signals >= 10
"""

TOP_HOLDINGS_SQL = ON_REBALANCE_CTE + """
, numbered AS (
  SELECT factor, date, ticker, n_signals,
         row_number() OVER (PARTITION BY factor, date ORDER BY signal DESC, ticker) AS r
  FROM on_rebal WHERE n_signals >= 10
)
SELECT factor, date AS rebalance_date, ticker, n_signals FROM numbered
WHERE r <= greatest(1, n_signals // 5)
"""

ORACLE_SQL: dict[str, str] = {
    "load_panel": LOAD_PANEL_SQL,
    "align_volumes": ALIGN_VOLUMES_SQL,
    "min_history_filter": MIN_HISTORY_FILTER_SQL,
    "align_calendar": ALIGN_CALENDAR_SQL,
    "latest_date": LATEST_DATE_SQL,
    "select_universe": SELECT_UNIVERSE_SQL,
    "ticker_history": TICKER_HISTORY_SQL,
    "scan_bars": SCAN_BARS_SQL,
    "validate_signals": VALIDATE_SIGNALS_SQL,
    "cross_rank": CROSS_RANK_SQL,
    "period_return": PERIOD_RETURN_SQL,
    "price_changes": PRICE_CHANGES_SQL,
    "rolling_stats": ROLLING_STATS_SQL,
    "running_sum": RUNNING_SUM_SQL,
    "forward_returns": FORWARD_RETURNS_SQL,
    "pair_signal_returns": PAIR_SIGNAL_RETURNS_SQL,
    "ic_series": IC_SERIES_SQL,
    "ic_summary": IC_SUMMARY_SQL,
    "ic_decay": IC_DECAY_SQL,
    "rebalance_dates": REBALANCE_DATES_SQL,
    "quantile_buckets": QUANTILE_BUCKETS_SQL,
    "top_holdings": TOP_HOLDINGS_SQL,
}
