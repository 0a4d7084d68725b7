"""DuckDB SQL stating what the bar, signal and account jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names.  They are written for clarity, not speed, and serve
as an independent statement of the rules when testing the Spark jobs.
"""

# Current bars: latest delivery per (symbol, interval, open_time).
CURRENT_BARS = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, interval, open_time ORDER BY ingested_at DESC, bar_id DESC) AS rn
    FROM bars)
  WHERE rn = 1
)"""

# Price series with NaN / infinite closes as NULL, returns and 5-bar statistics.
FEATURES = CURRENT_BARS + """,
s AS (
  SELECT symbol, interval, open_time, CASE WHEN isfinite(close) THEN close END AS close FROM cur
),
f AS (
  SELECT *,
    lag(close) OVER (PARTITION BY symbol, interval ORDER BY open_time) AS prev,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS rolling_mean,
    CASE WHEN count(close) OVER w5 = 5 THEN stddev_samp(close) OVER w5 END AS rolling_std
  FROM s
  WINDOW w5 AS (PARTITION BY symbol, interval ORDER BY open_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT symbol, interval, open_time, close, rolling_mean, rolling_std,
    CASE WHEN close IS NULL OR prev IS NULL THEN NULL
         WHEN prev = 0 THEN CASE WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE END
         ELSE close / prev - 1 END AS returns
  FROM f
)"""

# Prepared rows, numbered from 0, with crossover, momentum and schedule columns.
SIGNALS = FEATURES + """,
p AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY open_time) - 1 AS step
  FROM r
  WHERE close IS NOT NULL AND returns IS NOT NULL AND rolling_mean IS NOT NULL AND rolling_std IS NOT NULL
),
m AS (
  SELECT *,
    CASE WHEN count(close) OVER ws = 5 THEN avg(close) OVER ws END AS short_ma,
    CASE WHEN count(close) OVER wl = 20 THEN avg(close) OVER wl END AS long_ma,
    CASE WHEN returns > 0 AND returns > rolling_std THEN 'buy'
         WHEN returns < 0 AND abs(returns) > rolling_std THEN 'sell' ELSE 'hold' END AS call,
    ['Strongly Bullish', 'Slightly Bullish', 'Neutral', 'Slightly Bearish', 'Strongly Bearish'][(step % 5) + 1] AS label
  FROM p
  WINDOW ws AS (PARTITION BY symbol, interval ORDER BY step ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         wl AS (PARTITION BY symbol, interval ORDER BY step ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
g AS (
  SELECT *,
    CASE WHEN short_ma IS NULL OR long_ma IS NULL OR abs(short_ma - long_ma) <= 1e-12 * abs(long_ma) THEN 0
         WHEN short_ma > long_ma THEN 1 ELSE -1 END AS regime,
    CASE WHEN contains(label, 'Bullish') THEN 'BUY' WHEN contains(label, 'Bearish') THEN 'SELL' ELSE 'HOLD' END AS cycle_action
  FROM m
),
sig AS (
  SELECT *,
    CASE WHEN regime = 1 AND coalesce(lag(regime) OVER w, 0) <> 1 THEN 'buy'
         WHEN regime = -1 AND coalesce(lag(regime) OVER w, 0) <> -1 THEN 'sell' END AS signal,
    coalesce(lag(call) OVER w, '') AS lagged_signal,
    lag(close) OVER w AS prev_close
  FROM g
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY step)
)"""

CLEAN_BARS = "WITH" + CURRENT_BARS + "\nSELECT * FROM cur"

SERIES_ROW_COUNTS = "WITH" + CURRENT_BARS + """
SELECT symbol, interval, count(*) AS n_bars, min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM cur GROUP BY symbol, interval"""

LAST_N_BARS = "WITH" + CURRENT_BARS + """
SELECT symbol, interval, open_time, close, rank_from_last::INTEGER AS rank_from_last FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY open_time DESC) AS rank_from_last FROM cur)
WHERE rank_from_last <= 100"""

DROP_INCOMPLETE = "WITH" + CURRENT_BARS + """
SELECT * FROM cur
WHERE bar_id IS NOT NULL AND symbol IS NOT NULL AND interval IS NOT NULL AND open_time IS NOT NULL
  AND close_time IS NOT NULL AND num_trades IS NOT NULL AND ingested_at IS NOT NULL
  AND coalesce(NOT isnan(open), false) AND coalesce(NOT isnan(high), false) AND coalesce(NOT isnan(low), false)
  AND coalesce(NOT isnan(close), false) AND coalesce(NOT isnan(volume), false)
  AND coalesce(NOT isnan(quote_volume), false) AND coalesce(NOT isnan(taker_buy_base_volume), false)
  AND coalesce(NOT isnan(taker_buy_quote_volume), false)"""

CONFLICTING_BARS = """
SELECT symbol, interval, open_time, count(*) AS n_rows, count(DISTINCT c) AS n_closes,
       min(c) AS min_close, max(c) AS max_close
FROM (SELECT *, CASE WHEN isfinite(close) THEN close END AS c FROM bars)
GROUP BY symbol, interval, open_time
HAVING count(DISTINCT c) >= 2"""

QUARANTINE_BAD_BARS = "WITH" + CURRENT_BARS + """
SELECT bar_id, symbol, interval, open_time,
  CASE WHEN symbol NOT IN (SELECT symbol FROM markets) THEN 'unknown_symbol'
       WHEN close IS NULL OR NOT isfinite(close) THEN 'missing_close'
       WHEN close <= 0 THEN 'nonpositive_close' END AS reason
FROM cur
WHERE symbol NOT IN (SELECT symbol FROM markets) OR close IS NULL OR NOT isfinite(close) OR close <= 0"""

BAR_GAPS = "WITH" + CURRENT_BARS + """,
l AS (
  SELECT symbol, interval, open_time, CASE interval WHEN '1s' THEN 1000000 ELSE 3600000000 END AS step_us,
         lag(open_time) OVER (PARTITION BY symbol, interval ORDER BY open_time) AS gap_after
  FROM cur WHERE interval IN ('1s', '1h')
)
SELECT symbol, interval, gap_after, open_time AS gap_before,
       (floor((epoch_us(open_time) - epoch_us(gap_after)) / step_us) - 1)::BIGINT AS missing_bars
FROM l
WHERE gap_after IS NOT NULL AND epoch_us(open_time) - epoch_us(gap_after) > step_us"""

SIMPLE_RETURNS = "WITH" + FEATURES + "\nSELECT symbol, interval, open_time, close, returns FROM r"

ROLLING_STATS = "WITH" + FEATURES + "\nSELECT symbol, interval, open_time, close, rolling_mean, rolling_std FROM r"

PREPARE_FEATURES = "WITH" + FEATURES + """
SELECT symbol, interval, open_time, close, returns, rolling_mean, rolling_std FROM r
WHERE close IS NOT NULL AND returns IS NOT NULL AND rolling_mean IS NOT NULL AND rolling_std IS NOT NULL"""

LATEST_FEATURES = "WITH" + SIGNALS + """
SELECT symbol, interval, arg_max(open_time, step) AS as_of, arg_max(returns, step) AS latest_return,
       arg_max(rolling_mean, step) AS rolling_mean, arg_max(rolling_std, step) AS rolling_std
FROM sig GROUP BY symbol, interval"""

MA_REGIME = "WITH" + SIGNALS + "\nSELECT symbol, interval, open_time, close, short_ma, long_ma, regime::INTEGER AS regime FROM sig"

CROSSOVER_SIGNALS = "WITH" + SIGNALS + """
SELECT symbol, interval, open_time, close, returns, rolling_mean, rolling_std, short_ma, long_ma, signal FROM sig"""

SIGNAL_MARKERS = "WITH" + SIGNALS + "\nSELECT symbol, interval, open_time, close, signal FROM sig WHERE signal IS NOT NULL"

MOMENTUM_SIGNAL = "WITH" + SIGNALS + "\nSELECT symbol, interval, open_time, returns, rolling_std, call FROM sig"

MOMENTUM_CALL_COUNTS = "WITH" + SIGNALS + """
SELECT symbol, interval, count(*) FILTER (WHERE call = 'buy') AS n_buy,
       count(*) FILTER (WHERE call = 'sell') AS n_sell, count(*) FILTER (WHERE call = 'hold') AS n_hold
FROM sig GROUP BY symbol, interval"""

LAGGED_SIGNAL = "WITH" + SIGNALS + "\nSELECT symbol, interval, open_time, close, returns, lagged_signal AS signal FROM sig"

CYCLIC_LABELS = "WITH" + SIGNALS + "\nSELECT symbol, interval, open_time, step, label, cycle_action AS action FROM sig"

# Accuracy of a call on one prepared row against the next row's return.
_NEXT_MOVE_SCORES = """
SELECT symbol, interval,
  count(*) FILTER (WHERE (c = 'buy' AND nxt > 0) OR (c = 'sell' AND nxt < 0)) AS correct,
  count(*) FILTER (WHERE c IN ('buy', 'sell') AND nxt IS NOT NULL) AS total,
  CASE WHEN count(*) FILTER (WHERE c IN ('buy', 'sell') AND nxt IS NOT NULL) = 0 THEN 0.0
       ELSE count(*) FILTER (WHERE (c = 'buy' AND nxt > 0) OR (c = 'sell' AND nxt < 0))
            / count(*) FILTER (WHERE c IN ('buy', 'sell') AND nxt IS NOT NULL) END AS accuracy
FROM (SELECT symbol, interval, lower({call}) AS c,
             lead(returns) OVER (PARTITION BY symbol, interval ORDER BY step) AS nxt FROM sig)
GROUP BY symbol, interval"""

CROSSOVER_ACCURACY = "WITH" + SIGNALS + _NEXT_MOVE_SCORES.format(call="signal")

CYCLIC_ACCURACY = "WITH" + SIGNALS + _NEXT_MOVE_SCORES.format(call="cycle_action")

REJECTED_SERIES = "WITH" + SIGNALS + """
SELECT symbol, interval, count(*) AS n_rows, count(*) FILTER (close <= 0) AS n_bad,
       min(open_time) FILTER (close <= 0) AS first_bad_time
FROM sig GROUP BY ALL HAVING count(*) FILTER (close <= 0) > 0"""

RESAMPLE_BARS = "WITH" + CURRENT_BARS + """,
t AS (
  SELECT *, date_trunc('hour', open_time) AS period_start, '1h' AS target FROM cur WHERE interval = '1s'
  UNION ALL
  SELECT *, date_trunc('day', open_time)::TIMESTAMP, '1d' FROM cur WHERE interval IN ('1s', '1h')
)
SELECT symbol, interval, target, period_start,
  arg_min(open, open_time) FILTER (isfinite(open) AND open > 0) AS open,
  max(high) FILTER (isfinite(high) AND high > 0) AS high,
  min(low) FILTER (isfinite(low) AND low > 0) AS low,
  arg_max(close, open_time) FILTER (isfinite(close) AND close > 0) AS close,
  sum(volume) FILTER (isfinite(volume)) AS volume,
  sum(quote_volume) FILTER (isfinite(quote_volume)) AS quote_volume,
  sum(num_trades)::BIGINT AS num_trades, count(*) AS n_bars
FROM t GROUP BY ALL"""

USD_PRICES = "WITH" + CURRENT_BARS + """,
asset AS (SELECT symbol, arg_min(quote_asset, market_id) AS quote_asset FROM markets GROUP BY symbol),
rate AS (
  SELECT currency, rate_time, arg_max(usd_per_unit, (published_at, rate_id)) AS rate
  FROM quote_rates WHERE isfinite(usd_per_unit) AND usd_per_unit > 0 GROUP BY ALL
),
rated AS (
  SELECT cur.*, quote_asset, CASE WHEN quote_asset = 'USD' THEN 1.0::DOUBLE ELSE rate END AS usd_rate
  FROM cur JOIN asset USING (symbol)
  ASOF LEFT JOIN rate ON rate.currency = asset.quote_asset AND rate.rate_time <= cur.close_time
)
SELECT symbol, interval, open_time, quote_asset, usd_rate,
  CASE WHEN isfinite(close) THEN close * usd_rate END AS close_usd,
  CASE WHEN isfinite(quote_volume) THEN quote_volume * usd_rate END AS quote_volume_usd
FROM rated"""

BUY_AND_HOLD_VALUE = "WITH" + SIGNALS + """
SELECT symbol, interval, arg_min(close, step) AS first_close, arg_max(close, step) AS last_close,
       1000 * arg_max(close, step) / arg_min(close, step) AS final_value
FROM sig GROUP BY symbol, interval HAVING min(close) > 0"""

CURRENT_SIGNALS = "WITH" + SIGNALS + """
SELECT symbol, interval, arg_max(open_time, step) AS as_of, arg_max(returns, step) AS latest_return,
       arg_max(rolling_mean, step) AS rolling_mean, arg_max(rolling_std, step) AS rolling_std,
       arg_max(call, step) AS momentum_call,
       arg_max(signal, step) FILTER (WHERE signal IS NOT NULL) AS last_cross_signal,
       max(open_time) FILTER (WHERE signal IS NOT NULL) AS last_cross_time
FROM sig GROUP BY symbol, interval"""


def _account(target: str) -> str:
    """Account columns for a target (1 buy, 0 sell, NULL keep) traded with 1000 cash."""
    return """,
t AS (
  SELECT *, """ + target + """ AS target FROM sig
  WHERE (symbol, interval) NOT IN (SELECT symbol, interval FROM sig WHERE close <= 0)
),
pos AS (
  SELECT *, coalesce(last_value(target IGNORE NULLS) OVER run, 0) AS position FROM t
  WINDOW run AS (PARTITION BY symbol, interval ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
gr AS (
  SELECT *, coalesce(lag(position) OVER w, 0) AS prev_position,
         CASE WHEN coalesce(lag(position) OVER w, 0) = 1 THEN close / prev_close ELSE 1.0 END AS growth
  FROM pos WINDOW w AS (PARTITION BY symbol, interval ORDER BY step)
),
acct AS (
  SELECT *, position::INTEGER AS pos_int, position <> prev_position AS executed,
         1000.0 * product(growth) OVER (PARTITION BY symbol, interval ORDER BY step
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS portfolio_value
  FROM gr
),
fin AS (
  SELECT *, CASE WHEN position = 1 THEN portfolio_value / close ELSE 0.0 END AS units,
         CASE WHEN position = 1 THEN 0.0 ELSE portfolio_value END AS cash
  FROM acct
)"""


_CYCLIC_TARGET = "CASE cycle_action WHEN 'BUY' THEN 1 WHEN 'SELL' THEN 0 END"
_CROSS_TARGET = "CASE signal WHEN 'buy' THEN 1 WHEN 'sell' THEN 0 END"
_MOMENTUM_TARGET = "CASE lagged_signal WHEN 'buy' THEN 1 WHEN 'sell' THEN 0 END"
_ACCOUNT_COLUMNS = "pos_int AS position, executed, units, cash, portfolio_value"

CYCLIC_BACKTEST = "WITH" + SIGNALS + _account(_CYCLIC_TARGET) + """
SELECT symbol, interval, open_time, close, short_ma, long_ma, signal, label, cycle_action AS action, """ + _ACCOUNT_COLUMNS + """
FROM fin"""

CROSSOVER_BACKTEST = "WITH" + SIGNALS + _account(_CROSS_TARGET) + """
SELECT symbol, interval, open_time, close,
       CASE signal WHEN 'buy' THEN 'BUY' WHEN 'sell' THEN 'SELL' ELSE 'HOLD' END AS action, """ + _ACCOUNT_COLUMNS + """
FROM fin"""

MOMENTUM_BACKTEST = "WITH" + SIGNALS + _account(_MOMENTUM_TARGET) + """
SELECT symbol, interval, open_time, close, lagged_signal AS signal,
       CASE WHEN returns > 0 THEN 'buy' WHEN returns < 0 THEN 'sell' ELSE 'hold' END AS actual,
       CASE lagged_signal WHEN 'buy' THEN 'BUY' WHEN 'sell' THEN 'SELL' ELSE 'HOLD' END AS action, """ + _ACCOUNT_COLUMNS + """
FROM fin"""

MOMENTUM_SCORES = "WITH" + SIGNALS + _account(_MOMENTUM_TARGET) + """
SELECT symbol, interval, arg_max(portfolio_value, step) AS final_value,
  count(*) FILTER (WHERE (lagged_signal = 'buy' AND returns > 0) OR (lagged_signal = 'sell' AND returns < 0)) AS correct,
  count(*) FILTER (WHERE lagged_signal IN ('buy', 'sell')) AS total,
  CASE WHEN count(*) FILTER (WHERE lagged_signal IN ('buy', 'sell')) = 0 THEN 0.0
       ELSE count(*) FILTER (WHERE (lagged_signal = 'buy' AND returns > 0) OR (lagged_signal = 'sell' AND returns < 0))
            / count(*) FILTER (WHERE lagged_signal IN ('buy', 'sell')) END AS accuracy
FROM fin GROUP BY symbol, interval"""

# Desk notes.
_LABEL_ACTION = "CASE WHEN contains(label, 'Bullish') THEN 'BUY' WHEN contains(label, 'Bearish') THEN 'SELL' ELSE 'HOLD' END"
_TEXT_ACTION = ("CASE WHEN contains(lower(coalesce(text, '')), 'buy') THEN 'BUY' "
                "WHEN contains(lower(coalesce(text, '')), 'sell') THEN 'SELL' ELSE 'HOLD' END")

SENTIMENT_SUMMARY = """
SELECT note_id, label, """ + _LABEL_ACTION + """ AS action,
  '\U0001F4CA Simulated Sentiment: ' || coalesce(label, '') || chr(10) || '→ Suggested action: ' || (""" + _LABEL_ACTION + """) AS summary
FROM sentiment_notes"""

TEXT_ACTION = "SELECT note_id, " + _TEXT_ACTION + " AS action FROM sentiment_notes"

LATEST_NOTE_ACTIONS = """
SELECT symbol, note_id, noted_at, label, """ + _LABEL_ACTION + """ AS label_action, """ + _TEXT_ACTION + """ AS text_action
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY noted_at DESC, note_id DESC) AS rn
      FROM sentiment_notes WHERE symbol IS NOT NULL)
WHERE rn = 1"""

STRATEGY_GRID_CHECK = """
SELECT grid_id, strategy,
  CASE WHEN strategy IS NULL OR strategy NOT IN ('crossover', 'momentum', 'cyclic') THEN 'unknown_strategy'
       WHEN initial_cash IS NULL OR isnan(initial_cash) OR initial_cash <= 0 THEN 'bad_cash'
       WHEN feature_window IS NULL OR feature_window < 2
         OR (strategy = 'crossover' AND (short_window IS NULL OR long_window IS NULL
                                         OR short_window < 1 OR short_window >= long_window)) THEN 'bad_window'
       WHEN NOT active THEN 'inactive'
       ELSE 'ok' END AS verdict
FROM strategy_grid"""

UNMATCHED_SYMBOLS = """
SELECT 'bars' AS source, symbol, count(*) AS n_rows FROM bars
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM markets) GROUP BY symbol
UNION ALL
SELECT 'candle_responses', symbol, count(*) FROM candle_responses
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM markets) GROUP BY symbol
UNION ALL
SELECT 'quote_responses', symbol, count(*) FROM quote_responses
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT base_asset FROM markets) GROUP BY symbol
UNION ALL
SELECT 'sentiment_notes', symbol, count(*) FROM sentiment_notes
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM markets) GROUP BY symbol"""


def _turnover(name: str, target: str) -> str:
    """Orders and holding spells of one strategy; each buy is held until the next executed sell."""
    return "SELECT * FROM (WITH" + SIGNALS + _account(target) + """,
ends AS (
  SELECT *, min(CASE WHEN executed AND pos_int = 0 THEN step END) OVER after AS sell_step,
            min(CASE WHEN executed AND pos_int = 0 THEN open_time END) OVER after AS sell_time,
            max(step) OVER whole AS series_last_step, max(open_time) OVER whole AS series_last_time
  FROM fin
  WINDOW after AS (PARTITION BY symbol, interval ORDER BY step ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
         whole AS (PARTITION BY symbol, interval)
)
SELECT '""" + name + """' AS strategy, symbol, interval, count(*) AS n_bars,
  count(*) FILTER (WHERE executed) AS n_orders,
  count(*) FILTER (WHERE executed AND pos_int = 1) AS n_buys,
  count(*) FILTER (WHERE executed AND pos_int = 0) AS n_sells,
  min(open_time) AS first_time, max(open_time) AS last_time,
  (epoch_us(max(open_time)) - epoch_us(min(open_time))) / 86400e6 AS span_days,
  CASE WHEN max(open_time) > min(open_time)
       THEN count(*) FILTER (WHERE executed) / ((epoch_us(max(open_time)) - epoch_us(min(open_time))) / 86400e6)
  END AS orders_per_day,
  avg(coalesce(sell_step, series_last_step) - step) FILTER (WHERE executed AND pos_int = 1) AS avg_hold_bars,
  avg(epoch_us(coalesce(sell_time, series_last_time)) - epoch_us(open_time)) FILTER (WHERE executed AND pos_int = 1)
    / 3600e6 AS avg_hold_hours
FROM ends GROUP BY symbol, interval)"""


STRATEGY_TURNOVER = "\nUNION ALL\n".join(
    _turnover(name, target)
    for name, target in (("cyclic", _CYCLIC_TARGET), ("crossover", _CROSS_TARGET), ("momentum", _MOMENTUM_TARGET))
)

TRADE_LOG = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS strategy, symbol, interval, open_time, CASE position WHEN 1 THEN 'BUY' ELSE 'SELL' END AS side, "
    "close AS price, portfolio_value / close AS units, cash AS cash_after, portfolio_value AS value_after "
    f"FROM ({backtest}) WHERE executed"
    for name, backtest in (("cyclic", CYCLIC_BACKTEST), ("crossover", CROSSOVER_BACKTEST), ("momentum", MOMENTUM_BACKTEST))
)

STRATEGY_FINAL_VALUES = "SELECT * FROM " + " JOIN ".join(
    f"(SELECT symbol, interval, arg_max(portfolio_value, open_time) AS {name}_value FROM ({backtest}) GROUP BY ALL)"
    + (" USING (symbol, interval)" if name != "cyclic" else "")
    for name, backtest in (("cyclic", CYCLIC_BACKTEST), ("crossover", CROSSOVER_BACKTEST), ("momentum", MOMENTUM_BACKTEST))
)

STRATEGY_LEADERBOARD = """
SELECT row_number() OVER (ORDER BY final_value DESC, symbol, interval)::INTEGER AS rank, symbol, interval, final_value, accuracy
FROM (""" + MOMENTUM_SCORES + """)
QUALIFY rank <= 10"""

VENUE_ACCURACY_ROLLUP = """
SELECT venue, count(*) AS n_series, sum(correct)::BIGINT AS correct, sum(total)::BIGINT AS total,
  CASE WHEN sum(total) = 0 THEN 0.0 ELSE sum(correct) / sum(total) END AS accuracy, avg(final_value) AS mean_final_value
FROM (""" + MOMENTUM_SCORES + """) JOIN markets USING (symbol) GROUP BY venue"""

LABEL_DRIFT = """
SELECT desk, week, label,
  label IN ('Strongly Bullish', 'Slightly Bullish', 'Neutral', 'Slightly Bearish', 'Strongly Bearish') AS standard,
  n_notes, n_notes / sum(n_notes) OVER (PARTITION BY desk, week) AS share
FROM (SELECT desk, date_trunc('week', noted_at)::DATE AS week, label, count(*) AS n_notes
      FROM sentiment_notes GROUP BY desk, week, label)"""
