"""Spark jobs against the DuckDB statements of the same rules."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from candlewick.plans import bars as PB
from candlewick.plans import markets as PM
from candlewick.plans import notes as PN
from candlewick.plans import oracle_sql as Q
from candlewick.plans import quality as PQ
from candlewick.plans import signals as PS
from candlewick.plans import strategies as PT
from candlewick.plans import sweeps as PW

TABLES = ("bars", "markets", "candle_responses", "quote_responses", "sentiment_notes", "quote_rates", "strategy_grid")

CASES = [
    ("clean_bars", PB.clean_bars, Q.CLEAN_BARS),
    ("series_row_counts", PB.series_row_counts, Q.SERIES_ROW_COUNTS),
    ("last_n_bars", PB.last_n_bars, Q.LAST_N_BARS),
    ("drop_incomplete", PB.drop_incomplete, Q.DROP_INCOMPLETE),
    ("conflicting_bars", PB.conflicting_bars, Q.CONFLICTING_BARS),
    ("quarantine_bad_bars", PB.quarantine_bad_bars, Q.QUARANTINE_BAD_BARS),
    ("bar_gaps", PB.bar_gaps, Q.BAR_GAPS),
    ("simple_returns", PB.simple_returns, Q.SIMPLE_RETURNS),
    ("rolling_stats", PB.rolling_stats, Q.ROLLING_STATS),
    ("prepare_features", PB.prepare_features, Q.PREPARE_FEATURES),
    ("latest_features", PB.latest_features, Q.LATEST_FEATURES),
    ("ma_regime", PS.ma_regime, Q.MA_REGIME),
    ("crossover_signals", PS.crossover_signals, Q.CROSSOVER_SIGNALS),
    ("signal_markers", PS.signal_markers, Q.SIGNAL_MARKERS),
    ("momentum_signal", PS.momentum_signal, Q.MOMENTUM_SIGNAL),
    ("momentum_call_counts", PS.momentum_call_counts, Q.MOMENTUM_CALL_COUNTS),
    ("lagged_signal", PS.lagged_signal, Q.LAGGED_SIGNAL),
    ("cyclic_labels", PS.cyclic_labels, Q.CYCLIC_LABELS),
    ("current_signals", PS.current_signals, Q.CURRENT_SIGNALS),
    ("crossover_accuracy", PT.crossover_accuracy, Q.CROSSOVER_ACCURACY),
    ("cyclic_accuracy", PT.cyclic_accuracy, Q.CYCLIC_ACCURACY),
    ("buy_and_hold_value", PT.buy_and_hold_value, Q.BUY_AND_HOLD_VALUE),
    ("cyclic_backtest", PT.cyclic_backtest, Q.CYCLIC_BACKTEST),
    ("crossover_backtest", PT.crossover_backtest, Q.CROSSOVER_BACKTEST),
    ("momentum_backtest", PT.momentum_backtest, Q.MOMENTUM_BACKTEST),
    ("momentum_scores", PT.momentum_scores, Q.MOMENTUM_SCORES),
    ("sentiment_summary", PN.sentiment_summary, Q.SENTIMENT_SUMMARY),
    ("text_action", PN.text_action, Q.TEXT_ACTION),
    ("latest_note_actions", PN.latest_note_actions, Q.LATEST_NOTE_ACTIONS),
    ("strategy_grid_check", PW.strategy_grid_check, Q.STRATEGY_GRID_CHECK),
    ("unmatched_symbols", PQ.unmatched_symbols, Q.UNMATCHED_SYMBOLS),
    ("strategy_turnover", PT.strategy_turnover, Q.STRATEGY_TURNOVER),
    ("trade_log", PT.trade_log, Q.TRADE_LOG),
    ("strategy_final_values", PT.strategy_final_values, Q.STRATEGY_FINAL_VALUES),
    ("strategy_leaderboard", PT.strategy_leaderboard, Q.STRATEGY_LEADERBOARD),
    ("venue_accuracy_rollup", PT.venue_accuracy_rollup, Q.VENUE_ACCURACY_ROLLUP),
    ("rejected_series", PT.rejected_series, Q.REJECTED_SERIES),
    ("resample_bars", PB.resample_bars, Q.RESAMPLE_BARS),
    ("usd_prices", PM.usd_prices, Q.USD_PRICES),
    ("label_drift", PN.label_drift, Q.LABEL_DRIFT),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float) and not (math.isinf(a) or math.isinf(b)):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    d, con = tables
    got_df = job(spark, d)
    cols = got_df.columns
    want = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(want)
    # Sort on the non-float columns so rounding cannot reorder rows.
    idx = [i for i, f in enumerate(got_df.schema.fields) if f.dataType.typeName() not in ("double", "float")]
    got = sorted(got, key=lambda r: tuple(repr(r[i]) for i in idx))
    want = sorted(want, key=lambda r: tuple(repr(r[i]) for i in idx))
    bad = [(g, w) for g, w in zip(got, want)
           if not all(_close(_norm(x), _norm(y)) or (x is None and y is None) for x, y in zip(g, w))]
    assert not bad, bad[:3]
