"""Bar cleaning, features, signals and accounts against the row-by-row rules."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from candlewick.plans import bars as PB
from candlewick.plans import signals as PS
from candlewick.plans import strategies as PT

import brute

KEY = ["symbol", "interval", "open_time"]


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _compare(got: pd.DataFrame, want: list[dict], key, cols):
    g = {tuple(r[k] for k in key): r for r in got.to_dict("records")}
    w = {tuple(r[k] for k in key): r for r in want}
    assert set(g) == set(w), (len(set(g) - set(w)), len(set(w) - set(g)))
    bad = []
    for k, wr in w.items():
        for c in cols:
            gv, wv = g[k][c], wr[c]
            if isinstance(gv, float) and math.isnan(gv):
                gv = None
            if not _close(gv, wv):
                bad.append((k, c, gv, wv))
    assert not bad, bad[:5]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    bars = pd.read_parquet(os.path.join(d, "bars.parquet"))
    ser = brute.series(brute.clean(bars))
    return d, ser


def _rows(ser, fn):
    out = []
    for (sym, itv), rows in ser.items():
        for r in fn(rows):
            out.append(dict(r, symbol=sym, interval=itv))
    return out


def test_clean_bars_one_row_per_key(spark, case):
    d, ser = case
    got = PB.clean_bars(spark, d).toPandas()
    assert len(got) == sum(len(v) for v in ser.values())
    assert not got.duplicated(KEY).any()


def test_features_with_chunk_boundaries(spark, case, small_chunks):
    d, ser = case
    got = PB.rolling_stats(spark, d).toPandas()
    want = _rows(ser, lambda rows: brute.features(rows, 5))
    _compare(got, want, KEY, ["close", "rolling_mean", "rolling_std"])
    got = PB.simple_returns(spark, d).toPandas()
    _compare(got, want, KEY, ["returns"])
    got = PB.prepare_features(spark, d).toPandas()
    want = _rows(ser, lambda rows: brute.prepared(rows, 5))
    _compare(got, want, KEY, ["close", "returns", "rolling_mean", "rolling_std"])


def test_signals_with_chunk_boundaries(spark, case, small_chunks):
    d, ser = case
    got = PS.crossover_signals(spark, d).toPandas()
    want = _rows(ser, lambda rows: brute.signals(brute.prepared(rows)))
    _compare(got, want, KEY, ["short_ma", "long_ma", "signal"])
    got = PS.lagged_signal(spark, d).toPandas().rename(columns={"signal": "lagged_signal"})
    _compare(got, want, KEY, ["lagged_signal"])
    got = PS.cyclic_labels(spark, d).toPandas()
    _compare(got, want, KEY, ["step", "label", "action"])


def _ok(rows):
    return all(r["close"] > 0 for r in rows)


def _backtest(rows, kind):
    sig = brute.signals(brute.prepared(rows))
    if not sig or not _ok(sig):
        return []
    if kind == "cyclic":
        acts = [s["action"] for s in sig]
    elif kind == "crossover":
        acts = [brute.upper(s["signal"]) for s in sig]
    else:
        acts = [brute.upper(s["lagged_signal"]) for s in sig]
    acc = brute.trade(sig, acts)
    return [dict(s, **a) for s, a in zip(sig, acc)]


@pytest.mark.parametrize("kind", ["cyclic", "crossover", "momentum"])
def test_backtests_with_chunk_boundaries(spark, case, small_chunks, kind):
    d, ser = case
    fn = {"cyclic": PT.cyclic_backtest, "crossover": PT.crossover_backtest,
          "momentum": PT.momentum_backtest}[kind]
    got = fn(spark, d).toPandas()
    want = _rows(ser, lambda rows: _backtest(rows, kind))
    _compare(got, want, KEY, ["position", "executed", "units", "cash", "portfolio_value"])


@pytest.mark.parametrize("kind", ["cyclic", "crossover", "momentum"])
def test_drawdown_and_turnover_with_chunk_boundaries(spark, case, small_chunks, kind):
    d, ser = case
    dd = PT.max_drawdown(spark, d).filter(f"strategy = '{kind}'").toPandas()
    to = PT.strategy_turnover(spark, d).filter(f"strategy = '{kind}'").toPandas()
    dd = dd.astype(object).where(dd.notna(), None)
    want_dd, want_to = [], []
    for (sym, itv), rows in ser.items():
        bt = _backtest(rows, kind)
        if bt:
            want_dd.append(dict(brute.drawdown(bt), symbol=sym, interval=itv))
            want_to.append(dict(brute.turnover(bt), symbol=sym, interval=itv))
    _compare(dd, want_dd, ["symbol", "interval"],
             ["max_drawdown", "peak_value", "peak_time", "trough_value", "trough_time", "final_value"])
    _compare(to, want_to, ["symbol", "interval"],
             ["n_bars", "n_orders", "n_buys", "n_sells", "span_days", "orders_per_day",
              "avg_hold_bars", "avg_hold_hours"])


def test_momentum_scores(spark, case):
    d, ser = case
    got = PT.momentum_scores(spark, d).toPandas()
    want = []
    for (sym, itv), rows in ser.items():
        bt = _backtest(rows, "momentum")
        if not bt:
            continue
        total = sum(1 for r in bt if r["lagged_signal"] in ("buy", "sell"))
        correct = sum(1 for r in bt if r["lagged_signal"] in ("buy", "sell")
                      and r["lagged_signal"] == ("buy" if r["returns"] > 0 else "sell" if r["returns"] < 0 else "hold"))
        want.append(dict(symbol=sym, interval=itv, final_value=bt[-1]["portfolio_value"],
                         correct=correct, total=total, accuracy=correct / total if total else 0.0))
    _compare(got, want, ["symbol", "interval"], ["final_value", "correct", "total", "accuracy"])
