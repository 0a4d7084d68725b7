"""Desk-note actions and note-to-bar matching against direct loops."""

from __future__ import annotations

import os
from datetime import timedelta

import pandas as pd
import pytest

from candlewick.plans import notes as PN

import brute
from test_bar_pipeline import _compare


def _label_action(label):
    if label is None:
        return "HOLD"
    return "BUY" if "Bullish" in label else "SELL" if "Bearish" in label else "HOLD"


def _text_action(text):
    low = (text or "").lower()
    return "BUY" if "buy" in low else "SELL" if "sell" in low else "HOLD"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    bars = pd.read_parquet(os.path.join(d, "bars.parquet"))
    notes = pd.read_parquet(os.path.join(d, "sentiment_notes.parquet"))
    notes = notes.astype(object).where(notes.notna(), None)
    ser = brute.series(brute.clean(bars))
    return d, ser, notes


def test_label_and_text_actions(spark, case):
    d, _, notes = case
    got = {r.note_id: (r.action, r.summary) for r in PN.sentiment_summary(spark, d).collect()}
    for n in notes.itertuples():
        a = _label_action(n.label)
        assert got[n.note_id] == (a, f"\U0001F4CA Simulated Sentiment: {n.label or ''}\n→ Suggested action: {a}")
    got = {r.note_id: r.action for r in PN.text_action(spark, d).collect()}
    assert got == {n.note_id: _text_action(n.text) for n in notes.itertuples()}


def test_latest_note_actions(spark, case):
    d, _, notes = case
    got = {r.symbol: r.note_id for r in PN.latest_note_actions(spark, d).collect()}
    want = {}
    for n in notes.itertuples():
        if n.symbol is None:
            continue
        cur = want.get(n.symbol)
        if cur is None or (n.noted_at, n.note_id) > cur:
            want[n.symbol] = (n.noted_at, n.note_id)
    assert got == {s: v[1] for s, v in want.items()}


def test_note_driven_backtest(spark, case, small_chunks):
    d, ser, notes = case
    got = PN.note_driven_backtest(spark, d).toPandas()
    want = []
    for (sym, itv), rows in ser.items():
        if itv != "1h":
            continue
        prep = brute.prepared(rows)
        if not prep or not all(p["close"] > 0 for p in prep):
            continue
        mine = [n for n in notes.itertuples() if n.symbol == sym]
        acts, ids = [], []
        for p in prep:
            cut = p["open_time"] + timedelta(hours=1)
            ok = [n for n in mine if n.received_at <= cut]
            best = max(ok, key=lambda n: (n.noted_at, n.note_id)) if ok else None
            ids.append(best.note_id if best else None)
            acts.append(_label_action(best.label) if best else "HOLD")
        acc = brute.trade(prep, acts)
        for p, a, i, x in zip(prep, acts, ids, acc):
            want.append(dict(symbol=sym, interval=itv, open_time=p["open_time"], action=a, note_id=i, **x))
    got["note_id"] = got["note_id"].astype(object).where(got["note_id"].notna(), None)
    _compare(got, want, ["symbol", "interval", "open_time"],
             ["note_id", "action", "position", "executed", "cash", "portfolio_value"])


def test_note_action_accuracy(spark, case, small_chunks):
    d, ser, notes = case
    got = PN.note_action_accuracy(spark, d).toPandas()
    score = {}
    for (sym, itv), rows in ser.items():
        if itv != "1h":
            continue
        prep = brute.prepared(rows)
        for n in notes.itertuples():
            a = _label_action(n.label)
            if n.symbol != sym or a == "HOLD":
                continue
            nxt = [p for p in prep if p["open_time"] >= n.noted_at]
            if not nxt:
                continue
            r = nxt[0]["returns"]
            c, t = score.get(sym, (0, 0))
            score[sym] = (c + ((a == "BUY" and r > 0) or (a == "SELL" and r < 0)), t + 1)
    want = [dict(symbol=s, correct=c, total=t, accuracy=c / t) for s, (c, t) in score.items()]
    _compare(got, want, ["symbol"], ["correct", "total", "accuracy"])
