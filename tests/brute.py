"""Straightforward row-by-row versions of the bar rules, for checking the Spark jobs.

Everything here loops over one series at a time in plain Python, the way the
rules are stated, so it is slow but easy to trust.
"""

from __future__ import annotations

import math

import pandas as pd

LABELS = ["Strongly Bullish", "Slightly Bullish", "Neutral", "Slightly Bearish", "Strongly Bearish"]


def finite(x):
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def clean(bars: pd.DataFrame) -> pd.DataFrame:
    b = bars.sort_values(["ingested_at", "bar_id"])
    return b.drop_duplicates(["symbol", "interval", "open_time"], keep="last")


def series(clean_df: pd.DataFrame):
    """{(symbol, interval): [(open_time, close-or-None), ...]} in open_time order."""
    out = {}
    for key, g in clean_df.sort_values("open_time").groupby(["symbol", "interval"], sort=False):
        out[key] = [(t, float(c) if finite(c) else None) for t, c in zip(g["open_time"], g["close"])]
    return out


def ret(c, p):
    if c is None or p is None:
        return None
    if p == 0:
        return math.inf if c > 0 else (-math.inf if c < 0 else None)
    return c / p - 1


def trailing(vals, i, n):
    if i - n + 1 < 0:
        return None
    fr = vals[i - n + 1 : i + 1]
    if any(v is None for v in fr):
        return None
    return fr


def mean(fr):
    return sum(fr) / len(fr)


def std(fr):
    if len(fr) < 2:
        return None
    m = mean(fr)
    return math.sqrt(sum((x - m) ** 2 for x in fr) / (len(fr) - 1))


def features(rows, window):
    closes = [c for _, c in rows]
    out = []
    for i, (t, c) in enumerate(rows):
        r = ret(c, closes[i - 1]) if i > 0 else None
        fr = trailing(closes, i, window)
        out.append(dict(open_time=t, close=c, returns=r,
                        rolling_mean=mean(fr) if fr else None,
                        rolling_std=std(fr) if fr else None))
    return out


def prepared(rows, window=5):
    return [f for f in features(rows, window)
            if f["close"] is not None and f["returns"] is not None
            and f["rolling_mean"] is not None and f["rolling_std"] is not None]


def call(r, s):
    if r > 0 and r > s:
        return "buy"
    if r < 0 and abs(r) > s:
        return "sell"
    return "hold"


def signals(prep, short=5, long=20):
    closes = [p["close"] for p in prep]
    prev_reg = None
    out = []
    for i, p in enumerate(prep):
        s = trailing(closes, i, short)
        l = trailing(closes, i, long)
        sm = mean(s) if s else None
        lm = mean(l) if l else None
        if sm is None or lm is None or abs(sm - lm) <= 1e-12 * abs(lm):
            reg = 0
        else:
            reg = 1 if sm > lm else -1
        sig = None
        if reg == 1 and prev_reg != 1:
            sig = "buy"
        elif reg == -1 and prev_reg != -1:
            sig = "sell"
        prev_reg = reg
        label = LABELS[i % 5]
        action = "BUY" if "Bullish" in label else "SELL" if "Bearish" in label else "HOLD"
        out.append(dict(p, short_ma=sm, long_ma=lm, regime=reg, signal=sig, step=i,
                        call=call(p["returns"], p["rolling_std"]), label=label, action=action))
    for i, o in enumerate(out):
        o["lagged_signal"] = out[i - 1]["call"] if i > 0 else ""
    return out


def trade(rows, actions, cash0=1000.0):
    """The account loop: buy all with cash, sell all units, value at the close."""
    cash, units = cash0, 0.0
    out = []
    for r, a in zip(rows, actions):
        px = r["close"]
        done = False
        if a == "BUY" and cash > 0:
            units, cash, done = cash / px, 0.0, True
        elif a == "SELL" and units > 0:
            cash, units, done = units * px, 0.0, True
        out.append(dict(position=1 if units > 0 else 0, executed=done, units=units, cash=cash,
                        portfolio_value=cash + units * px))
    return out


def upper(sig):
    return "BUY" if sig == "buy" else "SELL" if sig == "sell" else "HOLD"


def drawdown(rows):
    """Deepest 1 - value / running peak; earliest trough wins, peak is the last bar at the peak.

    The loop in ``trade`` values a buy bar as (cash / px) * px, which can
    differ from the cash by a few units in the last place; values equal up to
    such rounding count as ties here.
    """
    tol = 1e-12
    best = dict(max_drawdown=0.0, peak_value=None, peak_time=None, trough_value=None, trough_time=None)
    peak, peak_time = None, None
    for r in rows:
        v = r["portfolio_value"]
        if peak is None or v >= peak * (1 - tol):
            peak, peak_time = v if peak is None else max(peak, v), r["open_time"]
        dd = 1 - v / peak
        if dd > best["max_drawdown"] + tol:
            best = dict(max_drawdown=dd, peak_value=peak, peak_time=peak_time,
                        trough_value=v, trough_time=r["open_time"])
    return dict(best, final_value=rows[-1]["portfolio_value"])


def turnover(rows):
    """Orders and holding spells walked bar by bar."""
    buys = [i for i, r in enumerate(rows) if r["executed"] and r["position"] == 1]
    sells = [i for i, r in enumerate(rows) if r["executed"] and r["position"] == 0]
    spells, held_bars, held_hours = [], 0, 0.0
    for b in buys:
        after = [s for s in sells if s > b]
        end = after[0] if after else len(rows) - 1
        held_bars += end - b
        held_hours += (rows[end]["open_time"] - rows[b]["open_time"]).total_seconds() / 3600
        spells.append((b, end))
    span = (rows[-1]["open_time"] - rows[0]["open_time"]).total_seconds() / 86400
    n_orders = len(buys) + len(sells)
    return dict(
        n_bars=len(rows), n_orders=n_orders, n_buys=len(buys), n_sells=len(sells),
        span_days=span, orders_per_day=n_orders / span if span > 0 else None,
        avg_hold_bars=held_bars / len(buys) if buys else None,
        avg_hold_hours=held_hours / len(buys) if buys else None,
    )
