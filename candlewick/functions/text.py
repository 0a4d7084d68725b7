"""Label and text rules that turn desk views into actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five desk-view labels, in the order of the repeating baseline schedule.
CYCLE_LABELS = (
    "Strongly Bullish",
    "Slightly Bullish",
    "Neutral",
    "Slightly Bearish",
    "Strongly Bearish",
)

# Prefix of the first summary line and of the second; the label and action follow each.
SUMMARY_HEAD = "\U0001F4CA Simulated Sentiment: "
SUMMARY_ACTION = "\n→ Suggested action: "


def label_action(label: Column) -> Column:
    """'BUY' if the label contains 'Bullish', else 'SELL' if it contains 'Bearish', else 'HOLD'.

    Case-sensitive on the label as stored; a NULL label gives 'HOLD'.
    """
    return (
        F.when(label.contains("Bullish"), "BUY")
        .when(label.contains("Bearish"), "SELL")
        .otherwise("HOLD")
    )


def text_action(text: Column) -> Column:
    """'BUY' if the lower-cased text contains 'buy' anywhere, else 'SELL' for 'sell', else 'HOLD'."""
    low = F.lower(text)
    return (
        F.when(low.contains("buy"), "BUY")
        .when(low.contains("sell"), "SELL")
        .otherwise("HOLD")
    )


def summary_text(label: Column, action: Column) -> Column:
    """The two-line summary: the label line, then the suggested action."""
    return F.concat(
        F.lit(SUMMARY_HEAD), F.coalesce(label, F.lit("")), F.lit(SUMMARY_ACTION), action
    )


def cycle_label(step: Column) -> Column:
    """Label of the repeating five-step schedule for a 0-based step number."""
    labels = F.array(*[F.lit(x) for x in CYCLE_LABELS])
    return F.element_at(labels, (F.pmod(step, F.lit(len(CYCLE_LABELS))) + 1).cast("int"))


def action_target(action: Column) -> Column:
    """Desired exposure of an action column: 1 for buy, 0 for sell, NULL (keep) otherwise.

    Case-insensitive, so 'buy', 'BUY' and 'Buy' are the same order.
    """
    low = F.lower(action)
    return F.when(low == "buy", F.lit(1)).when(low == "sell", F.lit(0))


def upper_action(signal: Column) -> Column:
    """'BUY' / 'SELL' for a buy / sell signal (any case), 'HOLD' for anything else."""
    low = F.lower(signal)
    return F.when(low == "buy", "BUY").when(low == "sell", "SELL").otherwise("HOLD")
