"""Jobs over desk notes, alone and matched to vendor bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.text import CYCLE_LABELS, action_target
from candlewick.operators import notes as N
from candlewick.operators import portfolio as PF
from candlewick.operators import signals as SG
from candlewick.plans.bars import prepared
from candlewick.sources.tables import read_table


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_notes")


def sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each note's label turned into an action and the two-line summary."""
    return N.with_actions(_notes(spark, tables_dir)).select(
        "note_id", "label", F.col("label_action").alias("action"), "summary"
    )


def text_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action read from each note's free text."""
    return N.with_actions(_notes(spark, tables_dir)).select("note_id", F.col("text_action").alias("action"))


def latest_note_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest note per market symbol with its label and text actions."""
    return N.latest_per_symbol(_notes(spark, tables_dir)).select(
        "symbol", "note_id", "noted_at", "label", "label_action", "text_action"
    )


def note_action_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often buy/sell label actions call the next hourly move right, per symbol."""
    notes = _notes(spark, tables_dir)
    moves = N.note_moves(prepared(spark, tables_dir, interval="1h"), notes)
    scored = moves.filter(F.col("label_action").isin("BUY", "SELL") & F.col("move").isNotNull())
    return SG.directional_scores(scored, ["symbol"], F.col("label_action"), F.col("move"))


def note_driven_backtest(spark: SparkSession, tables_dir: str, cash: float = 1000.0) -> DataFrame:
    """Hourly series traded on the latest note available by each bar's close."""
    gov = N.governing_notes(prepared(spark, tables_dir, interval="1h"), _notes(spark, tables_dir))
    sig = SG.signal_frame(gov.withColumn("action", F.coalesce(F.col("note_action"), F.lit("HOLD"))))
    acct = PF.trade(sig, action_target(F.col("action")), cash)
    return acct.select(
        "symbol", "interval", "open_time", "close", "note_id", "action",
        "position", "executed", "units", "cash", "portfolio_value",
    )


def label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each label, as written, among a desk's notes of each week.

    Shows when a desk changes its vocabulary (new spellings, lower case, no
    label).  Weeks start on Monday and follow ``noted_at``; notes without a
    desk or a label are counted under NULL.  ``standard`` says whether the
    label is one of the five standard labels exactly as spelled.
    """
    week = F.to_date(F.date_trunc("week", F.col("noted_at"))).alias("week")
    counts = _notes(spark, tables_dir).groupBy("desk", week, "label").agg(F.count(F.lit(1)).alias("n_notes"))
    per_week = Window.partitionBy("desk", "week")
    return counts.select(
        "desk", "week", "label",
        F.col("label").isin(*CYCLE_LABELS).alias("standard"),
        "n_notes",
        (F.col("n_notes") / F.sum("n_notes").over(per_week)).alias("share"),
    )
