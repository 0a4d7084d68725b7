"""Desk notes: actions read from labels and text, and notes matched to bars in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.text import label_action, summary_text, text_action
from candlewick.operators import series as S
from candlewick.session import chunk_rows

HOUR_SECONDS = 3600
#: Timelines are numbered in buckets of 4096 such steps, about an hour, so that a busy symbol's notes fill many tasks.
BUCKET_STEP_SECONDS = 1
BAR_KEYS = ("symbol", "interval")


def with_actions(notes: DataFrame) -> DataFrame:
    """Add ``label_action`` (from the label), ``summary`` and ``text_action`` (from the text)."""
    la = label_action(F.col("label"))
    return (
        notes.withColumn("label_action", la)
        .withColumn("summary", summary_text(F.col("label"), la))
        .withColumn("text_action", text_action(F.col("text")))
    )


def latest_per_symbol(notes: DataFrame) -> DataFrame:
    """The latest note per symbol as stored (latest noted_at, then larger note_id)."""
    n = with_actions(notes.filter(F.col("symbol").isNotNull()))
    pick = F.max_by(
        F.struct("note_id", "noted_at", "label", "label_action", "text_action"),
        F.struct("noted_at", "note_id"),
    )
    return n.groupBy("symbol").agg(pick.alias("_n")).select("symbol", "_n.*")


def _timeline_index(df: DataFrame, keys, order, bucket) -> DataFrame:
    spark = df.sparkSession
    idx = S.add_row_index(df, keys, order, bucket, out="_tidx")
    return S.assign_chunks(idx, "_tidx", chunk_rows(spark))


def governing_notes(prepared: DataFrame, notes: DataFrame, interval: str = "1h", delay_seconds: int = HOUR_SECONDS) -> DataFrame:
    """For each prepared bar of ``interval`` series, the note governing it.

    The governing note of a bar has the series' symbol, was received by the
    bar's close (``received_at <= open_time + delay``), and has the latest
    ``noted_at`` (then larger ``note_id``) among such notes.  Since the set of
    eligible notes only grows with time, this is a running maximum along a
    merged timeline of notes (at ``received_at``) and bars (at their close);
    a note received exactly at a bar's close comes first.

    Adds ``note_id`` and ``note_action`` (label action of that note, NULL if none).
    """
    bars = prepared.filter(F.col("interval") == interval)
    n = with_actions(notes.filter(F.col("symbol").isNotNull())).select(
        "symbol", F.lit(interval).alias("interval"), F.col("received_at").alias("_t"),
        F.lit(0).alias("_kind"), F.col("note_id").alias("_tie"),
        F.struct("noted_at", "note_id", "label_action").alias("_note"),
    )
    b = bars.select(
        *BAR_KEYS, F.timestamp_add("SECOND", F.lit(delay_seconds), F.col("open_time")).alias("_t"),
        F.lit(1).alias("_kind"), F.col("step").alias("_tie"),
        F.lit(None).cast(n.schema["_note"].dataType).alias("_note"),
    )
    tl = _timeline_index(n.unionByName(b), BAR_KEYS, ["_t", "_kind", "_tie"],
                         S.time_bucket(F.col("_t"), BUCKET_STEP_SECONDS))
    scanned = S.running(tl, BAR_KEYS, "_tidx", "_note", "_gov", how="max")
    gov = scanned.filter(F.col("_kind") == 1).select(
        *BAR_KEYS, F.col("_tie").alias("step"),
        F.col("_gov.note_id").alias("note_id"), F.col("_gov.label_action").alias("note_action"),
    )
    return bars.join(gov, [*BAR_KEYS, "step"])


def note_moves(prepared: DataFrame, notes: DataFrame, interval: str = "1h") -> DataFrame:
    """Each note with ``move``: returns of the first prepared bar of its symbol's
    ``interval`` series opening at or after ``noted_at`` (NULL if none).

    Walks a merged timeline of notes and bars backwards in time and carries
    the latest bar seen, so each note picks up the nearest bar after it.
    """
    n = with_actions(notes.filter(F.col("symbol").isNotNull())).select(
        "symbol", F.lit(interval).alias("interval"), F.col("noted_at").alias("_t"),
        F.lit(1).alias("_kind"), F.col("note_id").alias("_tie"), "note_id", "label_action",
        F.lit(None).cast("double").alias("_ret"),
    )
    b = prepared.filter(F.col("interval") == interval).select(
        *BAR_KEYS, F.col("open_time").alias("_t"), F.lit(0).alias("_kind"),
        F.col("step").alias("_tie"), F.lit(None).cast("bigint").alias("note_id"),
        F.lit(None).cast("string").alias("label_action"), F.col("returns").alias("_ret"),
    )
    # Backwards in time: at the same instant the bar comes first, as it counts for the note.
    tl = _timeline_index(
        n.unionByName(b), BAR_KEYS,
        [F.col("_t").desc(), F.col("_kind").asc(), F.col("_tie").desc()],
        -S.time_bucket(F.col("_t"), BUCKET_STEP_SECONDS),
    )
    tl = tl.withColumn("_bar", F.when(F.col("_kind") == 0, F.struct(F.col("_ret").alias("r"))))
    scanned = S.running(tl, BAR_KEYS, "_tidx", "_bar", "_next", how="last")
    return scanned.filter(F.col("_kind") == 1).select(
        "symbol", "note_id", "label_action", F.col("_next.r").alias("move")
    )
