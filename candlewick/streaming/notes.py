"""Streaming desk notes into label and text actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.notes import with_actions
from candlewick.session import new_work_dir
from candlewick.streaming.common import read_stream

NOTE_ACTION_COLUMNS = ("note_id", "symbol", "noted_at", "label_action", "text_action")


def run_note_action_stream(spark: SparkSession, tables_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one action row per note to a Parquet table.

    The file sink records committed micro-batches in its own log next to the
    checkpoint, so a restart neither loses nor repeats notes.
    """
    notes = read_stream(spark, tables_dir, "sentiment_notes", max_files_per_trigger)
    q = (
        with_actions(notes).select(*NOTE_ACTION_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/note_actions")
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/note_actions")


def stream_note_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and text actions of every note after streaming the whole table."""
    return run_note_action_stream(spark, tables_dir, new_work_dir(spark, "note-stream"))
