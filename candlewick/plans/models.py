"""Jobs that learn from history: next-bar direction and note labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.text import action_target
from candlewick.operators import models as M
from candlewick.operators import portfolio as PF
from candlewick.operators import signals as SG
from candlewick.operators.series import CHUNK
from candlewick.plans.bars import prepared
from candlewick.plans.markets import repaired_prepared, run_bar_repair
from candlewick.session import new_work_dir
from candlewick.sources.tables import read_table, write_table

# Rows before this time train the direction model; later rows are predicted.
HOLDOUT_START = "2024-07-01 00:00:00"


def predicted_moves(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with the move ``predicted`` by what ``train`` teaches; flat if it teaches nothing."""
    if train.select("actual").distinct().count() < 2:
        return test.withColumn("predicted", F.lit("hold"))
    return M.predict_direction(M.fit_direction(train), test)


def run_direction_classifier(spark: SparkSession, tables_dir: str, out_dir: str, start: str = HOLDOUT_START) -> DataFrame:
    """Learn the next hourly bar's direction before ``start`` and predict it from ``start`` on.

    Features use only the row and its predecessor; the feature table is
    written once and read by both the fit and the prediction.
    """
    prep = prepared(spark, tables_dir, interval="1h")
    feats = M.direction_features(SG.signal_frame(prep, ahead=1)).filter(F.col("actual").isNotNull())
    cols = ["symbol", "interval", "open_time", "actual", *M.DIRECTION_FEATURES]
    feats.select(*cols).write.mode("overwrite").parquet(f"{out_dir}/features")
    table = spark.read.parquet(f"{out_dir}/features")
    cut = F.lit(start).cast("timestamp_ntz")
    pred = predicted_moves(table.filter(F.col("open_time") < cut), table.filter(F.col("open_time") >= cut))
    return pred.select("symbol", "interval", "open_time", "actual", "predicted")


def direction_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted next-bar direction for every held-out hourly bar."""
    return run_direction_classifier(spark, tables_dir, new_work_dir(spark, "direction-model"))


def run_learned_signal(
    spark: SparkSession, tables_dir: str, out_dir: str, start: str = HOLDOUT_START, cash: float = 1000.0
) -> DataFrame:
    """Trade a model's calls from ``start`` on; write ``repaired_bars``, ``features`` and ``accounts``.

    The model learns from rows whose next row, which tells the outcome, comes before ``start``.
    """
    keys = ("symbol",)
    prep = repaired_prepared(run_bar_repair(spark, tables_dir, out_dir))
    rows = M.direction_features(SG.signal_frame(prep, keys=keys, ahead=1)).select(
        "symbol", "open_time", "next_time", CHUNK, "step", "close", "prev_close", "actual", *M.DIRECTION_FEATURES
    )
    rows = write_table(rows, f"{out_dir}/features")
    cut = F.lit(start).cast("timestamp_ntz")
    held_out = rows.filter(F.col("open_time") >= cut)
    calls = predicted_moves(rows.filter((F.col("next_time") < cut) & F.col("actual").isNotNull()), held_out)
    calls = calls.select("symbol", "open_time", CHUNK, "step", "close", "prev_close", "predicted")
    first = held_out.groupBy("symbol").agg(F.min_by("close", "step").alias("_first"))
    account = PF.trade(calls, action_target(F.col("predicted")), cash, keys=keys).join(first, "symbol")
    hold = (F.lit(cash) * F.col("close") / F.col("_first")).alias("hold_value")
    found = account.select("symbol", "open_time", "close", "predicted", *PF.ACCOUNT_COLUMNS, hold)
    return write_table(found, f"{out_dir}/accounts")


def learned_signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that follow a learned model's calls on a held-out period, against buy and hold."""
    return run_learned_signal(spark, tables_dir, new_work_dir(spark, "learned-signal"))


def note_label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One of the five labels for every note with text but without a standard label."""
    notes = read_table(spark, tables_dir, "sentiment_notes").filter(M.has_text(F.col("text")))
    std = M.is_standard_label(F.col("label"))
    train = notes.filter(std)
    target = notes.filter(~F.coalesce(std, F.lit(False)))
    model = M.fit_note_labels(train)
    return M.predict_note_labels(model, target).select("note_id", "label", "predicted_label")
