"""Parameter sweeps over the strategy grid on every vendor-bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import grid as G
from candlewick.plans.bars import series
from candlewick.session import new_work_dir
from candlewick.sources.tables import read_table


def strategy_grid_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every row of the strategy parameter list."""
    return G.check_grid(read_table(spark, tables_dir, "strategy_grid")).select("grid_id", "strategy", "verdict")


def _run(spark: SparkSession, tables_dir: str, out_dir: str, strategy: str, sweep) -> DataFrame:
    grid = read_table(spark, tables_dir, "strategy_grid")
    checked = G.check_grid(grid)
    checked.filter(F.col("verdict") != "ok").write.mode("overwrite").parquet(f"{out_dir}/invalid_grid_rows")
    rows = G.valid_rows(grid, strategy)
    # The cleaned series is written once and read by every parameter set.
    series(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/series")
    s = spark.read.parquet(f"{out_dir}/series")
    sweep(s, rows).write.mode("overwrite").parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def run_crossover_sweep(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Report invalid grid rows, then sweep every valid crossover parameter set."""
    return _run(spark, tables_dir, out_dir, "crossover", G.crossover_sweep)


def run_momentum_sweep(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Report invalid grid rows, then sweep every valid momentum feature window."""
    return _run(spark, tables_dir, out_dir, "momentum", G.momentum_sweep)


def crossover_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossover final value and trade count per valid grid row and series."""
    return run_crossover_sweep(spark, tables_dir, new_work_dir(spark, "crossover-sweep"))


def momentum_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum final value and accuracy per valid grid row and series."""
    return run_momentum_sweep(spark, tables_dir, new_work_dir(spark, "momentum-sweep"))
