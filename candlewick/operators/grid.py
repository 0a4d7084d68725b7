"""Strategy parameter lists: validation and sweeps over every series."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.text import action_target
from candlewick.operators import features as FE
from candlewick.operators import portfolio as PF
from candlewick.operators import series as S
from candlewick.operators import signals as SG
from candlewick.operators.bars import BAR_KEYS
from candlewick.session import chunk_rows

STRATEGIES = ("crossover", "momentum", "cyclic")

# Scores closer together than this, relatively, count as equal.
EQUAL_SCORES = 1e-9

# Parameter sets followed side by side in one pass: bounds the width of a row.
SETS_PER_PASS = 32


def check_grid(grid: DataFrame) -> DataFrame:
    """Give every grid row a verdict: the first failing check, else 'ok'.

    ``unknown_strategy`` unless the name is exactly one of the strategies;
    ``bad_cash`` unless initial cash is above 0; ``bad_window`` if the feature
    window is missing or below 2 or, for crossover, a window is missing, the
    short window is below 1 or not below the long one; ``inactive``; ``ok``.
    """
    s, fw, sw, lw = (F.col(c) for c in ("strategy", "feature_window", "short_window", "long_window"))
    cash = F.col("initial_cash")
    bad_cash = cash.isNull() | F.isnan(cash) | (cash <= 0)
    bad_cross = sw.isNull() | lw.isNull() | (sw < 1) | (sw >= lw)
    bad_window = fw.isNull() | (fw < 2) | ((s == "crossover") & bad_cross)
    verdict = (
        F.when(~s.isin(*STRATEGIES) | s.isNull(), "unknown_strategy")
        .when(bad_cash, "bad_cash")
        .when(bad_window, "bad_window")
        .when(~F.coalesce(F.col("active"), F.lit(False)), "inactive")
        .otherwise("ok")
    )
    return grid.withColumn("verdict", verdict)


def valid_rows(grid: DataFrame, strategy: str) -> list[dict]:
    """The 'ok' rows of one strategy, brought to the driver (a bounded parameter list)."""
    ok = check_grid(grid).filter((F.col("verdict") == "ok") & (F.col("strategy") == strategy))
    return [r.asDict() for r in ok.collect()]


def _params(rows: Sequence[dict]) -> Column:
    """One row per parameter set; the list is a single literal, however long it is."""
    sets = [
        {
            "grid_id": r["grid_id"],
            "short_window": r.get("short_window") or 0,
            "long_window": r.get("long_window") or 0,
            "initial_cash": r["initial_cash"],
        }
        for r in rows
    ]
    schema = "array<struct<grid_id: bigint, short_window: int, long_window: int, initial_cash: double>>"
    return F.explode(F.from_json(F.lit(json.dumps(sets)), schema))


def crossover_ends(
    series: DataFrame, rows: Sequence[dict], keys: Sequence[str] = BAR_KEYS, month: str | None = None
) -> list[DataFrame]:
    """Where the crossover account of each (grid row, series) ends, in one table per pass over the bars.

    Rows sharing a feature window share one prepared table.  A pass follows up to
    ``SETS_PER_PASS`` parameter sets side by side, so bars are not copied per set.
    With ``month``, a column of that name holds the month, and each month's end has a row.
    """
    keys, months = list(keys), {month: F.trunc(F.to_date("open_time"), "month")} if month else {}
    parts = []
    for fw in sorted({int(r["feature_window"]) for r in rows}):
        same = [r for r in rows if int(r["feature_window"]) == fw]
        prep = FE.prepared_rows(series, fw, keys).withColumns(months).select(*keys, *months, "step", "close")
        for rs in (same[i : i + SETS_PER_PASS] for i in range(0, len(same), SETS_PER_PASS)):
            pairs = [(int(r["short_window"]), int(r["long_window"])) for r in rs]
            sizes = sorted({n for pair in pairs for n in pair})
            df = S.with_neighbours(prep, "step", chunk_rows(series.sparkSession), behind=max(sizes) + 1)
            w = S.chunk_window(keys, "step")
            df = df.withColumns({f"_ma{n}": S.full_frame(F.avg, F.col("close"), w, n) for n in sizes})
            df = df.withColumns({f"_regime{i}": SG.regime(F.col(f"_ma{a}"), F.col(f"_ma{b}")) for i, (a, b) in enumerate(pairs)})
            signals = {f"_signal{i}": SG.crossover(F.col(f"_regime{i}"), F.lag(f"_regime{i}").over(w)) for i in range(len(rs))}
            df = S.own_rows(df.withColumns({"prev_close": F.lag("close").over(w), **signals}))
            df = df.select(*keys, *months, S.CHUNK, "step", "close", "prev_close", *signals)
            ends = PF.account_ends(df, [action_target(F.col(c)) for c in signals], keys, period=month)
            sets = F.array(*(F.struct(F.lit(r["grid_id"]).cast("bigint").alias("grid_id"), F.lit(float(r["initial_cash"])).alias("initial_cash")) for r in rs))
            ends = ends.withColumn("_p", F.get(sets, F.col("account"))).select("*", "_p.*").drop("_p", "account")
            parts.append(ends.withColumn("final_value", F.col("initial_cash") * F.col("growth")))
    return parts


def crossover_sweep(series: DataFrame, rows: Sequence[dict], keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Final value and executed-trade count of the crossover strategy per (grid row, series)."""
    schema = "grid_id bigint, symbol string, interval string, final_value double, n_trades bigint"
    return _union(crossover_ends(series, rows, keys), series.sparkSession, schema)


def walk_forward(series: DataFrame, rows: Sequence[dict], cash: float = 1000.0) -> DataFrame:
    """Per series and month, the parameter set that had earned most by then, and what it went on to earn.

    An account takes part in a month if it has rows both in and before it.  Equal scores
    go to the smallest ``grid_id``.  ``value`` follows the chosen accounts from ``cash`` on.
    """
    schema = "grid_id bigint, symbol string, interval string, month date, initial_cash double, final_value double"
    ends = _union(crossover_ends(series, rows, month="month"), series.sparkSession, schema)
    before = F.lag("final_value").over(Window.partitionBy("grid_id", *BAR_KEYS).orderBy("month"))
    account = F.struct(
        "grid_id", (F.col("_before") / F.col("initial_cash")).alias("score"),
        (F.col("final_value") / F.col("_before")).alias("growth"),
    )
    ends = ends.withColumn("_before", before).filter("_before is not null")
    # One account per parameter set, so the list is as short as the grid.
    months = ends.groupBy(*BAR_KEYS, "month").agg(F.collect_list(account).alias("_accounts"))
    highest = F.array_max("_accounts.score") * (1 - EQUAL_SCORES)
    months = months.withColumn("_best", highest)
    chosen = F.array_min(F.filter("_accounts", lambda a: a["score"] >= F.col("_best")))
    so_far = Window.partitionBy(*BAR_KEYS).orderBy("month")
    return (
        months.withColumn("_chosen", chosen)
        .select(*BAR_KEYS, "month", "_chosen.grid_id", "_chosen.growth", F.array_max("_accounts.growth").alias("best_growth"))
        .withColumn("value", F.lit(cash) * F.product("growth").over(so_far))
    )


def momentum_sweep(series: DataFrame, rows: Sequence[dict], keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Final value and directional accuracy of the lagged momentum strategy per (grid row, series)."""
    keys = list(keys)
    spark = series.sparkSession
    parts = []
    for fw in sorted({int(r["feature_window"]) for r in rows}):
        rs = [r for r in rows if int(r["feature_window"]) == fw]
        sig = SG.signal_frame(FE.prepared_rows(series, fw, keys), keys=keys)
        sig = sig.select(*keys, S.CHUNK, "step", "close", "prev_close", "returns", "lagged_signal")
        # The sets differ in their cash alone, so they share one account that starts from 1.
        acct = PF.trade(sig, action_target(F.col("lagged_signal")), 1.0, keys=keys)
        scores = SG.directional_scores(acct, keys, F.col("lagged_signal"), F.col("returns"), PF.final_value())
        scores = scores.withColumn("_p", _params(rs)).select("*", "_p.grid_id", "_p.initial_cash")
        parts.append(scores.withColumn("final_value", F.col("initial_cash") * F.col("final_value")))
    return _union(
        parts, spark,
        "grid_id bigint, symbol string, interval string, final_value double, correct bigint, total bigint, accuracy double",
    )


def _union(parts: list[DataFrame], spark, schema: str) -> DataFrame:
    cols = [f.split()[0] for f in schema.split(", ")]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
