"""Landed replies of the candle (kline) service.

A good payload is a JSON array of candles, each a 12-element array:
open time (epoch ms), open, high, low, close, volume, close time (epoch ms),
quote volume, trade count, taker buy base volume, taker buy quote volume and
an unused field.  Prices and volumes arrive as decimal text; a plain JSON
number is accepted too.

Each payload is parsed once into a VARIANT; classification and extraction
both read that value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.payload import decimal_or_null, parse_whole_json
from candlewick.functions.timefmt import epoch_millis_to_ntz

# Positions of the candle fields inside one candle array.
CANDLE_FIELDS = (
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "num_trades", "taker_buy_base_volume", "taker_buy_quote_volume", "ignore",
)
FIELD_COUNT = len(CANDLE_FIELDS)
_POS = {name: i for i, name in enumerate(CANDLE_FIELDS)}

PRICE_FIELDS = ("open", "high", "low", "close", "volume", "quote_volume",
                "taker_buy_base_volume", "taker_buy_quote_volume")

INGEST_COLUMNS = (
    "symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "num_trades", "taker_buy_base_volume", "taker_buy_quote_volume",
    "response_id", "requested_at",
)


def classify(responses: DataFrame) -> DataFrame:
    """Add ``_candles`` (the array of candles as text arrays), ``reason`` and ``detail``.

    ``reason`` is NULL for a decodable response, else the first that applies:
    ``missing_payload``, ``invalid_json``, ``service_error`` (an object whose
    ``code`` is present and not 0, null or false; ``detail`` is its ``msg``),
    ``unexpected_shape`` (any other non-array JSON) or ``wrong_field_count``
    (an element that is not an array of 12 fields).  An empty array is good.
    JSON in which an object repeats a key counts as ``invalid_json``, because
    its value is ambiguous.
    """
    df = responses.withColumn("_v", parse_whole_json(F.col("payload"))).withColumn(
        "_candles", F.try_variant_get(F.col("_v"), "$", "array<array<string>>")
    )
    code = F.try_variant_get(F.col("_v"), "$.code", "string")
    code_unset = (
        code.isNull()
        | (F.lower(code) == "false")
        | F.coalesce(code.try_cast("double") == 0, F.lit(False))
    )
    is_object = F.try_variant_get(F.col("_v"), "$", "map<string,variant>").isNotNull()
    bad_element = F.exists(F.col("_candles"), lambda e: e.isNull() | (F.size(e) != FIELD_COUNT))
    reason = (
        F.when(F.col("payload").isNull(), "missing_payload")
        .when(F.col("_v").isNull(), "invalid_json")
        .when(F.col("_candles").isNull() & is_object & ~code_unset, "service_error")
        .when(F.col("_candles").isNull(), "unexpected_shape")
        .when(bad_element, "wrong_field_count")
    )
    detail = F.when(reason == "service_error", F.try_variant_get(F.col("_v"), "$.msg", "string"))
    return df.withColumn("reason", reason).withColumn("detail", detail).drop("_v")


def _text(e: Column, name: str) -> Column:
    return F.get(e, _POS[name])


def _number(e: Column, name: str) -> Column:
    return decimal_or_null(_text(e, name))


def _millis(e: Column, name: str) -> Column:
    return epoch_millis_to_ntz(_text(e, name).try_cast("bigint"))


def candle_rows(classified: DataFrame, fields=("close",)) -> DataFrame:
    """One row per candle of each good response, with ``date`` (open time) and ``fields``.

    Candles whose open time is not an integer are dropped.  ``_pos`` is the
    candle's position in its response, a final tie-breaker between repeats.
    """
    good = classified.filter(F.col("reason").isNull())
    e = F.col("_e")
    cols = []
    for f in fields:
        if f == "close_time":
            cols.append(_millis(e, f).alias(f))
        elif f == "num_trades":
            cols.append(_text(e, f).try_cast("bigint").alias(f))
        else:
            cols.append(_number(e, f).alias(f))
    return (
        good.select("response_id", "symbol", "interval", "requested_at",
                    F.posexplode("_candles").alias("_pos", "_e"))
        .withColumn("date", _millis(e, "open_time"))
        .filter(F.col("date").isNotNull())
        .select("response_id", "symbol", "interval", "requested_at", "date", "_pos", *cols)
    )


def decode_candles(responses: DataFrame) -> DataFrame:
    """Every candle of every good response: open time as ``date`` and the close."""
    return candle_rows(classify(responses)).select(
        "response_id", "symbol", "interval", "requested_at", "date", "close"
    )


def failures(classified: DataFrame) -> DataFrame:
    """Classified responses that cannot be decoded, with the reason."""
    return (
        classified.filter(F.col("reason").isNotNull())
        .select(F.lit("candles").alias("source"), "response_id", "symbol", "reason", "detail")
    )


def failed_candle_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be decoded, with the reason."""
    return failures(classify(responses))


def current_candles(decoded: DataFrame) -> DataFrame:
    """One row per (symbol, interval, open time): the candle from the latest poll.

    The winner has the latest ``requested_at``, then the larger
    ``response_id``, then the later position in the response.  ``max_by`` is
    combined map-side, so a candle repeated by many polls ships one
    candidate per task.
    """
    fields = [c for c in INGEST_COLUMNS if c not in ("symbol", "interval", "open_time")]
    payload = F.struct(*[F.col(c) for c in fields])
    order = F.struct("requested_at", "response_id", "_pos")
    return (
        decoded.withColumnRenamed("date", "open_time")
        .groupBy("symbol", "interval", "open_time")
        .agg(F.max_by(payload, order).alias("_c"))
        .select("symbol", "interval", "open_time", *[F.col(f"_c.{c}").alias(c) for c in fields])
        .select(*INGEST_COLUMNS)
    )


def candle_table(classified: DataFrame) -> DataFrame:
    """The current candle table of all good ones among classified responses (all twelve fields decoded)."""
    fields = [f for f in CANDLE_FIELDS if f not in ("open_time", "ignore")]
    return current_candles(candle_rows(classified, fields))


def ingest_candles(responses: DataFrame) -> DataFrame:
    """The current candle table of all good responses."""
    return candle_table(classify(responses))


def provisional_candles(responses: DataFrame) -> DataFrame:
    """Candles still open when polled, and whether a later poll of the series delivered them again.

    A candle is provisional when its close time is at or after the response's
    ``requested_at``.  ``superseded`` is true when another good response of
    the same symbol and interval with a later ``requested_at`` holds the same
    open time: the latest poll time per candle is an aggregate, joined back.
    """
    rows = candle_rows(classify(responses), ("close", "close_time"))
    latest = rows.groupBy("symbol", "interval", "date").agg(F.max("requested_at").alias("_latest"))
    prov = rows.filter(F.col("close_time") >= F.col("requested_at"))
    return (
        prov.join(latest, ["symbol", "interval", "date"])
        .select(
            "response_id", "symbol", "interval", "date", "close",
            (F.col("_latest") > F.col("requested_at")).alias("superseded"),
        )
        .dropDuplicates(["response_id", "date"])
    )
