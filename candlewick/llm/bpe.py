"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.word_encoder import binary_parts, byte_characters, tokenizer_file, word_encoder
from candlewick.llm.words import binary_column, text_slices

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20


def encode(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every text: `key` and `ids`, little-endian unsigned 32-bit integers.

    Every distinct word of a task is encoded once and its ids are put back by
    position, so nothing is shuffled.  A null text counts as empty and has no
    ids.  Rows are treated one by one: repeated rows and null keys stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, first = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("key"), binary_parts(ids, first)], [key, "ids"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


@lru_cache(maxsize=2)
def piece_table(path: str) -> pa.Array:
    """The bytes of every id of a byte-level vocabulary."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    tokenizer = word_encoder(path).tokenizer
    return pa.array(
        [bytes(byte[c] for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())], pa.large_binary()
    )


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """Replace `ids` by `text`: each id is joined to its piece of text, in order.

    Null `ids` give an empty text.  Bytes that form no character become U+FFFD.
    """
    kept = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(path)
        for batch in batches:
            for part in text_slices(batch, "ids", SLICE_BYTES):
                data, at = binary_column(part.column("ids"))
                text, ends = binary_column(pieces.take(pa.array(data.view(np.uint32))))
                raw, first = text.tobytes(), ends[at // 4]
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    schema = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.select(*kept, F.coalesce("ids", F.lit(b"")).alias("ids")).mapInArrow(run, f"{schema}, text string")


def encode_round_trip(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Token count, ids digest and decoded text digest of every document.

    Comparing `decoded_sha256` with the digest of the text shows that the
    encoding loses nothing.  Null texts count as empty.
    """
    path = tokenizer_file(BYTE_LEVEL_FILE, folder)
    digests = encode(spark.read.parquet(f"{tables}/documents.parquet"), path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return decode(digests, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
