"""Token counts of whole texts under a SentencePiece model, huge texts included.

A huge text is not encoded in one go, but in overlapping chunks with offsets.
Chunks are joined at a token boundary in their overlap that neither chunk's
missing context can move: the gap between a character and the space after it,
which no token of the model spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.word_encoder import tokenizer_file
from candlewick.llm.words import text_slices

PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_BYTES = 65_536
OVERLAP_BYTES = 256
_GAP = re.compile(rb"(?<=[^ ]) ")


class TokenCounter:
    """Counts the tokens of UTF-8 texts of any length with one SentencePiece model."""

    def __init__(self, path: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, min(overlap, chunk // 2)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.gaps_are_stable = not any(re.search("[^▁]▁", p) for p in pieces)

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each text, as the model gives them for the whole text."""
        short = [t if len(t) <= self.chunk else b"" for t in texts]
        found = self.model.encode(short, return_type="numpy", num_threads=1)
        return [self.count_long(t) if len(t) > self.chunk else len(n) for t, n in zip(texts, found, strict=True)]

    def count_long(self, text: bytes) -> int:
        """Token count of one long text, put together from overlapping chunks."""
        if not self.gaps_are_stable:
            return len(self.model.encode(text))
        total = joined = floor = 0
        starts, end = self._token_starts(text, 0, self.chunk)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(end - overlap, floor)
                following, following_end = self._token_starts(text, begin, end + max(self.chunk, end - begin))
                splice = self._splice(text, starts, following, begin, end)
                if splice or begin == floor:
                    break
                overlap *= 2
            if splice:
                total += self._tokens(starts, joined, splice)
                # A chunk must not open with the space at a splice: the model adds one there itself.
                joined, floor = splice, splice - 1
            # Without a splice the new chunk reaches back to the last one, and replaces this chunk.
            starts, end = following, following_end
        return total + len(starts) - int(np.searchsorted(starts, joined))

    def _token_starts(self, text: bytes, begin: int, end: int) -> tuple[np.ndarray, int]:
        """Where the tokens of a chunk start in the text, and where the chunk ends: never within a character."""
        while begin and begin < len(text) and text[begin] & 0xC0 == 0x80:
            begin -= 1
        end = min(end, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        offsets = self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]
        return np.array([o[0] for o in offsets], np.int64) + begin, end

    @staticmethod
    def _splice(text: bytes, starts: np.ndarray, following: np.ndarray, begin: int, end: int) -> int | None:
        """The last gap in the overlap at which both chunks start a token."""
        gaps = np.array([m.start() for m in _GAP.finditer(text, begin + 1, end)], np.int64)
        common = gaps[np.isin(gaps, starts) & np.isin(gaps, following)]
        return int(common[-1]) if len(common) else None

    @staticmethod
    def _tokens(starts: np.ndarray, begin: int, end: int) -> int:
        return int(np.searchsorted(starts, end) - np.searchsorted(starts, begin))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a model file, kept by the Python worker between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every text.

    A null or empty text has no tokens.  Rows are counted one by one, so repeated
    rows and null ids stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                counts = [pa.array(map(len, texts), pa.int64()), pa.array(counter.count(texts), pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    counts = count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(PIECE_FILE, folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
