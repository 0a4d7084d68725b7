"""Packing of tokenised documents into training sequences of equal attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.word_encoder import tokenizer_file, word_encoder
from candlewick.llm.words import releasing, text_slices

WORD_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
#: Cost of a token on its own, and of each pair of tokens that attend to each other.
LINEAR_COST, PAIR_COST = 1.0, 1.0 / 1024
POOL_SEQUENCES = 256
SLICE_BYTES = 8 << 20

#: A stretch of a document: its row, its first token and its length.
Piece = tuple[int, int, int]


def cost(length: int) -> float:
    """Estimated training cost of a piece: its tokens, and the pairs of tokens within it."""
    return length * (LINEAR_COST + PAIR_COST * length)


def fill_sequences(pieces: list[Piece], sizes: list[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences of the given sizes completely; return them and the pieces left over.

    The pieces must hold at least as many tokens as the sequences.  Descending by
    length, each goes whole into the cheapest sequence with enough room.  Those
    that fit nowhere are cut to fill the gaps, the cheapest sequence first.
    """
    room, filled = list(sizes), [[] for _ in sizes]
    heap, waiting = [(0.0, i) for i in range(len(sizes))], []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        passed = []
        while heap and room[heap[0][1]] < piece[2]:
            passed.append(heapq.heappop(heap))
        if heap:
            spent, i = heap[0]
            filled[i].append(piece)
            room[i] -= piece[2]
            heapq.heapreplace(heap, (spent + cost(piece[2]), i)) if room[i] else heapq.heappop(heap)
        else:
            waiting.append(piece)
        for x in passed:
            heapq.heappush(heap, x)
    left = []
    for row, start, length in waiting:
        while length and heap:
            spent, i = heapq.heappop(heap)
            part = min(length, room[i])
            filled[i].append((row, start, part))
            room[i] -= part
            start, length = start + part, length - part
            if room[i]:
                heapq.heappush(heap, (spent + cost(part), i))
        if length:
            left.append((row, start, length))
    return filled, left


class Packer:
    """Packs the documents of one task; holds the tokens of one pool at most, and one document."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.docs: dict[int, tuple[object, np.ndarray]] = {}
        self.pieces: list[Piece] = []
        self.tokens = self.rows = 0

    def add(self, key: object, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take a document; yields sequences that are complete."""
        row, self.rows = self.rows, self.rows + 1
        self.docs[row] = key, ids
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield self._sequence([(row, start, self.size)])
        if rest := len(ids) - whole:
            self.pieces.append((row, whole, rest))
            self.tokens += rest
        else:
            del self.docs[row]
        if self.tokens >= POOL_SEQUENCES * self.size:
            yield from self._fill([self.size] * (self.tokens // self.size))

    def finish(self) -> Iterator[list[tuple]]:
        """Pack what is left; a remainder goes into sequences whose lengths are powers of two."""
        yield from self._fill([self.size] * (self.tokens // self.size))
        yield from self._fill([1 << b for b in range(self.tokens.bit_length())[::-1] if self.tokens >> b & 1])

    def _fill(self, sizes: list[int]) -> Iterator[list[tuple]]:
        filled, self.pieces = fill_sequences(self.pieces, sizes)
        self.tokens -= sum(sizes)
        for pieces in filled:
            yield self._sequence(pieces)
        self.docs = {p[0]: self.docs[p[0]] for p in self.pieces}

    def _sequence(self, pieces: list[Piece]) -> list[tuple]:
        out, offset = [], 0
        for row, start, length in pieces:
            key, ids = self.docs[row]
            out.append((key, start, length, ids[start : start + length].tobytes(), len(ids), self.next_id, offset))
            offset += length
        self.next_id += 1
        return out


def pack(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every document's tokens, with `end_id` after them, into sequences of `size` tokens.

    Returns one row per piece: doc_id, start, length, ids (little-endian unsigned
    32-bit integers), doc_tokens, sequence_id and offset.  Each task packs its own
    documents, so nothing is shuffled.  Within a pool, documents go by descending
    length to the sequence with the lowest estimated cost that has room; cuts fill
    the gaps, so sequences are full but for at most log2(size) short ones per task,
    whose lengths are powers of two.  A null or empty text is its end token alone.
    Repeated rows and null ids are packed like any other row.  `size` must be a power of two.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, types = word_encoder(path), Packer(size, TaskContext.get().partitionId() << 40), None

        def rows(sequences: Iterable[list[tuple]]) -> Iterator[pa.RecordBatch]:
            waiting = []
            for sequence in sequences:
                waiting += sequence
                if len(waiting) >= 2000:
                    yield batch_of(waiting)
                    waiting = []
            if waiting:
                yield batch_of(waiting)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            kinds = [types, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

        def sequences(part: pa.RecordBatch) -> Iterator[list[tuple]]:
            ids, first = encoder.encode(part.column("text"))
            for i, key in enumerate(part.column("doc_id").to_pylist()):
                yield from packer.add(key, np.append(ids[first[i] : first[i + 1]], np.uint32(end_id)))

        for batch in batches:
            types = batch.schema.field("doc_id").type
            for part in text_slices(batch, "text", SLICE_BYTES):
                yield from rows(sequences(part))
        if types is not None:
            yield from rows(packer.finish())
        encoder.forget()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(releasing(run), schema)


def packed_documents(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(WORD_FILE, folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
