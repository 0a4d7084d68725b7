"""Words of many documents at once, as NumPy arrays over Arrow text columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  In UTF-8 those bytes never occur inside another character, so words can
be cut on bytes.  Each word gets a 64-bit hash, and runs of consecutive words
get a hash made from those of their words, without any Python loop over words.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Bytes of a hash that are sent to other tasks; the highest one hardly differs between hashes dealt to the same task.
SENT_BYTES = 7
SENT_BITS = np.uint64((1 << 8 * SENT_BYTES) - 1)
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_HASH_SPAN = 1 << 19

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _HASH_SPAN + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _HASH_SPAN + 1)


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    Python workers live on after their task, and what they keep is missing to the next job.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(task: Task) -> Task:
    """The same work on a partition's batches, with freed memory given back at its end."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


@dataclass
class Words:
    """Words of a few documents: byte ranges, hashes, and each document's range of words.

    The words of document ``i`` are ``first[i]`` to ``first[i + 1]``, end excluded.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and where each value starts."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, at = binary_column(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def word_ranges(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each document's first word."""
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of sorted, disjoint byte ranges; `lower` makes A-Z count as a-z."""
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _HASH_SPAN, side="right"))
        if j <= i:  # one range longer than a span: add up its parts
            total = 0
            for lo in range(base, int(ends[i]), _HASH_SPAN):
                part = table[data[lo : min(lo + _HASH_SPAN, int(ends[i]))]]
                total += int((part * _POWER[: len(part)]).sum()) * pow(_BASE, lo - base, 1 << 64)
            out[i] = total & _MASK
            i += 1
            continue
        span = table[data[base : int(ends[j - 1])]]
        sums = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum(span * _POWER[: len(span)], out=sums[1:])
        lo = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[lo]) * _INVERSE[lo]
        i = j
    return mix(out)


def read_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every value of a binary column without nulls."""
    data, at = binary_column(column)
    starts, ends, first = word_ranges(data, at)
    return Words(data, starts, ends, first, hash_ranges(data, starts, ends, lower))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` consecutive words; run i starts at word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def task_of(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """Deal hashes out to tasks by equal ranges of their values."""
    return ((hashes >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The low bytes of hashes, to send them to a task."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()


def unpack_hashes(data: list[bytes]) -> np.ndarray:
    """The hashes of several packs, without their high byte."""
    packed = np.frombuffer(b"".join(data), np.uint8).reshape(-1, SENT_BYTES)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :SENT_BYTES] = packed
    return out.view("<u8").ravel()
