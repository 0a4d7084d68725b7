"""Byte-pair encoding through a table of distinct words.

Running text repeats its words, so each distinct word is encoded once and the
ids are then put back by position.  A text is cut before the white space in
front of each word; the pre-tokenizers used here never join characters across
such a cut, so the ids equal those of the text encoded as a whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candlewick.llm.words import binary_column, word_ranges

#: Distinct words kept between batches; the table starts afresh beyond it.
KEPT_WORDS = 250_000

#: A word of Latin letters with plain punctuation after it, as most words are.  Byte-level
#: pre-tokenizers cut it into these groups, and take the space as part of the letters.
_PLAIN = re.compile("(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\\[-`{-~]*)")

#: White space that Unicode knows beyond the bytes at which words are cut.
_WIDE_SPACES = tuple(
    chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordEncoder:
    """Encodes columns of texts with a `tokenizers` file, without added special tokens.

    The file must hold a byte-level BPE that either keeps the space in front of a
    word as part of it, or drops white space and writes words in lower case.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.lower = "Lowercase" in repr(self.tokenizer.normalizer)
        self.characters = byte_characters()
        self.forget()

    def forget(self) -> None:
        """Start the table of words afresh, which holds about 100 MB when it is full."""
        self.rows: dict[bytes, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.ids = np.empty(0, np.uint32)
        self.first = np.zeros(1, np.int64)
        self.whole = np.empty(0, bool)

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [x.ids for x in found]

    def _part(self, part: str) -> list[int]:
        """Ids of letters or punctuation that the pre-tokenizer leaves in one piece."""
        if (found := self.parts.get(part)) is None:
            shown = "".join(map(self.characters.__getitem__, part.encode()))
            found = self.parts[part] = [t.id for t in self.model.tokenize(shown)]
        return found

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of words; plain ones skip the library's normalizer and pre-tokenizer, which cost more than the merges."""
        out, others = [], []
        for i, word in enumerate(words):
            if plain := _PLAIN.fullmatch(word.decode("utf-8", "replace")):
                line, letters, marks = plain.groups()
                if self.lower:
                    line, letters = "", letters.lstrip().lower()
                ids = self._part(letters)
                if line:
                    ids = self._part(line) + ids
                out.append(ids + self._part(marks) if marks else ids)
            else:
                out.append([])
                others.append(i)
        for i, ids in zip(others, self._encode([words[i] for i in others]), strict=True):
            out[i] = ids
        return out

    def _learn(self, words: list[bytes]) -> None:
        """Add words to the table."""
        ids = self._encode_words(words)
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))
        ends = np.cumsum([len(x) for x in ids]) + self.first[-1]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, ends[-1] - self.first[-1])])
        self.first = np.concatenate([self.first, ends])
        # White space of another kind before a cut would join the white space after it.
        self.whole = np.concatenate([self.whole, [w.endswith(_WIDE_SPACES) for w in words]])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a binary column without nulls, and where each text's ids start."""
        data, at = binary_column(column)
        _, ends, _ = word_ranges(data, at)
        cut = np.zeros(len(data) + 1, bool)
        cut[ends] = cut[at] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        found, ranges = binary_column(pieces.dictionary)
        raw, ranges = found.tobytes(), ranges.tolist()
        words = [raw[a:b] for a, b in zip(ranges[:-1], ranges[1:], strict=True)]
        if len(self.rows) > KEPT_WORDS:
            self.forget()
        if new := [w for w in words if w not in self.rows]:
            self._learn(new)
        row = np.array([self.rows[w] for w in words], np.int64)[pieces.indices.to_numpy()]
        sizes = self.first[row + 1] - self.first[row]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[row] - (ends - sizes), sizes)]
        piece = np.searchsorted(cuts, at)
        first = np.concatenate([[0], ends])[piece]
        odd = np.unique(np.searchsorted(piece, np.flatnonzero(self.whole[row]), side="right") - 1)
        return self._replace(column, ids, first, odd) if len(odd) else (ids, first)

    def _replace(self, column: pa.Array, ids: np.ndarray, first: np.ndarray, odd: np.ndarray):
        """Encode the texts numbered `odd` as a whole instead."""
        parts = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        for i, found in zip(odd, self._encode(column.take(pa.array(odd)).to_pylist()), strict=True):
            parts[i] = np.array(found, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept by the Python worker between tasks."""
    return WordEncoder(path)


def binary_parts(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary column whose value i holds the bytes of values[first[i]:first[i + 1]]."""
    at = (first * values.itemsize).astype(np.int64)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pc.cast(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), data]), pa.binary())
