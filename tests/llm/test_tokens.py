"""Encoding, counting and packing give what the tokenizer libraries give."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from candlewick.llm import bpe, packing, sentence_token_counts
from candlewick.llm.word_encoder import tokenizer_file

random.seed(5)
SYLLABLES = ["ta", "Re", "é", "ß", "ö", "mi", "Ko", "x", "'s", "don't", "42", "👍", "„", "a.b", "É", "ς"]
GAPS = [" "] * 12 + ["  ", "\n", "\n\n ", "\t", " ", "　 ", "  \n"]
# Texts made up for the test; the special strings stand in ordinary text on purpose.
ODD = [
    None, "", " ", "\n", "a", "a \n\n foo  bar ", "x<|endoftext|> y  <|endoftext|>\n\n b<|startoftext|>", " \n\n foo",
    "<s> </s> <unk>", "İSTANBUL ΟΔΟΣ éa ́b", "▁a ▁ ▁▁b", "z" * 5000, "\x00 \x1c\x85 x", "word, Word. \nWord! don't_x",
]


def made_up(words: int) -> str:
    return "".join("".join(random.choices(SYLLABLES, k=random.randint(1, 4))) + random.choice(GAPS) for _ in range(words))


TEXTS = ODD + [made_up(n) for n in (3, 40, 400, 3000)]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]


def library_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_encoding_and_decoding_equal_the_library(spark, tables):
    found = bpe.encode_round_trip(spark, tables(ROWS)).collect()
    assert len(found) == len(ROWS)
    texts = dict(ROWS)
    tokenizer = Tokenizer.from_file(tokenizer_file(bpe.BYTE_LEVEL_FILE))
    for row in found:
        ids = library_ids(bpe.BYTE_LEVEL_FILE, texts[row.doc_id])
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids), texts[row.doc_id]
        assert row.ids_sha256 == hashlib.sha256(packed(ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_counts_equal_sentencepiece(spark, tables):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(sentence_token_counts.PIECE_FILE))
    texts = dict(ROWS)
    for row in sentence_token_counts.document_token_counts(spark, tables(ROWS)).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)


@pytest.mark.parametrize("chunk", [8, 20, 64, 300])
def test_overlapping_chunks_splice_exactly(chunk):
    counter = sentence_token_counts.TokenCounter(tokenizer_file(sentence_token_counts.PIECE_FILE), chunk, chunk // 4)
    for text in [made_up(300), "no" * 400, "y" * 90 + " z" * 50, " " * 200 + "a b" * 80, *filter(None, ODD)]:
        assert counter.count([text.encode()]) == [len(counter.model.encode(text))], text[:50]


@pytest.mark.parametrize("size", [16, 4096])
def test_packing_keeps_every_token_once_in_gapless_sequences(documents, size):
    path = tokenizer_file(packing.WORD_FILE)
    pieces = packing.pack(documents([*enumerate(TEXTS), ROWS[-1]]), path, size=size).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in dict(ROWS).items():
        ids = [*library_ids(packing.WORD_FILE, text), packing.END_ID]
        own = sorted(by_doc.pop(doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert b"".join(bytes(p.ids) for p in own) == packed(ids)
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert not by_doc
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= size and ends[-1] & (ends[-1] - 1) == 0


def test_packing_query_reports_checksums(spark, tables):
    row = packing.packed_documents(spark, tables([(7, "One word")])).collect()
    ids = [*library_ids(packing.WORD_FILE, "One word"), packing.END_ID]
    assert sum(r.length for r in row) == len(ids)
    assert row[0].ids_crc32 == zlib.crc32(packed(ids[row[0].start : row[0].start + row[0].length]))


def test_longest_documents_go_to_the_cheapest_sequence():
    filled, left = packing.fill_sequences([(0, 0, 8), (1, 0, 6), (2, 0, 4), (3, 0, 4), (4, 0, 5)], [12, 12])
    assert filled[0][0] == (0, 0, 8) and filled[1][:2] == [(1, 0, 6), (4, 0, 5)]
    assert sum(p[2] for p in left) == 3
    assert [sum(p[2] for p in s) for s in filled] == [12, 12]


def test_empty_tables(spark, tables):
    folder = tables([])
    assert bpe.encode_round_trip(spark, folder).count() == 0
    assert sentence_token_counts.document_token_counts(spark, folder).count() == 0
    assert packing.packed_documents(spark, folder).count() == 0
