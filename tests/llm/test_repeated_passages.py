"""Repeated passages are cut exactly where a dictionary of word runs says so."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from candlewick.llm import repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(rows):
    first = {}
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, own in words:
        for k in range(len(own) - 12 if i is not None else 0):
            run = tuple(own[k : k + 13])
            first[run] = min(first.get(run, i), i)
    for i, own in words:
        gone = set()
        for k in range(len(own) - 12 if i is not None else 0):
            if first[tuple(own[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        yield i, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()


@pytest.mark.parametrize("size", [400, 4 << 20])
def test_cuts_equal_a_dictionary(spark, tables, monkeypatch, size):
    monkeypatch.setattr(repeated_passages, "BYTES_PER_TASK", size)
    rng = random.Random(6)
    passages = [[f"p{rng.randrange(300)}é" for _ in range(n)] for n in (12, 13, 14, 30, 60)]
    texts = [None, "", " \n ", "one", "a " * 40, "a " * 41]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 20))]
            passage = rng.choice(passages)
            start = rng.randrange(3)
            words += passage[start : len(passage) - rng.randrange(3)]
        texts.append("".join(w + rng.choice([" ", "  ", "\n"]) for w in words))
    ids = rng.sample(range(-50, 500), len(texts))
    rows = [*zip(ids, texts, strict=True), (ids[9], texts[9]), (ids[10], texts[11]), (None, texts[12])]
    found = [tuple(r) for r in repeated_passages.documents_without_repeats(spark, tables(rows)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_other_columns_and_untouched_texts_stay(documents):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = documents([(1, f"{passage}\n\n two  spaces"), (2, f"before {passage} after"), (3, None)])
    found = repeated_passages.drop_repeats(docs)
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].text == f"{passage}\n\n two  spaces" and rows[1].source == "s"
    assert (rows[2].text, rows[2].n_chars) == ("before after", 12)
    assert rows[3].text == ""
    assert repeated_passages.drop_repeats(documents([])).count() == 0
