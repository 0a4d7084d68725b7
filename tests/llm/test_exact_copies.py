"""Exact duplicates agree with a dictionary of texts, whatever the block size."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from candlewick.llm import exact_copies


@pytest.mark.parametrize("size", [3, 8, 8192])
def test_groups_equal_a_dictionary(documents, size):
    rng = random.Random(size)
    texts = [None, "", "", "a", "a", "é", "abc", "abcabc", "abcabcabc", "abcabcab", "ab"]
    texts += ["".join(rng.choices("abé", k=rng.choice([3, 6, 12, 40]))) for _ in range(60)]
    texts += rng.choices([t for t in texts if t], k=60)
    rows = [*enumerate(texts), (3, "a"), (None, "a"), (None, "alone"), (100, texts[100]), (7, "another text of 7")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, sha) for i in ids]
    found = [tuple(r) for r in exact_copies.copies(documents(rows), block_size=size).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_dropping_copies_keeps_other_columns(documents):
    rows = [(1, "x"), (2, "x"), (3, "y"), (3, "y"), (4, None), (5, ""), (None, "x"), (6, "long " * 4000), (7, "long " * 4000)]
    docs = documents(rows)
    found = exact_copies.drop_copies(docs)
    assert found.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 2, 3, 5, 7]


def test_no_documents(spark, tables):
    assert exact_copies.document_copies(spark, tables([])).count() == 0
