"""The stages take effect in order and hand over whole documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candlewick.llm.packing import END_ID, WORD_FILE
from candlewick.llm.word_encoder import tokenizer_file


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_stages(spark, tables):
    rows = [
        (1, words("a", 200)),
        (2, words("a", 200)),
        (3, words("a", 199)),
        (4, "too short"),
        (5, None),
        (6, f"{words('b', 100)} {words('a', 50)}"),
        (7, words("c", 5000)),
    ]
    packed = corpus_pipeline.run(spark, tables(rows)).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_FILE))
    left = {2: words("a", 200), 6: words("b", 100), 7: words("c", 5000)}
    assert {p.doc_id for p in packed} == set(left)
    for doc_id, text in left.items():
        ids = np.concatenate([np.frombuffer(p.ids, np.uint32) for p in packed if p.doc_id == doc_id])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]


def test_texts_with_four_fifths_in_common_are_similar(spark, documents):
    docs = documents([(1, words("a", 200)), (2, f"{words('a', 184)} {words('b', 20)}"), (3, f"{words('a', 170)} {words('c', 30)}")])
    left = corpus_pipeline.keep_one_of_similar_texts(spark, docs, "").collect()
    assert sorted(d.doc_id for d in left) == [1, 3]


def test_documents_keep_columns_named_like_those_used_inside(spark, documents):
    names = ["n_words", "part", "kind", "data", "grade", "host", "counts", "doc", "name", "block", "n", "n_removed", "component_id", "_0"]
    docs = documents([(1, words("a", 200)), (2, words("a", 200)), (3, words("a", 199)), (4, words("b", 60))])
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, ""), docs
        assert docs.dtypes == before.dtypes
    assert sorted(r.doc_id for r in docs.collect()) == [2, 4]
    assert all(r[c] == f"{c}{r.doc_id}" for r in docs.collect() for c in names)


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
