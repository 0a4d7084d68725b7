"""Quality counts equal a plain loop; host verdicts follow failure rates."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from candlewick.llm import host_quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def test_counts_equal_a_plain_loop(spark, tables):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "é", "a b c a b c", "a a a a", "x\nx\n \n \nx ", "#a* <b>\n#a* <b>"]
    texts += [rng.choice(" \n").join(rng.choices(["ab", "é#", "c\n", "d", "ü*", "\x0b", "\x1c", " "], k=n)) for n in (5, 60, 700)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "a")]
    found = host_quality.document_quality(spark, tables(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = dict(rows)[row.doc_id]
        assert tuple(row[c] for c in host_quality.COUNTS) == plain_counts(text), text
        n, *_, again = plain_counts(text)
        assert row.base_failed == (n < 50 or 100 * again > 50 * n)


def test_a_host_full_of_failures_loses_its_other_documents(spark, tables):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "too short", "bad") for i in range(200)]
    rows += [(1000 + i, good, f"good{i % 9}") for i in range(300)]
    rows += [(2000, "too short", "tiny"), (2001, good, "tiny"), (3000, good, None), (3001, None, None)]
    kept = {r.doc_id for r in host_quality.document_quality(spark, tables(rows)).collect() if r.kept}
    assert kept == {*range(1000, 1300), 2001, 3000}
    docs = spark.read.parquet(f"{tables(rows)}/documents.parquet").withColumn("n_words", F.lit("another column"))
    left = host_quality.drop_poor(docs)
    assert left.dtypes == docs.dtypes
    assert sorted(left.collect()) == sorted(r for r in docs.collect() if r.doc_id in kept)


def test_no_documents(spark, tables):
    assert host_quality.document_quality(spark, tables([])).count() == 0
