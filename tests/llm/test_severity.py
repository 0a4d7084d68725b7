"""The severity model tells graded texts apart that it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from candlewick.llm import severity


def made_up(rng, grade):
    """Random words, with made-up marker words for higher grades."""
    words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(20, 300))]
    for marker in ["Blurgh,", "zorp!"][:grade]:
        words.insert(rng.randrange(len(words)), f"{marker}")
    return " ".join(words)


def test_held_out_grades(documents, spark):
    rng = random.Random(7)
    grades = {i: rng.choice([0, 0, 0, 0, 0, 1, 2]) for i in range(3000)}
    docs = documents([(i, made_up(rng, g)) for i, g in grades.items()] + [(5000, None), (None, "zorp")])
    known = spark.createDataFrame([(i, g) for i, g in grades.items() if i < 2000] + [(None, 1), (7, None)], "doc_id long, grade int")
    found = {r.doc_id: r for r in severity.grade(docs, severity.learn(docs, known)).collect()}
    held_out = [i for i in grades if i >= 2000]
    assert sum(found[i].toxic == (grades[i] > 0) for i in held_out) > 0.99 * len(held_out)
    assert sum(round(found[i].severity) == grades[i] for i in held_out) > 0.97 * len(held_out)
    assert not found[5000].toxic and found[None].toxic


def test_without_grades_nothing_is_toxic(documents, spark):
    docs, none = documents([(1, "a"), (1, "a")]), spark.createDataFrame([], "doc_id long, grade int")
    found = severity.grade(docs, severity.learn(docs, none)).collect()
    assert [(r.severity, r.toxic) for r in found] == [(0.0, False)] * 2
    docs = docs.withColumns({"grade": F.lit("another column"), "words": F.lit(1)})
    model = severity.learn(docs, spark.createDataFrame([(1, 1)], "doc_id long, grade int"))
    assert severity.grade(documents([]), model).count() == 0
