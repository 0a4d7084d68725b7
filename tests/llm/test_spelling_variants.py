"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random

from candlewick.llm import spelling_variants as variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.choice([7, 7, 8, 9]))) for _ in range(400)}
    words |= {"x" * n for n in range(7, 12)} | {"colour", "😀letter", "letter"}
    counts = {w: rng.choice([2, 3, 20, 300, 4000, 50000]) for w in words}
    counts |= {"x" * n: 10**n for n in range(7, 12)}
    found = variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == plain_variants(counts)


def test_words_of_texts(spark, documents):
    long = "z" * 300_000
    rows = [(1, "Colours COLOURS, colours; Äpfelchen äpfelchen"), (2, f"colourss\ncolourss {long}"), (2, f"äpfelchen {long}s {long}")]
    rows += [(3, None), (4, ""), (None, "short seven77 " * 9), *[(9, "colours " * 20)] * 2]
    found = {r.word: tuple(r)[1:] for r in variants.text_variants(documents(rows)).collect()}
    assert found == {
        "colours": (None, "colours", 43, 1, None),
        "colourss": ("colours", "colours", 2, 1, 43),
        "äpfelchen": (None, "äpfelchen", 2, 0, None),
        long: (None, long, 2, 0, None),
    }
    assert variants.text_variants(documents([])).count() == 0
