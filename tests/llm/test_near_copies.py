"""Near-duplicate groups equal those of comparing every pair of documents."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import near_copies
from candlewick.llm.components import connected_components
from candlewick.session import checkpoint_dir

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def smallest_reachable(nodes, links) -> dict:
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


def brute_force(rows) -> dict:
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    links = [
        (i, k)
        for n, (i, a) in enumerate(sets)
        for k, b in sets[:n]
        if a and b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    return smallest_reachable({i for i, _ in sets}, links)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"New{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark, tables):
    rng = random.Random(1)
    texts = [None, "", "  \n", "one", "ONE", "one two", "One  Two", "a b c d e", "a b c d e f"]
    base = [f"w{rng.randrange(10**6)}" for _ in range(140)]
    texts += [" ".join(base)] + [edited(rng, base, rng.choice([1, 1, 2, 3, 5, 9])) for _ in range(120)]
    for _ in range(30):
        own = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(30, 400))]
        text = " ".join(own)
        for _ in range(rng.randint(1, 4)):  # copies of copies
            texts.append(text)
            text = edited(rng, text.split(), 1)
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [*zip(order, texts, strict=True), (order[9], texts[9]), (None, texts[9]), (order[20], texts[-1])]
    expected = brute_force(rows)
    found = near_copies.document_groups(spark, tables(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.component_id == expected.get(row.doc_id)
        assert row.kept == (row.doc_id == row.component_id)
    sizes = sorted((i or -1, len(shingles(t))) for i, t in rows)
    assert sorted((r.doc_id or -1, r.n_shingles) for r in found) == sizes


def test_single_links_in_a_large_family_are_found(spark, tables):
    """400 pages of one template share 84 % with each other; 60 hidden pairs share a little over 85 %."""
    rng = random.Random(7)

    def words(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    template = words(904)
    rows = [(i, " ".join(template + words(87))) for i in range(280)]
    for i in range(280, 400, 2):
        own = words(9)
        rows += [(i + k, " ".join(template + own + words(78))) for k in (0, 1)]
    sets = [shingles(t) for _, t in rows]
    near = {(i, k) for k, b in enumerate(sets) for i, a in enumerate(sets[:k]) if 100 * len(a & b) >= 85 * len(a | b)}
    assert near == {(i, i + 1) for i in range(280, 400, 2)}
    found = {r.doc_id: r.component_id for r in near_copies.document_groups(spark, tables(rows)).collect()}
    assert found == smallest_reachable(range(400), near)


def test_common_shingles_equal_set_intersections(monkeypatch):
    monkeypatch.setattr(near_copies, "CELL_COLUMNS", 7)
    rng = np.random.default_rng(5)
    a, b = ([np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in sizes] for sizes in ([1, 20, 50], [30, 2, 9, 40]))
    assert near_copies.common_shingles(a, b).tolist() == [[len(np.intersect1d(x, y)) for y in b] for x in a]


def test_likelihood_keeps_pairs_at_the_threshold_and_drops_distant_ones():
    rng = np.random.default_rng(2)
    kept = {0.3: 0, 0.85: 0}
    for share in kept:
        for _ in range(100):
            common = int(1000 * share)
            s = rng.integers(0, 2**64, 1000, dtype=np.uint64)
            a, b = s[: common + (1000 - common) // 2], np.concatenate([s[:common], s[common + (1000 - common) // 2 :]])
            r = [near_copies.registers(x)[None, :] for x in (a, b)]
            kept[share] += near_copies.could_be_linked(*r, np.array([len(a)]), np.array([len(b)]))[0]
    assert kept == {0.3: 0, 0.85: 100}


@pytest.mark.parametrize("share", [50, 80, 85, 100])
def test_bands_rarely_miss_pairs_at_the_threshold(share):
    missed = (1 - (share / 100) ** near_copies.BAND_REGISTERS) ** near_copies.band_count(share)
    assert missed <= 1e-6


def test_registers_of_a_union_are_the_larger_ones():
    a, b = np.random.default_rng(3).integers(0, 2**64, (2, 500), dtype=np.uint64)
    both = near_copies.registers(np.concatenate([a, b]))
    assert (both == np.maximum(near_copies.registers(a), near_copies.registers(b))).all()


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_components(spark, shape):
    rng = random.Random(4)
    links = {
        "chain": [(i, i + 1) for i in range(200)],
        "star": [(500, i) for i in range(300)] + [(7, 7)],
        "random": [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(180)],
        "none": [],
    }[shape]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == smallest_reachable({n for link in links for n in link}, links)
    assert len(found) == len({r.node for r in found})


def test_dropping_near_copies_keeps_the_first_and_all_columns(spark, documents):
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents([(5, text), (3, text + " more"), (9, "else"), (None, text)])
    found = near_copies.drop_near_copies(docs)
    assert found.columns == docs.columns
    assert sorted(str(r.doc_id) for r in found.collect()) == ["3", "9", "None"]
    assert near_copies.drop_near_copies(documents([])).count() == 0


def test_only_the_verdicts_stay_on_disk(spark, documents):
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents([(i, f"{text} {i}") for i in range(40)])
    folder = Path(checkpoint_dir(spark).removeprefix("file:")) / "candlewick"
    before = set(folder.glob("*"))
    assert [r.doc_id for r in near_copies.drop_near_copies(docs).collect()] == [0]
    assert [f.name.split("-")[0] for f in set(folder.glob("*")) - before] == ["verdicts"]


def test_a_document_in_many_large_buckets_is_joined_once(spark, documents, monkeypatch):
    """40 like texts share nearly all buckets; each is one row when it meets its registers."""
    text = " ".join(f"w{i}" for i in range(400))
    sketches = near_copies.sketch(documents([(i, f"{text} {i}") for i in range(40)])).persist()
    buckets = near_copies.band_buckets(sketches).persist()
    assert buckets.filter(F.col("size") > near_copies.SMALL_BUCKET).count() > 400
    joined, join = [], type(sketches).join

    def counted(self, other, on=None, how=None):
        found = join(self, other, on, how)
        if on == "doc_id":
            joined.append(found.count())
        return found

    monkeypatch.setattr(type(sketches), "join", counted)
    near_copies.candidate_pairs(sketches, buckets).count()
    assert joined and max(joined) <= 40
