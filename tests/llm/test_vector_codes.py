"""Vector codes equal Lloyd's method in plain integer loops."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from candlewick.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows):
    """Codes by vec_id, and the digest of the codebooks; each row is (vec_id, vector, label)."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 4
    books = [[v[p * size : (p + 1) * size] for _, v in sorted(kept)[:256]] for p in range(4)]

    def find(v):
        out = []
        for p, book in enumerate(books):
            part = v[p * size : (p + 1) * size]
            out.append(min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book)))
        return out

    for _ in range(4):
        members = defaultdict(list)
        for _, v in kept:
            for p, (_, entry) in enumerate(find(v)):
                members[p, entry].append(v[p * size : (p + 1) * size])
        for (p, entry), parts in members.items():
            books[p][entry] = [sum(x) // len(parts) for x in zip(*parts, strict=True)]
    found = {i: ("".join(f"{e:02x}" for _, e in find(v)), sum(d for d, _ in find(v))) for i, v in kept}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return found, digest


def coded(spark, tmp_path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return vector_codes.embedding_codes(spark, str(tmp_path)).collect()


def test_codes_equal_a_plain_loop(spark, tmp_path):
    rng = random.Random(4)
    common = [rng.gauss(0, 1) for _ in range(8)]
    rows = [(i, common if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(700)]
    rows[5] = (5, None, 1)
    rows[6] = (6, [0.5] * 7 + [None], 1)
    rows[7] = (7, [0.5] * 7 + [float("nan")], 1)
    rows[8] = (8, [0.5] * 7 + [float("-inf")], 1)
    rows = spark.createDataFrame(rows, SCHEMA).collect()
    want, digest = plain_codes(rows)
    found = coded(spark, tmp_path, rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == want
    assert {r.codebooks_sha256 for r in found} == {digest}
    label = {r.vec_id: r.label for r in rows}
    total = defaultdict(int)
    for i, (_, error) in want.items():
        total[label[i]] += error
    assert all(r.label_error == total[label[r.vec_id]] for r in found)


def test_repeated_rows_huge_components_and_other_lengths(spark, tmp_path):
    rows = [(1, [1.0, 2.0, 3.0, 4.0], 1), (1, [1.0, 2.0, 3.0, 4.0], 1), (2, [1e30, 0.0, 0.0, -1e30], 2)]
    rows += [(3, [1.0, 2.0], 1), (4, [], 1), (None, [1.0, 2.0, 3.0, 4.5], None)]
    found = coded(spark, tmp_path, rows)
    assert sorted((r.vec_id or 0, r.code) for r in found) == [(0, "00000000"), (1, "00000000"), (1, "00000000"), (2, "01010101")]


def test_distances_stay_exact_beyond_doubles(spark):
    import numpy as np

    entry, distance = vector_codes.nearest(np.array([[2**31 - 1, 0]]), np.array([[-(2**31), 0], [-(2**31) + 1, 0]]))
    assert (entry[0], distance[0]) == (1, (2**32 - 2) ** 2)


def test_no_vectors(spark, tmp_path):
    assert coded(spark, tmp_path, []) == []
    assert vector_codes.integer_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA)).count() == 0


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([(i, [float(i)] * 4, 0) for i in range(9)], SCHEMA).withColumns({"part": F.lit(1), "vector": F.lit("x")})
    vectors = vector_codes.integer_vectors(rows)
    found = vector_codes.encode(vectors, vector_codes.learn_codebooks(vectors))
    assert found.columns == ["vec_id", "label", "part", "vector", "code", "error"]
    assert found.agg(F.sum("error")).first()[0] == 0
