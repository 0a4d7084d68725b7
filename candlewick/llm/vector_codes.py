"""Vector compression: each part of a vector is replaced by the number of the codebook entry nearest to it.

The codebooks are learned by Lloyd's method.  The parts live in a table dealt out
by the entry they belong to.  In each round the entries move to the mean of the
parts that reside with them, and only parts that change their entry are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import spread_join, stored

POSITIONS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are multiplied by this and rounded down, so that all sums and distances are exact.
SCALE = 1024
#: Integers beyond this count as this, which concerns components beyond two million.
LARGEST = 2**31 - 1
#: Largest distance that a column of 64-bit integers can hold; greater ones count as this.
FARTHEST = 2**63 - 1


def integer_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """`rows` with `vector` as an array of integers, without those that can't be compressed.

    Rows go whose vector is null or empty, holds a null or non-finite component, or has
    another length than most others.  Only lengths that can be cut into equal parts count.
    """

    def scaled(x: F.Column) -> F.Column:
        whole = F.floor(x.cast("double") * SCALE)
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), whole)).cast("int")

    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    found = stored(rows.filter(finite).withColumn(vector, F.transform(vector, scaled)), "vectors")
    sizes = found.groupBy(F.size(vector).alias("size")).count().filter(F.expr(f"size > 0 and size % {POSITIONS} = 0"))
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found.filter(F.size(vector) == (usual["size"] if usual else -1))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the first of the nearest entries and the squared distance to it, both exact."""
    largest = max(int(np.abs(a.astype(np.int64)).max(initial=0)) for a in (parts, entries))
    number = np.float64 if parts.shape[1] * (2 * largest) ** 2 < 1 << 53 else object
    x, y = parts.astype(number), entries.astype(number)
    distances = (x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found]


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def first_entries(vectors: DataFrame, key: str, vector: str) -> np.ndarray:
    """The codebooks to start from: the vectors with the smallest keys, by position, entry and component.

    Rows without a key aren't considered.  Of rows that repeat a key, the smallest vector counts.
    """
    keys = vectors.filter(F.col(key).isNotNull()).select(key).distinct().orderBy(key).limit(ENTRIES).collect()
    chosen = vectors.filter(F.col(key).isin([k[0] for k in keys])).groupBy(key).agg(F.min(vector).alias("vector"))
    found = np.array([r["vector"] for r in chosen.orderBy(key).collect()], np.int64)
    return found.reshape(len(found), POSITIONS, found.shape[-1] // POSITIONS).swapaxes(0, 1)


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the result of `integer_vectors`: integers by position, entry and component.

    Entries that no part is nearest to stay as they are.  Fewer vectors than entries
    give shorter codebooks.  An entry with very many parts is spread over tasks by salt.
    """
    codebooks = first_entries(vectors, key, vector)
    if not codebooks.size:
        return codebooks
    size = codebooks.shape[2]
    salts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.array(*(F.slice(vector, p * size + 1, size) for p in range(POSITIONS)))
    members = vectors.select(F.pmod(F.xxhash64(key, vector), F.lit(salts)).cast("int").alias("salt"), F.posexplode(cut))
    members = members.select(F.col("pos").alias("position"), F.lit(-1).alias("entry"), "salt", F.col("col").alias("part"))
    for _ in range(rounds):
        members = stored(_migrate(members, codebooks), "codebook-members")
        sums = (F.sum(F.col("part")[i]) for i in range(size))
        for position, entry, n, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
            codebooks[position, entry] = [t // n for t in total]
    return codebooks


def _migrate(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Send the parts that are now nearest to another entry to that entry's tasks; the others stay where they are."""
    current = codebooks.copy()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            position, parts = batch.column("position").to_numpy(), _matrix(batch.column("part"))
            found = np.empty(len(parts), np.int32)
            for p in np.unique(position):
                found[position == p] = nearest(parts[position == p], current[p])[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "nearest"])

    found = members.mapInArrow(run, "position int, entry int, salt int, part array<int>, nearest int")
    moved = found.filter("entry <> nearest").withColumn("entry", F.col("nearest")).repartition("position", "entry", "salt")
    return found.filter("entry = nearest").unionByName(moved).drop("nearest")


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Replace `vector` by `code`, one byte per part, and `error`, the squared distance to the vector it stands for."""
    kept = [c for c in vectors.columns if c != vector]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.split(_matrix(batch.column("vector")), POSITIONS, axis=1)
            found = [nearest(part, entries) for part, entries in zip(parts, codebooks, strict=True)]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            errors = [min(int(e), FARTHEST) for e in sum(f[1] for f in found)]
            columns = [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "code", "error"])

    numbered = vectors.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(kept)), F.col(vector).alias("vector"))
    schema = "".join(f"k{i} {vectors.schema[c].dataType.simpleString()}, " for i, c in enumerate(kept))
    found = numbered.mapInArrow(run, f"{schema}code binary, error long")
    return found.select(*(F.col(f"k{i}").alias(c) for i, c in enumerate(kept)), "code", "error")


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and the digest of the codebooks."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "label", "embedding")
    vectors = integer_vectors(rows)
    codebooks = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Null labels are equal inside a struct, so they are summed and joined like others.
    codes = stored(encode(vectors, codebooks).withColumn("group", F.struct("label")), "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(FARTHEST)).cast("long")
    found = spread_join(codes, codes.groupBy("group").agg(total.alias("label_error")), ["group"])
    return found.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
