"""Near duplicates: documents that share most of their five-word shingles.

Each document gets a SetSketch: registers that hold truncated minima of hashed
shingles on an exponential scale.  Bands of registers propose pairs, the
registers' joint likelihood discards pairs that can't be similar enough, and the
full shingle sets decide about the rest.  Large families of similar texts are first
linked through hubs; whatever is left apart in them is then compared set by set.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.stored import spread_join, stored, stored_alone
from candlewick.llm.words import mix, read_words, releasing, run_hashes, text_slices

SHINGLE_WORDS = 5
#: Shingles in common, in hundredths of all shingles of two documents, from which they are linked.
SHARE = 85
#: Registers that must agree in a band, and how likely two documents at the threshold may agree in none.
BAND_REGISTERS, MISS_RATE = 5, 1e-6
#: Ratio between neighbouring register values, so fine that equal registers nearly always mean equal minima.
BASE = 1.001
#: Buckets up to this size have all their pairs compared.
SMALL_BUCKET = 24
#: Pairs go when their registers are exp(18) times as likely under another similarity than at the threshold.
MAX_LOG_ODDS = 18.0

#: Documents and shingles of either side that one task compares at a time, and shingles it looks at in one step.
CELL_DOCUMENTS, CELL_SHINGLES, CELL_COLUMNS = 512, 1 << 19, 4096

#: Columns that identify a set of shingles.
SET = ["x", "y", "n_shingles"]

_BLOCK = 2048


def band_count(share: int) -> int:
    """Bands needed so that pairs at the threshold are missed no more often than MISS_RATE."""
    return math.ceil(math.log(MISS_RATE) / math.log1p(-min(share / 100, 0.99) ** BAND_REGISTERS))


@lru_cache
def _factors(count: int) -> np.ndarray:
    return (mix(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of a document's word hashes; fewer words than a shingle count as one."""
    if not len(hashes):
        return hashes
    found = np.sort(run_hashes(hashes, min(SHINGLE_WORDS, len(hashes))))
    return found[np.insert(found[1:] != found[:-1], 0, True)]


def registers(found: np.ndarray, share: int = SHARE) -> np.ndarray:
    """SetSketch registers of a set; the registers of a union are the larger of either."""
    factors = _factors(band_count(share) * BAND_REGISTERS)
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), _BLOCK):
        np.minimum(low, (factors[:, None] * short[None, i : i + _BLOCK]).min(axis=1), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)) + 4096, 0, 65535).astype(np.uint16)


def could_be_linked(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, share: int = SHARE) -> np.ndarray:
    """Whether the registers of pairs leave the threshold similarity possible.

    With u and v as the sets' parts of their summed size, a register of the first
    is larger with a probability near u - v * J, and smaller near v - u * J, for a
    Jaccard similarity J.  The likelihood of J over all registers is compared at
    the threshold and at its maximum.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    top = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    at = share / 100
    tried = np.concatenate([np.full((len(u), 1), at), top * np.linspace(0, 1, 64)[None, :]], axis=1)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE), 1e-4)

    p, q = chance(u - (1 - u) * tried), chance((1 - u) - u * tried)
    odds = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(np.maximum(1 - p - q, 1e-4))
    best = np.argmax(odds, axis=1)
    similar = np.take_along_axis(tried, best[:, None], 1)[:, 0] >= at
    return (top[:, 0] >= at - 1e-9) & (similar | (odds.max(axis=1) - odds[:, 0] <= MAX_LOG_ODDS))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _document_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    words = read_words(column, lower=True)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        yield shingles(words.hashes[a:b])


def sketch(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """doc_id, n_shingles, a 128-bit identity of the shingle set in x and y, and its registers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(_document_shingles(part.column("text")))
                x = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                y = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(x), pa.array(y)]
                columns.append(pa.array([registers(s, share).tobytes() if len(s) else None for s in sets], pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns], ["doc_id", "n_shingles", "x", "y", "registers"]
                )

    return _texts(docs).mapInArrow(releasing(run), "doc_id long, n_shingles long, x long, y long, registers binary")


def _buckets(members: DataFrame, width: int) -> DataFrame:
    """Members of buckets of two or more: doc_id, band, bucket and its size; `width` bands must agree."""
    step, around = 2 * BAND_REGISTERS, F.concat("registers", "registers")
    value = F.substring(around, F.col("band") * step + 1, F.lit(step * width))
    rows = members.select("doc_id", "band", F.xxhash64(value, "band").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return rows.join(sizes, "bucket")


def band_buckets(sketches: DataFrame, share: int = SHARE) -> DataFrame:
    """The buckets of every single band."""
    every = F.explode(F.sequence(F.lit(0), F.lit(band_count(share) - 1))).alias("band")
    return _buckets(sketches.select("doc_id", "registers", every), 1)


def candidate_pairs(sketches: DataFrame, found: DataFrame, share: int = SHARE) -> DataFrame:
    """Pairs a, b of documents that may be linked, in number proportional to the documents.

    Small buckets give all their pairs.  In a larger one each member is paired with
    the member that shares most buckets, the likely origin of its copies, and the
    bucket is split by the next band, and so on, until its parts are small.  That
    links most of a large bucket; `missed_links` finds the rest.
    """
    bands, width, pairs = band_count(share), 1, None
    while True:
        small, large = found.filter(F.col("size") <= SMALL_BUCKET), found.filter(F.col("size") > SMALL_BUCKET)
        a, b = (small.select("bucket", F.col("doc_id").alias(side)) for side in "ab")
        new = a.join(b, "bucket").filter("a < b").select("a", "b")
        pairs = new if pairs is None else pairs.union(new)
        if large.isEmpty():
            return pairs.distinct()
        # One row per document, however many buckets it is in.
        own = large.groupBy("doc_id").agg(F.collect_list(F.struct("band", "bucket")).alias("in"), F.sum("size").alias("shared"))
        hubs = own.select("doc_id", "shared", F.explode("in.bucket").alias("bucket")).groupBy("bucket").agg(F.max_by("doc_id", F.struct("shared", "doc_id")).alias("hub"))
        starred = spread_join(large, hubs, ["bucket"])
        pairs = pairs.union(starred.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).filter("a < b"))
        if width == bands:
            return pairs.distinct()
        members = own.select("doc_id", "in").join(sketches.select("doc_id", "registers"), "doc_id")
        members = members.select("doc_id", "registers", F.explode("in.band").alias("band"))
        width = min(2 * width, bands)
        found = stored(_buckets(members, width), "buckets")


def _both(pairs: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    """Pairs with the values of either document, named with the suffixes _a and _b."""
    for side in "ab":
        own = values.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
        pairs = pairs.join(own, side)
    return pairs


def likely_pairs(pairs: DataFrame, sketches: DataFrame, share: int = SHARE) -> DataFrame:
    """The pairs whose registers don't rule out a link."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                    for s in "ab"
                )
                n_a, n_b = (batch.column(f"n_shingles_{s}").to_numpy() for s in "ab")
                yield batch.select(["a", "b"]).filter(pa.array(could_be_linked(a, b, n_a, n_b, share)))

    return _both(pairs, sketches, "n_shingles", "registers").mapInArrow(releasing(run), "a long, b long")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and shingles of the documents in `wanted`."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [s.tobytes() for s in _document_shingles(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    # A merge join at every size: the wanted documents grow with the corpus, so no plan should count on broadcasting them.
    texts = _texts(docs).join(wanted.hint("merge"), "doc_id", "left_semi")
    return stored(texts.mapInArrow(releasing(sets), "doc_id long, shingles binary"), "shingles")


def confirmed_links(pairs: DataFrame, docs: DataFrame, share: int = SHARE) -> DataFrame:
    """The pairs whose full shingle sets have at least `share` hundredths in common."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("shingles_a").to_pylist(), batch.column("shingles_b").to_pylist(), strict=True)
            keep = []
            for a, b in both:
                x = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
                common = np.count_nonzero(x[1:] == x[:-1])
                keep.append(100 * common >= share * (len(x) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _both(pairs, shingle_sets(docs, wanted), "shingles").mapInArrow(releasing(confirm), "a long, b long")


def families(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of large buckets that hold several components: doc_id, n_shingles, component, family and probe.

    Buckets with a component in common are one family.  All but the members of a
    family's largest component are probes: every pair of different components has one.
    """
    large = buckets.filter(F.col("size") > SMALL_BUCKET).groupBy("doc_id").agg(F.collect_list("bucket").alias("in"))
    rows = large.join(components.select("doc_id", "n_shingles", "component"), "doc_id")
    rows = stored(rows.select("doc_id", "n_shingles", "component", F.explode("in").alias("bucket")), "members")
    ends = rows.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    rows = spread_join(rows, ends.filter("first != last").select("bucket", "first"), ["bucket"]).filter("first is not null")
    rows = stored(rows.select("doc_id", "n_shingles", "component", "first").distinct(), "mixed")
    found = connected_components(rows.select(F.col("component").alias("a"), F.col("first").alias("b")).distinct())
    found = found.select(F.col("node").alias("component"), F.col("component").alias("family"))
    sizes = rows.groupBy("component").agg(F.count_distinct("doc_id").alias("n")).join(found, "component")
    main = sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    roles = found.join(main, "family").select("component", "family", (F.col("component") != F.col("main")).alias("probe"))
    return spread_join(rows.drop("first").distinct(), roles, ["component"])


def cells(members: DataFrame, share: int = SHARE) -> DataFrame:
    """Deal the comparisons of each family out: cell, doc_id, component and probe.

    Every probe shares a cell with every member whose set is not too large or too
    small for a link.  For that, sizes are put into classes so wide that only
    neighbouring ones can be linked, and each class is cut into blocks.
    """
    width = -1.001 * math.log(share / 100)
    members = stored(members.withColumn("class", F.floor(F.log("n_shingles") / width)), "families")
    room = F.least(F.lit(CELL_DOCUMENTS), F.greatest(F.lit(1), F.floor(CELL_SHINGLES / F.max("n_shingles"))))
    blocks = members.groupBy("family", "class").agg(
        F.ceil(F.count_if("probe") / room).alias("probes"), F.ceil(F.count("*") / room).alias("all")
    )
    near = blocks.select(
        "family", F.explode(F.array(*(F.col("class") + i for i in (-1, 0, 1)))).alias("class"), F.struct("class", "probes", "all").alias("other")
    )
    near = near.groupBy("family", "class").agg(F.collect_list("other").alias("others"))
    rows = spread_join(members, blocks.join(near, ["family", "class"]), ["family", "class"])
    rows = rows.withColumn("other", F.explode("others")).withColumn("hash", F.xxhash64("doc_id"))

    def dealt(rows: DataFrame, probe: bool) -> DataFrame:
        own, others = ("probes", "other.all") if probe else ("all", "other.probes")
        rows = rows.filter(F.col(others) > 0).withColumn("there", F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)))
        here = [F.col("class"), F.pmod("hash", own)]
        there = [F.col("other.class"), F.col("there")]
        cell = F.xxhash64("family", *(here + there if probe else there + here))
        return rows.select(cell.alias("cell"), "doc_id", "component", F.lit(probe).alias("probe"))

    return dealt(rows.filter("probe"), True).union(dealt(rows, False))


def common_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of `a` shares with each set of `b`."""
    found = np.zeros((len(a), len(b)), np.int64)
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    sides = []
    for sets in (a, b):
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        known = np.isin(values, shared)
        at, row = np.searchsorted(shared, values[known]), row[known]
        order = np.argsort(at)
        sides.append((at[order], row[order], len(sets)))
    for start in range(0, len(shared), CELL_COLUMNS):
        tables = []
        for at, row, n in sides:
            own = slice(*np.searchsorted(at, [start, start + CELL_COLUMNS]))
            table = np.zeros((n, min(CELL_COLUMNS, len(shared) - start)), np.float32)
            table[row[own], at[own] - start] = 1
            tables.append(table)
        found += (tables[0] @ tables[1].T).astype(np.int64)
    return found


def missed_links(buckets: DataFrame, components: DataFrame, docs: DataFrame, share: int = SHARE) -> DataFrame:
    """Components a, b that a link joins between members of one large bucket.

    Every pair of a large bucket is covered: those within a component need no
    link, and the full sets of all others are compared.
    """

    def compare(cell: pa.Table) -> pa.Table:
        sides = [cell.filter(pa.array(cell.column("probe").to_numpy() == probe)) for probe in (True, False)]
        edges = np.empty((0, 2), np.int64)
        if all(side.num_rows for side in sides):
            a, b = ([np.frombuffer(s, np.uint64) for s in side.column("shingles").to_pylist()] for side in sides)
            own, other = (side.column("component").to_numpy() for side in sides)
            common = common_shingles(a, b)
            every = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :] - common
            i, k = np.nonzero((100 * common >= share * every) & (own[:, None] != other[None, :]))
            edges = np.unique(np.stack([own[i], other[k]], axis=1), axis=0)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    dealt = stored(cells(families(buckets, components), share), "cells")
    sets = shingle_sets(docs, dealt.select("doc_id").distinct())
    return dealt.join(sets, "doc_id").groupBy("cell").applyInArrow(compare, "a long, b long")


def group(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """The group of near duplicates of each document.

    Returns a row per row of `docs`: doc_id, n_shingles, component_id (the smallest
    doc_id that can be reached over links) and kept (whether that is doc_id).  A-Z
    count as a-z.  A document with fewer than five words has one shingle, a
    document without words or text has none and is linked with nothing.  Rows
    without a doc_id are linked with nothing and kept.  Rows that repeat a doc_id
    are one node of the graph, so the links of each hold for all.
    """
    sketches = stored(sketch(docs, share), "sketches")
    same = sketches.filter("doc_id is not null and n_shingles > 0").groupBy(*SET)
    classes = stored(same.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("members"), F.first("registers").alias("registers")), "sets")
    buckets = stored(band_buckets(classes, share), "buckets")
    pairs = stored(likely_pairs(candidate_pairs(classes, buckets, share), classes, share), "pairs")
    links = stored(confirmed_links(pairs, docs, share).union(_repeated_ids(sketches, classes)), "links")
    found = classes.join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    found = stored(found.select("doc_id", *SET, "members", F.coalesce("component", "doc_id").alias("component")), "components")
    missed = stored(missed_links(buckets, found, docs, share), "missed")
    merged = connected_components(missed).select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    found = spread_join(found, merged, ["component"]).withColumn("component", F.coalesce("lowest", "component"))
    labels = found.filter("members > 1 or component != doc_id").select(*SET, "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return spread_join(sketches.select("doc_id", *SET), labels, SET).select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _repeated_ids(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Links from a doc_id with several texts to the first document of each text."""
    repeated = sketches.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    rows = sketches.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), *SET)
    return rows.join(classes.select(F.col("doc_id").alias("b"), *SET), SET).filter("a != b").select("a", "b")


def drop_near_copies(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """The rows of `docs` without near duplicates: the smallest doc_id of each group stays."""
    dropped = stored_alone(lambda: group(docs, share).filter("not kept").select("doc_id").distinct(), "verdicts")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the document that stays."""
    return group(spark.read.parquet(f"{tables}/documents.parquet"))
