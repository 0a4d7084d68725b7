"""Stupid-backoff scores of documents under the n-gram counts of the whole corpus.

Documents are gathered in parts of a few megabytes.  Each part explodes its
texts into n-grams and sends the distinct ones, with their counts, to the tasks
that hold the count tables, dealt out by hash.  The totals are joined back to the
part's n-grams and the scores summed per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import Words, binary_column, pack_hashes, read_words, run_hashes, task_of, unpack_hashes, word_ranges

#: Longest n-gram.  Each order adds a table of nearly as many rows as the corpus has words.
ORDER = 2
#: Factor for each word of context that had to be dropped.
BACKOFF = 0.4
BYTES_PER_PART = 6 << 20


def _ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, last word and document of every n-gram that lies within one document."""
    hashes = run_hashes(words.hashes, n)
    at = np.arange(len(hashes))
    doc = np.searchsorted(words.first, at, side="right") - 1
    inside = at + n <= words.first[doc + 1]
    return hashes[inside], at[inside] + n - 1, doc[inside]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """Each part with the ids and texts of its documents."""
    for row in range(batch.num_rows):
        docs = batch.column("docs").slice(row, 1).flatten()
        yield batch.column("part")[row].as_py(), docs.field("doc_id"), docs.field("text")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = sum(len(word_ranges(*binary_column(batch.column("text").slice(i, 500)))[0]) for i in range(0, batch.num_rows, 500))
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["n"])


def _ask(order: int, tasks: int):
    """The distinct n-grams of each part, for the tasks that count them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, texts in _texts(batch):
                words, rows = read_words(texts), []
                for n in range(1, order + 1):
                    hashes, counts = np.unique(_ngrams(words, n)[0], return_counts=True)
                    cuts = np.searchsorted(task_of(hashes, tasks), np.arange(tasks + 1))
                    for i in np.flatnonzero(np.diff(cuts)):
                        own = slice(cuts[i], cuts[i + 1])
                        rows.append((i, n, part, pack_hashes(hashes[own]), counts[own].astype(np.uint32).tobytes()))
                if rows:
                    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["task", "n", "part", "hashes", "counts"])

    return run


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The count table of one task; answers each part with the totals of its n-grams, in the order asked."""
    filled = [b for b in batches if b.num_rows]
    asked = pa.Table.from_batches(filled).combine_chunks() if filled else None
    for n in asked.column("n").unique().to_pylist() if filled else []:
        own = asked.filter(pa.array(asked.column("n").to_numpy() == n))
        packs = [np.frombuffer(x, np.uint32) for x in own.column("counts").to_pylist()]
        _, at = np.unique(unpack_hashes(own.column("hashes").to_pylist()), return_inverse=True)
        totals = np.bincount(at, np.concatenate(packs)).astype(np.uint32)[at]
        data = [x.tobytes() for x in np.split(totals, np.cumsum([len(x) for x in packs])[:-1])]
        columns = [own.column(c).combine_chunks() for c in ("part", "n", "task")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], ["part", "n", "task", "totals"])


def _counts_of_others(hashes: np.ndarray, doc: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in other documents."""
    _, at = np.unique(hashes, return_inverse=True)
    order = np.lexsort((at, doc))
    new = np.insert((at[order][1:] != at[order][:-1]) | (doc[order][1:] != doc[order][:-1]), 0, True)[: len(order)]
    group = np.cumsum(new) - 1
    own = np.empty(len(order), np.int64)
    own[order] = np.bincount(group)[group] if len(order) else 0
    return totals[at].astype(np.int64) - own


def log_scores(words: Words, totals: list[np.ndarray], corpus_words: int) -> np.ndarray:
    """Log score of every word, from the totals of the sorted distinct n-grams of each order.

    A document's own n-grams don't count for it: otherwise every text would be
    known by heart.  A word that no other document holds scores as if it occurred once.
    """
    size = len(words.hashes)
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    others = np.maximum(corpus_words - np.diff(words.first)[doc], 1)
    counts = np.zeros((len(totals) + 1, size), np.int64)
    counts[0] = others
    for n, total in enumerate(totals, 1):
        hashes, last, own = _ngrams(words, n)
        counts[n, last] = _counts_of_others(hashes, own, total)
    scores = np.log(BACKOFF ** len(totals) / others)
    for n in range(1, len(totals) + 1):
        seen = np.flatnonzero(counts[n] > 0)
        context = counts[n - 1, seen - 1] if n > 1 else others[seen]
        scores[seen] = np.log(counts[n, seen] / context) + np.log(BACKOFF) * (len(totals) - n)
    return scores


def _score(order: int, corpus_words: int):
    """Join the totals back to each part's n-grams and sum the scores of each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (_, ids, texts) in enumerate(_texts(batch)):
                words = read_words(texts)
                answers = sorted((a["n"], a["task"], a["totals"]) for a in batch.column("answers")[row].as_py() or [])
                totals = [np.frombuffer(b"".join(t for k, _, t in answers if k == n), np.uint32) for n in range(1, order + 1)]
                sums = np.concatenate([[0.0], np.cumsum(log_scores(words, totals, corpus_words))])[words.first]
                columns = [ids, pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(sums), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "log_score"])

    return run


def score(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, n_words, log_score (sum over the words) and word_score (its mean) of every text.

    Each word scores its share of what follows its context in the other documents
    of `docs`; unknown contexts are shortened, at a factor of 0.4 each.  Null and
    empty texts have a log_score of 0 and no word_score.  Repeated rows are
    documents of their own, each known to the other.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    corpus_words = docs.select(text.alias("text")).mapInArrow(_count_words, "n long").agg(F.sum("n")).first()[0] or 0
    parts = size // BYTES_PER_PART + 1
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    gathered = docs.select(part.alias("part"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).repartition(parts, "part")
    gathered = gathered.groupBy("part").agg(F.collect_list(F.struct("doc_id", "text")).alias("docs"))
    asked = gathered.mapInArrow(_ask(order, parts), "task int, n int, part int, hashes binary, counts binary")
    answers = asked.repartitionById(parts, "task").mapInArrow(_answer, "part int, n int, task int, totals binary")
    answers = answers.repartition(parts, "part").groupBy("part").agg(F.collect_list(F.struct("n", "task", "totals")).alias("answers"))
    found = gathered.join(answers, "part", "left").mapInArrow(_score(order, corpus_words), "doc_id long, n_words long, log_score double")
    return found.withColumn("word_score", F.try_divide("log_score", "n_words"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents under the counts of all others."""
    return score(spark.read.parquet(f"{tables}/documents.parquet"))
