"""Severity of toxic language, learned as ordered grades from labelled documents.

The model is a cumulative-link regression: the chance that a text reaches grade k
is the logistic function of its words' summed weights and a threshold for k.  All
thresholds share the weights, so rare grades profit from what common ones teach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.words import read_words, text_slices

#: Labelled documents that the model is fitted on, at most; they are chosen by a hash of their id.
MAX_SAMPLE = 15_000
#: A word becomes a feature if its share among graded texts is this many standard errors from the expected one.
MIN_Z = 5.0
STEPS = 400
RIDGE = 1e-3
#: Marks that end words; without them a word weighs the same in any place of a sentence.
MARKS = ".,;:!?\"'()*#$%&|"


@dataclass
class SeverityModel:
    """Weights of word hashes, and a threshold for each grade above 0, in falling order."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, sums: np.ndarray) -> np.ndarray:
        """For each text's summed weights, the chance to reach each grade above 0."""
        return 1 / (1 + np.exp(-np.clip(sums[:, None] + self.thresholds[None, :], -30, 30)))


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct words, in lower case for A-Z, and the documents they belong to."""
    words = read_words(column, lower=True)
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    order = np.lexsort((words.hashes, doc))
    hashes, doc = words.hashes[order], doc[order]
    new = np.insert((hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]), 0, True)[: len(hashes)]
    return hashes[new], doc[new]


def fit(hashes: np.ndarray, doc: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """Fit the model to texts given by their distinct words; grades count from 0."""
    top, n = int(grades.max(initial=0)), len(grades)
    reached = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    thresholds = np.log(np.clip(reached, 1e-6, 1 - 1e-6) / np.clip(1 - reached, 1e-6, 1))
    none = SeverityModel(np.empty(0, np.uint64), np.empty(0), thresholds)
    if not top or reached[0] == 1:
        return none
    words, at = np.unique(hashes, return_inverse=True)
    seen, graded = np.bincount(at), np.bincount(at, grades[doc] > 0)
    z = (graded - seen * reached[0]) / np.sqrt(seen * reached[0] * (1 - reached[0]))
    chosen = np.flatnonzero((np.abs(z) >= MIN_Z) & (seen >= 5))
    if not len(chosen):
        return none
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    feature, row = place[at], doc
    feature, row = feature[feature >= 0], row[place[at] >= 0]
    weights = np.zeros(len(chosen))
    moved, speed = [np.zeros(len(chosen)), np.zeros(top)], [np.zeros(len(chosen)), np.zeros(top)]
    for step in range(1, STEPS + 1):
        sums = np.bincount(row, weights[feature], n)
        p = np.concatenate([np.ones((n, 1)), SeverityModel(words, weights, thresholds).reaches(sums), np.zeros((n, 1))], axis=1)
        low, high = p[np.arange(n), grades], p[np.arange(n), grades + 1]
        chance = np.maximum(low - high, 1e-9)
        slope = 1 - low - high
        shift = np.zeros((n, top + 2))
        shift[np.arange(n), grades] += low * (1 - low) / chance
        shift[np.arange(n), grades + 1] -= high * (1 - high) / chance
        gradients = [np.bincount(feature, slope[row], len(chosen)) / n - RIDGE * weights, shift[:, 1:-1].mean(axis=0)]
        for i, (value, gradient) in enumerate(zip((weights, thresholds), gradients, strict=True)):
            moved[i] = 0.9 * moved[i] + 0.1 * gradient
            speed[i] = 0.99 * speed[i] + 0.01 * gradient**2
            value += 0.1 * (moved[i] / (1 - 0.9**step)) / (np.sqrt(speed[i] / (1 - 0.99**step)) + 1e-8)
        thresholds = np.minimum.accumulate(thresholds)
    return SeverityModel(words[chosen], weights, thresholds)


def _bare(docs: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept` and the texts, with marks at words turned into spaces."""
    text = F.translate(F.coalesce("text", F.lit("")), MARKS, " " * len(MARKS))
    return docs.select(*kept, text.cast("binary").alias("text"))


def learn(docs: DataFrame, grades: DataFrame, max_sample: int = MAX_SAMPLE) -> SeverityModel:
    """Fit the model on documents graded in `grades` (doc_id, grade), at most `max_sample` of them.

    Grades are whole numbers from 0, harmless, upwards.  Rows with nulls are left
    out.  Without graded documents, every text gets severity 0.
    """
    usable = grades.filter("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    sample = stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_sample), "sample")

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, doc = distinct_words(part.column("text"))
                cuts = np.searchsorted(doc, np.arange(1, part.num_rows))
                found = pa.array([x.tobytes() for x in np.split(hashes, cuts)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("grade"), found], ["grade", "words"])

    # At most max_sample small rows are broadcast here.
    rows = _bare(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "grade").mapInArrow(words, "grade int, words binary").toArrow()
    texts = [np.frombuffer(x, np.uint64) for x in rows.column("words").to_pylist()]
    doc = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    return fit(np.concatenate([np.empty(0, np.uint64), *texts]), doc, rows.column("grade").to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (the expected grade) and toxic (whether a grade above 0 is likely) of every text.

    Null and empty texts are graded like a text without any telling word.  Rows
    are graded one by one, so repeated rows and null ids stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, doc = distinct_words(part.column("text"))
                known = np.isin(hashes, model.words)
                weights = model.weights[np.searchsorted(model.words, hashes[known])]
                reached = model.reaches(np.bincount(doc[known], weights, part.num_rows))
                toxic = reached[:, 0] >= 0.5 if reached.shape[1] else np.zeros(part.num_rows, bool)
                columns = [part.column("doc_id"), pa.array(reached.sum(axis=1), pa.float64()), pa.array(toxic)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic"])

    return _bare(docs, "doc_id").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, severity double, toxic boolean")


def document_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of all documents, learned from the labelled ones.

    Labels tell toxic texts and poor ones; a toxic text has grade 1, or 2 if it is poor as well.
    """
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    poor = F.when(F.col("quality") == 0, 2).otherwise(1)
    grades = labels.select("doc_id", F.when(F.col("toxic") == 1, poor).when(F.col("toxic") == 0, 0).alias("grade"))
    return grade(docs, learn(docs, grades))
