"""Removal of passages that already stand in an earlier document.

Every run of 13 consecutive words is hashed.  The hashes are dealt out by value,
so that equal runs meet in one task whatever document they come from; each task
confirms the runs that later documents repeat, to the parts of the corpus that
hold those documents.  Every part compiles phrases of its confirmed passages into
an Aho-Corasick automaton of its own, and streams its documents through it to
locate all occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import (
    SENT_BITS,
    Words,
    pack_hashes,
    read_words,
    releasing,
    run_hashes,
    task_of,
    text_slices,
    unpack_hashes,
)

PASSAGE_WORDS = 13
#: A passage is known by phrases of so many words.  They start at every tenth word, so that
#: any run of 13 words holds a whole one.
PHRASE_WORDS = 4
PHRASE_STEP = PASSAGE_WORDS - PHRASE_WORDS + 1
#: Text per task, for the runs of words and for the documents.
BYTES_PER_TASK = 4 << 20
SLICE_BYTES = 4 << 20
#: Kinds of rows that a part of the documents receives: runs that an earlier document of
#: another part holds, runs whose first document is in the same part, and documents.
EARLIER, WITHIN, DOCUMENT = 0, 1, 2


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and document of every run that lies within one document."""
    hashes = run_hashes(words.hashes, PASSAGE_WORDS)
    at = np.arange(len(hashes))
    doc = np.searchsorted(words.first, at, side="right") - 1
    inside = at + PASSAGE_WORDS <= words.first[doc + 1]
    return hashes[inside], at[inside], doc[inside]


def _deal(tasks: int):
    """Deal the runs of documents out to `tasks` tasks by their hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids = part.column("doc_id").to_numpy()
                hashes, _, doc = _runs(read_words(part.column("text")))
                task = task_of(hashes, tasks)
                order = np.argsort(task, kind="stable")
                hashes, doc, cuts = hashes[order], doc[order], np.searchsorted(task[order], np.arange(tasks + 1))
                rows = []
                for i in np.flatnonzero(np.diff(cuts)):
                    own = doc[cuts[i] : cuts[i + 1]]
                    found, counts = np.unique(own, return_counts=True)
                    steps = np.diff(ids[found], prepend=0)
                    rows.append((i, steps.tobytes(), counts.astype(np.uint32).tobytes(), pack_hashes(hashes[cuts[i] : cuts[i + 1]])))
                if rows:
                    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["task", "steps", "counts", "hashes"])

    return run


def _report(parts: int):
    """For each part of the documents, the runs that its documents repeat from earlier ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids = [], []
        for batch in batches:
            hashes.append(unpack_hashes(batch.column("hashes").to_pylist()))
            for steps, counts in zip(batch.column("steps").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                ids.append(np.repeat(np.cumsum(np.frombuffer(steps, np.int64)), np.frombuffer(counts, np.uint32)))
        if not hashes:
            return
        runs, ids = np.concatenate(hashes), np.concatenate(ids)
        order = np.lexsort((ids, runs))
        runs, ids = runs[order], ids[order]
        new = np.insert(runs[1:] != runs[:-1], 0, True)
        first = ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = ids != first
        runs, part, home = runs[later], ids[later] % parts, first[later] % parts
        kind = np.where(part == home, WITHIN, EARLIER)
        target = part * 2 + kind
        order = np.lexsort((runs, target))
        runs, target = runs[order], target[order]
        new = np.insert((runs[1:] != runs[:-1]) | (target[1:] != target[:-1]), 0, True) if len(runs) else later[:0]
        runs, target = runs[new], target[new]
        targets, cuts = np.unique(target, return_index=True)
        data = [pack_hashes(x) for x in np.split(runs, cuts[1:])] if len(runs) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(targets // 2, pa.int64()), pa.array(targets % 2, pa.int32()), pa.array(data, pa.binary())],
            ["part", "kind", "data"],
        )

    return run


def compile_phrases(texts: list[str], words: Words, starts: np.ndarray) -> ahocorasick.Automaton:
    """An automaton of phrases from the passages whose runs start at the words `starts`."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    phrases = np.unique(-(-starts // PHRASE_STEP) * PHRASE_STEP)
    docs = np.searchsorted(words.first, phrases, side="right") - 1
    found, cuts = np.unique(docs, return_index=True)
    for doc, group in zip(found.tolist(), np.split(phrases, cuts[1:]), strict=True):
        own = texts[doc].split(" ")[1:]
        for at in (group - words.first[doc]).tolist():
            automaton.add_word(f" {' '.join(own[at : at + PHRASE_WORDS])} ")
    automaton.make_automaton()
    return automaton


def locate(texts: list[str], words: Words, automaton: ahocorasick.Automaton) -> np.ndarray:
    """Which words may start a run that holds a phrase of the automaton."""
    change = np.zeros(len(words.hashes) + 1, np.int32)
    for text, first in zip(texts, words.first.tolist(), strict=False):
        if ends := [end for end, _ in automaton.iter(text)]:
            gaps = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 0x20)
            phrase = first + np.searchsorted(gaps, ends) - PHRASE_WORDS
            np.add.at(change, np.maximum(phrase - PHRASE_STEP + 1, first), 1)
            np.add.at(change, phrase + 1, -1)
    return np.cumsum(change)[:-1] > 0


def repeated_words(texts: list[str], words: Words, ids: np.ndarray, earlier: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Which words of a part's documents lie in runs that a smaller doc_id holds.

    `texts` hold the words with a space before and after each, one character per byte.
    """
    hashes, at, doc = _runs(words)
    hashes, own = hashes & SENT_BITS, ids[doc]
    confirmed = np.flatnonzero(np.isin(hashes, np.concatenate([earlier, within])))
    change = np.zeros(len(words.hashes) + PASSAGE_WORDS + 1, np.int32)
    if len(confirmed):
        samples = confirmed[np.unique(hashes[confirmed], return_index=True)[1]]
        found = np.flatnonzero(locate(texts, words, compile_phrases(texts, words, at[samples]))[at])
        # A phrase alone proves nothing: the whole run must be a confirmed one, and not the first of its kind.
        repeated = np.isin(hashes[found], earlier)
        shared = found[np.isin(hashes[found], within)]
        order = shared[np.lexsort((own[shared], hashes[shared]))]
        new = np.insert(hashes[order][1:] != hashes[order][:-1], 0, True)[: len(order)]
        first = own[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else own[:0]
        starts = at[np.union1d(found[repeated], order[own[order] != first])]
        change[starts] += 1
        change[starts + PASSAGE_WORDS] -= 1
    return np.cumsum(change)[: len(words.hashes)] > 0


def _cut(kept: list[str], keep_spacing: bool):
    """Cut repeated words from the documents of one part."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: tuple[list, list] = ([], [])
        docs = []
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for kind in (EARLIER, WITHIN):
                runs[kind].extend(batch.column("data").filter(pa.array(kinds == kind)).to_pylist())
            docs.append(batch.filter(pa.array(kinds == DOCUMENT)))
        if not (docs := [d for d in docs if d.num_rows]):
            return
        batch = pa.Table.from_batches(docs).combine_chunks().to_batches()[0]
        words = read_words(batch.column("data"))
        raw = batch.column("data").to_pylist()
        plain = [b" ".join([b"", *text.split(), b""]) for text in raw]
        repeated = repeated_words(
            [text.decode("latin-1") for text in plain],
            words, batch.column("doc_id").to_numpy(), unpack_hashes(runs[EARLIER]), unpack_hashes(runs[WITHIN]),
        )
        texts, removed = [], []
        for text, spaced, a, b in zip(raw, plain, words.first[:-1], words.first[1:], strict=True):
            gone = repeated[a:b]
            removed.append(int(gone.sum()))
            if removed[-1]:
                text = b" ".join(w for w, g in zip(text.split(), gone.tolist(), strict=True) if not g)
            elif not keep_spacing:
                text = spaced.strip(b" ")
            texts.append(text)
        counts = [pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64())]
        columns = [batch.column("doc_id"), *counts, pa.array(texts, pa.binary()), *(batch.column(c) for c in kept)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text", *kept])

    return run


def cut_repeats(docs: DataFrame, *kept: str, keep_spacing: bool = False) -> DataFrame:
    """Cut every word inside a run of 13 words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed, the text that is left and the columns
    `kept`.  Runs are judged on the texts as given, not on what is left of them.
    What is left has one space between words; with `keep_spacing`, texts that lose
    nothing stay as they are.  A null text has no words and becomes an empty text.
    Rows that repeat a doc_id don't cut each other.  Rows without a doc_id can't be
    earlier or later than others and lose nothing.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = size // BYTES_PER_TASK + 1
    parts = tasks | 1
    named = docs.filter("doc_id is not null")
    runs = named.select("doc_id", text.alias("text")).mapInArrow(
        releasing(_deal(tasks)), "task int, steps binary, counts binary, hashes binary"
    )
    reports = runs.repartitionById(tasks, "task").mapInArrow(releasing(_report(parts)), "part long, kind int, data binary")
    types = {c: docs.schema[c].dataType for c in kept}
    part = F.pmod("doc_id", F.lit(parts)).alias("part")
    rows = named.select(part, F.lit(DOCUMENT).alias("kind"), text.alias("data"), F.col("doc_id").cast("long").alias("doc_id"), *kept)
    none = [F.lit(None).cast(t).alias(c) for c, t in types.items()]
    together = rows.union(reports.select("part", "kind", "data", F.lit(None).cast("long").alias("doc_id"), *none))
    schema = ", ".join(["doc_id long, n_words long, n_removed long, text binary", *(f"`{c}` {t.simpleString()}" for c, t in types.items())])
    found = together.repartitionById(parts, F.col("part").cast("int")).drop("part").mapInArrow(releasing(_cut([*kept], keep_spacing)), schema)
    words = F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "")
    unnamed = docs.filter("doc_id is null").select("doc_id", "text", *kept).withColumn("text", F.coalesce("text", F.lit("")))
    left = F.col("text") if keep_spacing else F.array_join(words, " ")
    rest = unnamed.select("doc_id", F.size(words).cast("long"), F.lit(0).cast("long"), left, *kept)
    return found.withColumn("text", F.col("text").cast("string")).union(rest)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut from the texts; n_chars, if there, follows the text."""
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = cut_repeats(docs.withColumnsRenamed(names), *names.values(), keep_spacing=True)
    if n_chars := names.get("n_chars"):
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn(n_chars, F.when(F.col("n_removed") > 0, length).otherwise(F.col(n_chars)))
    return found.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier one, and a digest of the rest."""
    found = cut_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
