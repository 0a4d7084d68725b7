"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Every distinct word is a path in a trie of beginnings and in a trie of endings.
A word with one letter left out is a pair of nodes, one in each trie, and so is
every place between two of its letters.  Two words are neighbours exactly when
they share such a pair, so one join of integer pairs finds all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.words import binary_column, mix, text_slices

MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times as frequent as a word another spelling must be to count as its form.
FORM_RATIO = 10
#: A run of Latin letters; only A-Z are put in lower case.
LETTERS = f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}"
SLICE_BYTES = 1 << 16

_LETTER_STEP = np.uint64(0x9E3779B97F4A7C15)


def trie_nodes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the trie nodes around every letter of some words, each ended by a line break.

    The node of a beginning is numbered by its letters and their distance from the
    start, that of an ending by its letters and their distance from the end.  So tasks
    that never meet give a node the same number.  Returns the node of what lies before
    each character, the node of what lies from it on, and where the line breaks are.
    """
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(letters == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    word = np.repeat(np.arange(len(ends)), ends - starts + 1)
    power = np.full(int((ends - starts).max()) + 1, _LETTER_STEP)
    power[0] = 1
    power = np.multiply.accumulate(power)
    value = mix(letters + np.uint64(1))
    value[ends] = 0
    at = np.arange(len(letters))
    before = np.concatenate([[np.uint64(0)], np.cumsum(value * power[at - starts[word]])])
    after = np.concatenate([[np.uint64(0)], np.cumsum(value * power[ends[word] - at])])
    return before[:-1] - before[starts][word], after[ends][word] - after[:-1], ends


def node_pairs(words: DataFrame) -> DataFrame:
    """The pairs of trie nodes of every row (id, word): one for each letter left out and each place between letters."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "word", SLICE_BYTES):
                data, at = binary_column(part.column("word"))
                raw, at = data.tobytes(), at.tolist()
                text = "".join(raw[a:b].decode() + "\n" for a, b in zip(at[:-1], at[1:], strict=True))
                begins, rests, ends = trie_nodes(text)
                ids = np.repeat(part.column("id").to_numpy(), np.diff(ends, prepend=-1))
                # A letter is left out between the beginning before it and the ending after it.
                out = np.delete(np.arange(len(begins)), ends)
                columns = [np.concatenate([ids[out], ids]), np.concatenate([begins[out], begins])]
                columns.append(np.concatenate([rests[out + 1], rests]))
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["id", "begin", "rest"])

    return words.select("id", F.col("word").cast("binary").alias("word")).mapInArrow(run, "id long, begin long, rest long")


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs of words in `words` (id, word, n) that differ by one inserted, deleted or replaced letter.

    Returns id and word of the one, and `near` and `near_n` of the other.  Words must be
    distinct.  The words of each pair are compared at the end, as two nodes might share a number.
    """
    pairs = node_pairs(words)
    other = pairs.withColumnRenamed("id", "near_id")
    met = pairs.hint("merge").join(other, ["begin", "rest"]).filter("id <> near_id").select("id", "near_id").distinct()
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = met.join(near, "near_id").join(words.select("id", "word"), "id")
    return found.filter(F.levenshtein("word", "near", 1) == 1).select("id", "word", "near", "near_n")


def group_variants(counted: DataFrame) -> DataFrame:
    """For each row (word, n) of a table of distinct words: form, root, n_near and form_n.

    A word's form is its most frequent neighbour, the smallest of several, if that is
    ten times as frequent as the word.  The root is where following forms leads to, the
    word itself if it has none.  `n_near` counts the neighbours.
    """
    words = stored(counted.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "distinct-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = neighbours(words).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = F.col("best.near").isNotNull() & (-F.col("best.less") >= FORM_RATIO * F.col("n"))
    forms = stored(
        words.join(near, "id", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def follow(links: DataFrame) -> DataFrame:
    """Replace `root` by the end of the chain of links that starts there; links must not form circles.

    Each pass doubles the length of the chains that are covered.
    """
    while True:
        links = stored(links, "word-roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word of every long run of Latin letters in the texts; null texts hold none."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    runs = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """The distinct long words among the rows of `words` that occur twice or more, and how often."""
    counts = words.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= MIN_COUNT)


def text_variants(docs: DataFrame) -> DataFrame:
    """The result of `group_variants` for the words of all texts."""
    return group_variants(count_words(letter_runs(docs)))
