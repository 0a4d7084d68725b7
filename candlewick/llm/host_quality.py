"""Quality rules on documents, and verdicts on the hosts they come from."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.words import binary_column, read_words, release_memory, run_hashes, text_slices

MIN_WORDS = 50
#: A host is rejected when its shrunk failure rate of any rule lies above this.
MAX_HOST_FAILURE_RATE = 0.6
RUN_WORDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Failures of these rules are counted for each host.
RULES = {
    "short": "n_words < {min_words}",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 10 and 20 * n_dup_lines > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _sums(marked: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of `marked` are set between consecutive positions of `at`."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), at))


def repeated_run_words(hashes: np.ndarray, first: np.ndarray, size: int = RUN_WORDS) -> np.ndarray:
    """Per document, the words inside runs of `size` words that occur twice or more in it."""
    runs = run_hashes(hashes, size)
    doc = np.searchsorted(first, np.arange(len(runs)), side="right")
    runs = runs[inside := np.arange(len(runs)) + size <= first[doc]]
    at, doc = np.flatnonzero(inside), doc[inside]
    order = np.lexsort((runs, doc))
    same = (runs[order][1:] == runs[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    again = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else at
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[again + k] = True
    return _sums(covered, first)


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_counts(column: pa.Array) -> list[pa.Array]:
    """The five counts of every text of a binary column without nulls."""
    data, at = binary_column(column)
    words = read_words(column)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    whole = (data & 0xC0) != 0x80
    counts = [
        np.diff(words.first),
        _sums(np.cumsum(inside[:-1], dtype=np.int8).view(bool) & whole, at),
        _sums(_SYMBOL[data], at),
        np.array([repeated_lines(t) for t in column.to_pylist()]),
        repeated_run_words(words.hashes, words.first),
    ]
    return [pa.array(c, pa.int64()) for c in counts]


def counted(texts: pa.Array) -> pa.Array:
    """The five counts of every text as a struct."""
    parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
    found = [pa.StructArray.from_arrays(text_counts(part.column("text")), COUNTS) for part in parts]
    release_memory()
    return pa.concat_arrays(found) if found else pa.array([], pa.struct([(c, pa.int64()) for c in COUNTS]))


def measure(docs: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept` and five counts of every text; a null text counts as empty."""
    kept_types = ", ".join(f"`k{i}` {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                columns = [part.column(i) for i in range(len(kept))] + text_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(columns, [*(f"k{i}" for i in range(len(kept))), *COUNTS])

    rows = docs.select(
        *(F.col(c).alias(f"k{i}") for i, c in enumerate(kept)), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    found = rows.mapInArrow(run, ", ".join([kept_types, *(f"{c} long" for c in COUNTS)]))
    return found.withColumnsRenamed({f"k{i}": c for i, c in enumerate(kept)})


def failed_rules(min_words: int = MIN_WORDS) -> dict[str, F.Column]:
    """Each rule as a condition on the counts of `measure`."""
    return {name: F.expr(rule.format(min_words=min_words)) for name, rule in RULES.items()}


def rejected_hosts(
    measured: DataFrame, host: str, min_words: int = MIN_WORDS, max_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Hosts with a shrunk failure rate above `max_rate` for at least one rule.

    The rates of all hosts give a beta prior per rule, by the method of moments.
    Each host's rate is drawn towards the prior mean, the more so the fewer
    documents the host has: a handful of bad pages doesn't condemn a host.
    """
    rules = failed_rules(min_words)
    failures = (F.count_if(r).alias(name) for name, r in rules.items())
    hosts = stored(measured.groupBy(host).agg(F.count("*").alias("n"), *failures), "hosts")
    rates = {name: F.col(name) / F.col("n") for name in rules}
    moments = hosts.agg(*(f(r).alias(f"{name}_{k}") for name, r in rates.items() for k, f in (("m", F.avg), ("v", F.var_pop))))
    prior = moments.first()
    bad = F.lit(False)
    for name in rules:
        mean, spread = prior[f"{name}_m"] or 0.0, prior[f"{name}_v"] or 0.0
        # Hosts that all agree say nothing about the spread; the prior then weighs as much as 100 documents.
        weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 100.0) if spread else 100.0
        bad |= (F.col(name) + weight * mean) / (F.col("n") + weight) > max_rate
    return hosts.filter(bad).select(host)


def judge(docs: DataFrame, *kept: str, host: str = "source", min_words: int = MIN_WORDS) -> DataFrame:
    """Counts and verdicts of every document: the columns `kept`, the counts, base_failed and kept.

    A document fails by itself when it has under `min_words` words or when runs
    of three repeated words make up over half of it.  The others are kept unless
    their host is rejected.  Documents without a host are judged as one host.
    Repeated rows are judged and counted like others.
    """
    measured = stored(measure(docs, host, *(c for c in kept if c != host)), "quality")
    hosts = rejected_hosts(measured, host, min_words).select(F.col(host).alias("_rejected"), F.lit(True).alias("_bad"))
    rules = failed_rules(min_words)
    return (
        measured.join(hosts, measured[host].eqNullSafe(hosts["_rejected"]), "left")
        .withColumn("base_failed", rules["short"] | rules["repetitive"])
        .withColumn("kept", ~F.col("base_failed") & F.col("_bad").isNull())
        .select(*kept, *COUNTS, "base_failed", "kept")
    )


def drop_poor(docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of `docs` that `judge` would keep.

    The documents are written once with their counts, which the hosts are judged by.
    Only the texts go to Python for it, and none comes back.
    """
    count = F.arrow_udf(counted, ", ".join(f"{c} long" for c in COUNTS))
    text = F.coalesce("text", F.lit("")).cast("binary")
    measured = stored(docs.select(F.struct(*docs.columns).alias("doc"), count(text).alias("counts")), "measured")
    rules = failed_rules(min_words)
    hosts = rejected_hosts(measured.select(F.col("doc")[host].alias("host"), "counts.*"), "host", min_words)
    found = measured.select("doc", "counts.*").filter(~(rules["short"] | rules["repetitive"]))
    return found.join(stored(hosts, "hosts"), F.col("doc")[host].eqNullSafe(F.col("host")), "left_anti").select("doc.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
