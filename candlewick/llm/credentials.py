"""Credentials in texts: strings that are secrets by their form, and parts that only together give access.

An assignment to `password`, an access key id or a long hexadecimal string is
reported wherever it stands.  A user name, a random-looking string or an address
means nothing by itself.  Such weak parts are reported when their counterparts
stand close by in the same paragraph.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import text_slices

#: Reported wherever they stand, with the number of the group whose length counts and the least length.
STRONG = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", re.A, 0, 20),
    "hex": (r"[0-9a-f]{24,}", re.A, 0, 24),
}
#: Reported only near their counterparts.
WEAK = {
    "identifier": r"""(?i:\b(?:user(?:_?name|_?id)?|login|client_?id|account_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,})""",
    "secret": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])",
    "endpoint": r"""(?i:\b[a-z][a-z0-9+.-]*://[^\s"'<>]+|\b(?:host(?:_?name)?|server|endpoint)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,})""",
}
KINDS = (*STRONG, *WEAK)
#: Characters between two parts of one credential, at most.
REACH = 400

_STRONG = {kind: (re.compile(pattern, flags), group, least) for kind, (pattern, flags, group, least) in STRONG.items()}
_WEAK = {kind: re.compile(pattern, re.A) for kind, pattern in WEAK.items()}
_PARAGRAPH = re.compile(r"\n\s*\n")
_RANDOM = [re.compile(p) for p in ("[a-z]", "[A-Z]", "[0-9]")]



def _spans(found: Iterable[re.Match]) -> np.ndarray:
    """Start and end of each match, one row each."""
    return np.array([m.span() for m in found], np.int64).reshape(-1, 2)


def _merged(*spans: np.ndarray) -> np.ndarray:
    """Rows of several tables of spans, by start."""
    both = np.concatenate(spans)
    return both[np.argsort(both[:, 0], kind="stable")]


def _reach_past(spans: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each position, the furthest end of all spans that start before it; -1 if there is none."""
    furthest = np.insert(np.maximum.accumulate(spans[:, 1]), 0, -1)
    return furthest[np.searchsorted(spans[:, 0], at)]


def close_to(parts: np.ndarray, others: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Which of `parts` have one of `others` within reach and in the same paragraph.

    Each part's surroundings are an interval; it is joined to the spans that overlap it.
    """
    at = np.searchsorted(breaks[:, 0], parts[:, 0], side="right")
    first = np.insert(breaks[:, 1], 0, 0)[at]
    last = np.append(breaks[:, 0], np.iinfo(np.int64).max)[at]
    low, high = np.maximum(parts[:, 0] - REACH, first), np.minimum(parts[:, 1] + REACH, last)
    return _reach_past(others, high) > low


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all secrets in a text, by start and then kind."""
    found = {
        kind: _spans(m for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)
        for kind, (pattern, group, least) in _STRONG.items()
    }
    names = _spans(_WEAK["identifier"].finditer(text))
    identifiers = _merged(found["access"], names)
    if len(identifiers):
        breaks = _spans(_PARAGRAPH.finditer(text))
        known = _merged(found["assign"], found["hex"])
        odd = _spans(m for m in _WEAK["secret"].finditer(text) if all(p.search(m[0]) for p in _RANDOM))
        odd = odd[_reach_past(_merged(known, identifiers), odd[:, 1]) <= odd[:, 0]]
        secrets = _merged(known, odd)
        found["identifier"] = names[close_to(names, secrets, breaks)]
        found["secret"] = odd[close_to(odd, identifiers, breaks)]
        if len(secrets):
            places = _spans(_WEAK["endpoint"].finditer(text))
            found["endpoint"] = places[close_to(places, identifiers, breaks) & close_to(places, secrets, breaks)]
    rank = {kind: i for i, kind in enumerate(KINDS)}
    spans = [(a, b, kind) for kind, where in found.items() for a, b in where.tolist()]
    return sorted(spans, key=lambda s: (s[0], rank[s[2]]))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `spans` of every row: kind, start and end in characters, by start and then kind.

    A null or empty text has no spans.  All parts of a credential stand in one text, so
    they are joined where the text is read and nothing is shuffled.  Repeated rows stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = (t.decode("utf-8", "replace") for t in part.column("text").to_pylist())
                spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t)] for t in texts]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(spans, kind)], ["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many secrets of each form it holds, and where all of them stand."""

    def of(*kinds: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in STRONG),
        F.sha2(listed(of(*STRONG)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
