"""Secrets are found by their form, and weak parts only beside their counterparts.  All credentials here are made up."""

from __future__ import annotations

import hashlib
import re

from candlewick.llm import credentials

ACCESS = "AKIA" + "EXAMPLE0" * 2
RANDOM = "wJalrXUtnFEMI0K7MDENG1bPxRfiCYEXAMPLEKEY"


def kinds(text):
    return [(kind, text[a:b]) for a, b, kind in credentials.find_spans(text)]


def test_secrets_by_their_form():
    assert kinds('x PassWord" :  "abc123 y') == [("assign", 'PassWord" :  "abc123')]
    assert kinds("secret: token: abcdefgh") == []
    assert kinds("toKen=abcdefgh") == []
    assert kinds(f"é{ACCESS}") == [("access", ACCESS)]
    assert kinds("AKIAAKIA123456789") == []
    assert kinds("token=" + "0f" * 12) == [("assign", "token=" + "0f" * 12), ("hex", "0f" * 12)]
    assert kinds("0f" * 11 + "0 " + "password=short") == []


def test_weak_parts_need_their_counterparts():
    user, host = "user = alice", "https://db.example.com/x"
    assert kinds(f"{RANDOM} and {host}") == []
    assert kinds(f"{user} at {host}") == []
    assert kinds(f"{user}, {RANDOM}, {host}") == [("identifier", user), ("secret", RANDOM), ("endpoint", host)]
    assert kinds(f"{ACCESS}\n{RANDOM}") == [("access", ACCESS), ("secret", RANDOM)]
    assert kinds(f"{user}\n \n{RANDOM}") == []
    assert kinds(f"{user} {'word ' * 100}{RANDOM}") == []
    assert kinds(f"{RANDOM} {'word ' * 100}{user} {RANDOM}") == [("identifier", user), ("secret", RANDOM)]


def test_rows_of_all_kinds(spark, tables):
    texts = [None, "", "clean words", f"ü😀 token = abcdef {ACCESS}", "x " * 2_000_000 + "password=hunter22"]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    found = credentials.document_secrets(spark, tables(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[3] if row.doc_id is None else texts[row.doc_id] or ""
        spans = [(m.start(), f"assign:{m.start()}:{m.end()}") for m in re.finditer(r"(token|password) ?= ?\w+", text)]
        spans += [(m.start(), f"access:{m.start()}:{m.end()}") for m in re.finditer(ACCESS, text)]
        want = ",".join(s for _, s in sorted(spans))
        assert (row.spans, row.base_sha256) == (want, hashlib.sha256(want.encode()).hexdigest())
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    assert credentials.document_secrets(spark, tables([])).count() == 0
