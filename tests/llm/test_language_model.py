"""Document scores equal a plain loop over n-gram dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from candlewick.llm import language_model


def grams(words, n):
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def plain_scores(texts, order):
    docs = [(t or "").split(" ") if t else [] for t in texts]
    docs = [[w for w in d if w] for d in docs]
    total = {n: sum((grams(d, n) for d in docs), Counter()) for n in range(1, order + 1)}
    size = sum(map(len, docs))
    for d in docs:
        count = {g: total[n][g] - k for n in range(1, order + 1) for g, k in grams(d, n).items()}
        score = 0.0
        for i in range(len(d)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(d[i - n + 1 : i + 1])
                if count[gram]:
                    context = count[gram[:-1]] if n > 1 else max(size - len(d), 1)
                    score += math.log(0.4 ** (order - n) * count[gram] / context)
                    break
            else:
                score += math.log(0.4**order / max(size - len(d), 1))
        yield len(d), score


@pytest.mark.parametrize(("order", "size"), [(2, 6 << 20), (3, 300)])
def test_scores_equal_a_plain_loop(documents, monkeypatch, order, size):
    monkeypatch.setattr(language_model, "BYTES_PER_PART", size)
    rng = random.Random(order)
    texts = [None, "", "only", "a a a"]
    texts += [" ".join(rng.choices(["a", "b", "ç", "dd", f"w{i}"], k=rng.randint(1, 60))) for i in range(40)]
    texts += texts[-2:]
    found = {r.doc_id: r for r in language_model.score(documents([*enumerate(texts)]), order).collect()}
    assert len(found) == len(texts)
    for i, (n, score) in enumerate(plain_scores(texts, order)):
        assert found[i].n_words == n
        assert found[i].log_score == pytest.approx(score)
        assert found[i].word_score == (pytest.approx(score / n) if n else None)


def test_no_documents(spark, tables):
    assert language_model.document_scores(spark, tables([])).count() == 0
