"""Scores against a plain dictionary model over the same tokens."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_model

END = object()


def plain_scores(rows, order, prior):
    """(tokens, known, base, score) per text by recursion over n-gram counts."""
    tokens = [[*(t or "").lower().split(), END] for t, _ in rows]
    counts = Counter(tuple(t[i:i + n]) for t, (_, learn) in zip(tokens, rows) if learn
                     for n in range(1, order + 1) for i in range(len(t) - n + 1))
    single = Counter(c for g, c in counts.items() if len(g) == 1)
    total = sum(c for g, c in counts.items() if len(g) == 1)
    types = sum(single.values())
    discount = single[1] / (single[1] + 2 * single[2]) if single[1] and single[2] else 0.5

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] - discount) / total if counts[gram] else discount * types / total
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    return [(len(t), sum(counts[w,] > 0 for w in t),
             sum(math.log10((counts[w,] + 1) / (total + types + 1)) for w in t),
             sum(math.log10(chance(tuple(t[max(0, i - order + 1):i + 1]))) for i in range(len(t)))) for t in tokens]


@pytest.mark.parametrize(("order", "block"), [(1, 1 << 20), (2, 60), (3, 200)])
def test_matches_plain_model(spark, monkeypatch, order, block):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    rows = [("the cat sat on the mat", True), ("The cat ate\tthe rat", True), ("a dog sat on the cat", False), (None, True),
            ("", False), ("new words only here", False), ("the the the the", True), ("the cat sat on the mat", True)]
    docs = spark.createDataFrame([(i, t, k, 0.0) for i, (t, k) in enumerate(rows)],
                                 "doc_id long, text string, learn boolean, score double")
    got = {r.doc_id: r for r in language_model.score_documents(docs, F.col("learn"), order=order, prior=2.0).collect()}
    for i, want in enumerate(plain_scores(rows, order, 2.0)):
        assert (got[i].n_tokens, got[i].n_known, got[i].base_score, got[i].score) == pytest.approx(want)
    assert language_model.score_documents(docs.limit(0), F.col("learn")).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score_documents(docs, F.lit(False)).first()
    assert (row.train_tokens, row.n_known, row.base_score, row.score) == (0, 0, 0.0, 0.0)
