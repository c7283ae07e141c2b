"""Packed sequences give every document back and respect the permitted lengths."""

from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import packing


def test_bins_fit_shrink_and_cost_less_than_one_length():
    sizes = np.random.default_rng(5).integers(1, 4000, 3000)
    bins, lengths = packing.pack(sizes)
    used = np.bincount(bins, weights=sizes)
    assert (used <= lengths).all()
    shorter = {512: 0, 1024: 512, 2048: 1024, 4096: 2048, 8192: 4096}
    assert all(u > shorter[n] for u, n in zip(used, lengths))
    cost = sum(map(packing.sequence_cost, lengths))
    fixed = packing.pack(sizes, [8192])[1]
    assert cost < sum(map(packing.sequence_cost, fixed))
    assert used.sum() / lengths.sum() > 0.9


@pytest.mark.parametrize("lengths", [(4, 7), (16, 64, 32)])
def test_round_trip(spark, lengths):
    rows = [(i, " ".join(["wörd"] * (i * 7 % 150)) + ["", "\n", " x"][i % 3]) for i in range(120)]
    rows += [(3, None), (None, "a b"), (7, "  lead"), (7, "  lead")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int").coalesce(2)
    got = packing.pack_documents(docs, lengths=lengths).collect()
    by_sequence = defaultdict(list)
    for r in got:
        assert r.length in lengths
        by_sequence[r.sequence].append(r)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.place):
            assert r.place == at
            at += r.n_tokens
        assert at <= parts[0].length
    texts = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.piece, r.sequence)):
        texts[r.doc_id].append(r)
    for key, text in rows:
        if key not in (3, 7):
            assert "".join(r.text for r in texts[key]) == text
            assert sum(r.n_tokens for r in texts[key]) == len(text.split()) + 1
    assert sum(r.n_tokens for r in got) == sum(len((t or "").split()) + 1 for _, t in rows)
    assert packing.pack_documents(docs.limit(0)).count() == 0
