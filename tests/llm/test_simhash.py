"""Near-duplicate groups against direct comparison of all pairs."""

import random

import numpy as np
import xxhash

from ledgerlens.llm import simhash


def brute_components(prints, most=3):
    """Smallest index reachable from each fingerprint by steps of at most ``most`` bits."""
    label = list(range(len(prints)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most:
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return [top(i) for i in range(len(prints))]


def chained_prints(rng, families, members):
    """Invented fingerprints: random ones, each followed by a chain of copies with up to four changed bits."""
    out = []
    for _ in range(families):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, members)):
            out.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    return sorted(set(out))


def test_bits_are_majorities_of_shingle_hashes():
    words = "a b c d a b c".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.simhash("A b\tC  d\na B c".encode()) == want
    assert simhash.simhash(b"one Two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(b" \n") == 0


def test_large_buckets_are_cut_without_losing_links(monkeypatch):
    rng = random.Random(1)
    prints = chained_prints(rng, 60, 12)
    monkeypatch.setattr(simhash, "COMPARED_DIRECTLY", 5)
    links = simhash.link_all(np.array(prints, dtype=np.uint64), [*range(64)])
    place = {p: i for i, p in enumerate(prints)}
    found = [*range(len(prints))]
    for a, b in ((int(x), int(y)) for pair in links for x, y in zip(*pair)):
        assert (a ^ b).bit_count() <= 3
        old, new = found[place[a]], found[place[b]]
        found = [min(old, new) if f in (old, new) else f for f in found]
    want = brute_components(prints)
    assert found == want


def test_groups_match_direct_comparison(spark):
    prints = chained_prints(random.Random(2), 150, 6)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"))
    groups = {r.node: r.component for r in simhash.connected_components(links, "a", "b").collect()}
    want = brute_components(prints)
    same = {}
    for s, w in zip(signed, want):
        same.setdefault(w, set()).add(groups.get(s, s))
    assert all(len(v) == 1 for v in same.values())
    assert len(set().union(*same.values())) == len(same)


def test_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away from all the hounds"
    rows = [(4, text, "x"), (2, text.upper(), "y"), (2, text.upper(), "y"), (7, None, None), (6, " \n", "z"),
            (None, text, "n"), (9, "something else entirely is written in this one", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == 7
    assert {(r.doc_id, r.component_id) for r in got} == {(4, 2), (2, 2), (7, 6), (6, 6), (None, 2), (9, 9)}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 6, 9]
    assert simhash.keep_first(docs.limit(0)).count() == 0
