"""Copies of benchmark items against a plain dynamic-programming alignment."""

import random

import numpy as np

from ledgerlens.llm import decontaminate


def plain_score(item, text):
    """Smith-Waterman score by the textbook recurrence."""
    rows = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (1 if a == b else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
    return max(map(max, rows))


def test_alignment_matches_textbook():
    rng = random.Random(4)
    for _ in range(60):
        item, text = ([rng.randrange(5) for _ in range(rng.randint(1, 14))] for _ in range(2))
        assert decontaminate.align(np.array(item), np.array(text))[0] == plain_score(item, text)


def test_exact_edited_and_absent_copies(spark):
    rng = random.Random(6)  # invented items and texts

    def filler(n):
        return ["w%d" % rng.randrange(3000) for _ in range(n)]

    items = [filler(30) for _ in range(12)] + [["alone"], ["two", "words"], []]
    docs, want = [], set()
    for i, item in enumerate(items[:12]):
        edited = [w for k, w in enumerate(item) if k % 9] if i % 2 else [*item[:12], "added", *item[12:20], "other", *item[21:]]
        docs += [(i, filler(80) + item + filler(50)), (100 + i, filler(rng.randint(0, 90)) + edited),
                 (200 + i, filler(60) + item[:9] + filler(60))]
        want |= {(i, i), (100 + i, i)}
    docs += [(300, ["here", "ALONE", "stands"]), (301, ["two", "words"]), (302, []), (303, filler(400))]
    want |= {(300, 12), (301, 13)}
    rows = [(k, " ".join(w).upper() if k % 4 == 0 else "\n".join(w), 0) for k, w in docs] + [(304, None, 0), (None, "alone", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    got = decontaminate.find_copies(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want | {(None, 12)}
    exact = next(r for r in got if (r.doc_id, r.item_id) == (4, 4))
    assert (exact.score, exact.from_word, exact.to_word) == (1.0, 80, 110)
    assert decontaminate.find_copies(frame, bench.limit(0)).count() == 0
    assert decontaminate.find_copies(frame.limit(0), bench).count() == 0


def test_items_in_several_blocks(spark, monkeypatch):
    bench = spark.createDataFrame([(i, f"a{i} b{i} c{i} d{i} e{i}") for i in range(20)], "item_id long, text string")
    docs = bench.withColumnRenamed("item_id", "doc_id")
    monkeypatch.setattr(decontaminate, "ITEMS_BLOCK_BYTES", 100)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_copies(docs, bench).collect()} == {(i, i) for i in range(20)}


def test_seeds_never_hang_on_one_word():
    item = np.arange(1, 13, dtype=np.uint64)
    shares = np.full(12, 0.01)
    shares[5] = 1e-6  # the one rare word of the item
    _, _, at = decontaminate._rare_seeds([item], item, shares)[decontaminate.SEED_WORDS]
    assert {3, 4, 5} < set(at.tolist()) and max(at) - min(at) >= decontaminate.SEED_WORDS and len(at) < 10


def test_a_copy_without_the_only_rare_word_is_found(spark):
    rng = random.Random(8)  # invented texts of a few everyday words
    common = ["c%d" % i for i in range(500)]
    item = rng.choices(common, k=20)
    item[10] = "rarity"
    docs = [(i, " ".join(rng.choices(common, k=2000))) for i in range(50)]
    docs.append((99, " ".join([*item[:10], "another", *item[11:]])))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = decontaminate.find_copies(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert [r.doc_id for r in got] == [99]
