"""Removal of repeated passages against a direct search for every window."""

import random

import pyarrow as pa
import pytest

from ledgerlens.llm import repeats


def direct(rows, window):
    """(words kept, words cut) per row, by looking every window up among the windows of smaller keys."""
    first = {}
    for key, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            if key is not None:
                at = tuple(words[i:i + window])
                first[at] = min(first.get(at, key), key)
    out = []
    for key, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if key is not None and first[tuple(words[i:i + window])] < key:
                gone.update(range(i, i + window))
        out.append((key, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "split_above"), [(12, 1000), (12, 3), (5, 1000)])
def test_matches_direct_search(spark, monkeypatch, window, split_above):
    monkeypatch.setattr(repeats, "SPLIT_ABOVE", split_above)
    rng = random.Random(window)
    vocabulary = ["w%d" % i for i in range(60)]
    passages = [" ".join(rng.choices(vocabulary, k=n)) for n in (12, 15, 30, 13)]
    rows = []
    for key in range(60):  # invented texts with shared passages, loops of one word and copies
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 25))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages) if key % 3 else "x " * rng.randint(0, 40))
        rows.append((key, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(70, rows[5][1]), (71, rows[5][1]), (5, rows[5][1]), (9, rows[12][1]), (None, rows[5][1]), (80, None),
             (81, ""), (82, passages[2])]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, n_words string")
    got = repeats.remove_repeats(docs, window=window).collect()
    assert sorted(((r.doc_id, " ".join((r.text or "").split()), r.n_words, r.n_removed) for r in got), key=str) \
        == direct(rows, window)
    clean = {r.doc_id: r.text for r in got if not r.n_removed}
    assert all(clean[k] == t for k, t in rows if k in clean and k not in (5, 9, None))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_with_one_other_word_count_as_different():
    passage = [f"w{i}" for i in range(40)]
    texts = [" ".join([*passage[:20], f"other{n}", *passage[20:]]) for n in range(30)]
    marks, starts, contents = repeats.marked_runs(pa.array([*texts, "some words before " + texts[0], None]), 15)
    strings = {}
    for text, mark, start, content in zip([*texts, "some words before " + texts[0]], marks, starts, contents):
        words = text.split()
        for m, a, b, c in zip(mark, start, start[1:], content):
            strings.setdefault(int(c), set()).add(" ".join(words[a:b + 14]))
    assert all(len(s) == 1 for s in strings.values())
    crowded = max(len({int(c) for mark, content in zip(marks, contents) for m, c in zip(mark, content) if m == one})
                  for one in {int(m) for mark in marks for m in mark})
    assert crowded > 20  # a few of the other words make a minimiser of their own
