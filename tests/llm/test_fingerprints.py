"""Syncmer anchors stay put under edits, and likeness follows the shared text."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import anchors, fingerprint, likeness, shared_passage


def test_likeness(spark):
    rng = random.Random(3)
    words = ["w%d" % rng.randrange(5000) for _ in range(900)]
    text = " ".join(words)
    cases = {
        "same": (text, text.replace(" ", "\n "), 1.0, 1.0),
        "tail": (text, " ".join(words[:600] + ["v%d" % i for i in range(300)]), 0.35, 0.65),
        "inserted": (text, " ".join(["new", "start", *words]), 0.9, 1.0),
        "other": (text, " ".join("u%d" % i for i in range(900)), 0.0, 0.0),
        "short": ("one two three", "one two four", 0.3, 0.7), "one": ("a", "a", 1.0, 1.0),
        "empty": (None, " \n", 1.0, 1.0), "half": ("", "a b", 0.0, 0.0),
        "loop": ("x " * 500, "x " * 700, 0.0, 1.0)}
    rows = spark.createDataFrame([(k, a, b) for k, (a, b, _, _) in cases.items()], "k string, a string, b string")
    got = rows.select("k", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x")).collect()
    assert len(got) == len(cases)
    for r in got:
        assert cases[r.k][2] <= r.x <= cases[r.k][3], (r.k, r.x)


def test_an_edit_changes_only_anchors_near_it(spark):
    words = ["w%d" % i for i in range(60)]
    changed = [*words[:30], "edit", *words[31:]]
    a, b = (set(r.f.split()) for r in spark.createDataFrame(
        [(" ".join(w),) for w in (words, changed)], "t string").select(fingerprint(F.col("t")).alias("f")).collect())
    assert all(24 <= int(x[-6:], 16) <= 31 for x in a ^ b) and len(a & b) > 10


def test_short_texts_have_anchors_and_keep_them_under_edits(spark):
    texts = [["w%d_%d" % (k, i) for i in range(n)] for n in (5, 6, 7, 8, 9, 11) for k in range(40)]
    rows = [(len(w), " ".join(w), " ".join([*w[:-1], "edit"]), " ".join([*w, "more"]), " ".join("u" + x for x in w))
            for w in texts]
    a, b, c, d = (fingerprint(F.col(x)) for x in "abcd")
    got = spark.createDataFrame(rows, "n int, a string, b string, c string, d string").select(
        "n", a.alias("print"), likeness(a, b).alias("edited"), likeness(a, c).alias("longer"),
        likeness(a, d).alias("other"), likeness(a, fingerprint(F.lit(None).cast("string"))).alias("missing")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.print and (r.other, r.missing) == (0, 0), r
        assert abs(r.edited - (r.n - 1) / (r.n + 1)) < 1e-9 and r.longer > 0, r


def test_a_passage_is_found_at_its_place_in_long_texts(spark):
    rng = random.Random(5)
    passage, left, right = (["%s%d" % (k, rng.randrange(10**6)) for _ in range(n)]
                            for k, n in (("p", 300), ("a", 20000), ("b", 20000)))
    rows = [(" ".join([*left[:7000], *passage, *left[7000:]]), " ".join([*right[:15000], *passage, *right[15000:]])),
            (" ".join(left), " ".join(right)), ("", None), (" ".join(passage), " ".join(passage))]
    found = [r.p for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(
        shared_passage(anchors(F.col("a")), anchors(F.col("b"))).alias("p")).collect()]
    assert found[1] is None and found[2] is None
    for p, (a, b) in ((found[0], (7000, 15000)), (found[3], (0, 0))):
        assert 0 <= p.from_a - a <= 3 and p.from_b - b == p.from_a - a and 294 <= p.words <= 300


def test_texts_without_spaces(spark):
    rng = random.Random(6)
    text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(400))
    a, b = F.col("a"), F.col("b")
    got = spark.createDataFrame([(text, "新" + text[:200] + text[201:])], "a string, b string").select(
        likeness(fingerprint(a), fingerprint(b)).alias("near"), shared_passage(anchors(a), anchors(b)).alias("p")).first()
    assert got.near > 0.8 and got.p.from_b - got.p.from_a in (0, 1) and got.p.words > 190


def test_windows_are_chosen_by_their_smallest_inner_pair(spark):
    words = ["w%d" % (i * i % 23) for i in range(80)]
    rows = spark.createDataFrame([(" ".join(words), words)], "t string, words array<string>")
    pair = F.transform("words", lambda w, i: F.xxhash64(F.xxhash64(w), F.xxhash64(F.get("words", i + 1))))
    got = rows.select(anchors(F.col("t")).alias("anchors"), pair.alias("pairs")).first()
    want = []
    for i in range(len(words) - 5):
        inner = got.pairs[i:i + 5]
        if min(inner) in (inner[0], inner[-1]):
            want.append(i)
    assert [x & 0xFFFFFF for x in got.anchors] == want
