"""Set phrases against plain counting of every sequence of words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import phrases


def plain_phrases(rows, longest, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:i + k]: 0 for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        for p, a in frequent.items():
            if inside.get(p, 0) < a:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "top"), [(5, 2000), (3, 4)])
def test_matches_plain_counts(spark, longest, top):
    draw = np.random.default_rng(3)
    words = ["a", "b", "B", "ça", "to", "be", " x", "or"]
    rows = [(" ".join(draw.choice(words, 30)) + draw.choice([". ", ",\t", "\n"]) + " ".join(draw.choice(words[:3], 9)),
             str(draw.choice(["en", "fr"]))) for _ in range(60)]
    rows += [("One two three four five six seven, eight; one two", "en")] * 7
    rows += [(None, "en"), ("", None), ("to be " * 40, None), ("a!b?c:d", None), ("  \t\n ", "de"), ("word" * 500, "en")]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, n int, phrase string").repartition(3)
    found = phrases.mine_phrases(docs, longest=longest, min_count=6, top=top)
    assert sorted(map(tuple, found.drop("passage").collect())) == plain_phrases(rows, longest, 6, top)


def test_passages_join_phrases_that_always_occur_together(spark):
    notice = "all of this text may be copied by anyone at any time"
    rows = [(f"x{i} {notice} y{i}",) for i in range(5)] + [("here may be copied by anyone at noon",)] * 4
    docs = spark.createDataFrame([(t, "en") for t, in rows], "text string, lang string")
    found = {r.phrase: r.passage for r in phrases.mine_phrases(docs, min_count=3).collect()}
    assert found["all of this text may"] == "all of this text may be copied by"
    assert found["be copied by anyone at"] == "may be copied by anyone at"
    assert found["by anyone at any time"] == "copied by anyone at any time"
    assert phrases.mine_phrases(docs.limit(0)).count() == 0
