"""The classifier on invented texts whose label follows from a few marker words."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerlens.llm import toxicity


def invented(n, seed):
    """Texts of random words; half of them hold one of five invented insults somewhere."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["w%d" % rng.randrange(800) for _ in range(rng.randint(5, 120))]
        if i % 2:
            words.insert(rng.randrange(len(words)), "insult%d" % rng.randrange(5))
        rows.append((" ".join(words), ["en", "de", None][i % 3], i % 2))
    rng.shuffle(rows)
    return pd.DataFrame(rows, columns=["text", "lang", "toxic"])


def test_learns_and_scores_whole_texts(spark):
    model = toxicity.train(invented(900, 1))
    test = invented(300, 2)
    scores = model.scores(pa.array(test.text))
    assert ((scores >= 0.5) == (test.toxic == 1)).mean() > 0.95
    long = "w1 " * 300_000
    odd = spark.createDataFrame([(1, None, "en", 1), (2, "", None, 1), (3, long, "xx", 1), (4, long + "insult1", "en", 1),
                                 (4, long + "insult1", "en", 1)], "doc_id long, text string, lang string, toxicity int")
    got = toxicity.score_toxicity(odd, model).collect()
    assert [r.doc_id for r in got if r.is_toxic] == [4, 4] and len(got) == 5
    assert got[0].toxicity == got[1].toxicity
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0


def test_blocks_do_not_change_scores(monkeypatch):
    model = toxicity.train(invented(300, 3))
    texts = pa.array([*invented(40, 4).text, "", "a", "a b", None])
    whole = model.scores(texts)
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 7)
    assert np.allclose(model.scores(texts), whole)


def test_one_label_only():
    rows = invented(40, 5)
    assert toxicity.train(rows[rows.toxic == 0].reset_index(drop=True)).scores(pa.array(["x", None])).max() < 0.1
    assert len(toxicity.train(rows[:0]).scores(pa.array(["x"]))) == 1


def test_thresholds_follow_all_labelled_documents(spark, monkeypatch):
    """Invented texts: clean ones outnumber toxic ones, and a tenth of them quotes an insult too."""
    monkeypatch.setattr(toxicity, "TRAIN_DOCUMENTS", 90)
    monkeypatch.setattr(toxicity, "TRAIN_CHARACTERS", 600)
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        toxic = int(i % 15 == 0)
        words = ["w%d" % rng.randrange(300) for _ in range(rng.choice([20, 60, 400]))]
        if toxic or i % 10 == 1:
            words.insert(rng.randrange(len(words)), "insult0" if toxic and i % 2 else "insult1")
        rows.append((i, " ".join(words), ["en", "de"][i % 4 // 2], toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert set(model.thresholds) == {"en", "de"}
    got = toxicity.score_toxicity(docs, model).toPandas()

    def f1(found):
        return 2 * (found & (got.toxic == 1)).sum() / (found.sum() + got.toxic.sum())

    best = max(f1(got.toxicity >= t) for t in np.quantile(got.toxicity, np.linspace(0, 1, 400)))
    assert f1(got.toxicity >= 0.5) > best - 0.05 and f1(got.is_toxic) > best - 0.05


def test_threshold_uses_the_share_of_each_label():
    counts = pd.DataFrame([(0, 0, 900, 90), (10, 0, 100, 10), (10, 1, 20, 20), (20, 1, 30, 30)],
                          columns=["bin", "toxic", "n", "free"])
    assert toxicity.best_threshold(counts) == 15.5 / toxicity.BINS
    assert toxicity.best_threshold(counts.assign(n=counts.free)) == 5.5 / toxicity.BINS
