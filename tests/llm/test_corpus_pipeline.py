"""Each stage of the corpus pipeline alone, on small invented documents with columns of the caller."""

import random

import pytest

import corpus_pipeline as pipeline

OWN = ["toxicity", "is_toxic", "n_words", "n_removed", "_key", "_hash", "_parts", "_copy"]


@pytest.fixture
def table(spark):
    """Documents from (doc_id, text) with lang, n_chars and columns that are called like working columns."""
    def build(rows):
        schema = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in OWN)
        return spark.createDataFrame([(k, t, "en", len(t or ""), *OWN) for k, t in rows], schema)
    return build


def kept(docs, before):
    """Texts by key, after a check that the caller's columns came through."""
    assert docs.columns == before.columns
    rows = docs.collect()
    assert all([r[c] for c in OWN] == OWN for r in rows)
    return {r.doc_id: (r.text, r.n_chars) for r in rows}


def words(rng, n, start="w"):
    return " ".join(f"{start}{rng.randrange(300)}" for _ in range(n))


def test_toxic_documents_go(spark, table, tmp_path):
    rng = random.Random(1)
    toxic = {k for k in range(400) if k % 4 == 0}
    docs = table([(k, words(rng, 30) + (" vile rude nasty insult" if k in toxic else "")) for k in range(400)]
                 + [(900, None), (901, "")])
    spark.createDataFrame([(k, int(k in toxic)) for k in range(300)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    left = kept(pipeline.drop_toxic(spark, docs, str(tmp_path)), docs)
    assert len(toxic & set(left)) <= 5 and len(set(range(400)) - toxic - set(left)) <= 5


def test_one_of_each_group_stays(spark, table):
    rng = random.Random(2)
    text = words(rng, 400)
    docs = table([(5, text), (3, text.upper()), (8, text + "\n"), (4, words(rng, 400)), (9, None), (10, " ")])
    assert set(kept(pipeline.drop_near_duplicates(spark, docs, ""), docs)) == {3, 4, 9}


def test_repeated_passages_go_and_lengths_follow(spark, table):
    rng = random.Random(3)
    passage, head, tail = words(rng, 60, "p"), words(rng, 20, "h"), words(rng, 20, "t")
    docs = table([(1, passage), (2, f"{head} {passage} {tail}"), (3, passage), (4, None), (5, "")])
    left = kept(pipeline.cut_repeats(spark, docs, ""), docs)
    assert left == {1: (passage, len(passage)), 2: (f"{head} {tail}", len(head) + len(tail) + 1), 4: (None, 0), 5: ("", 0)}
    assert pipeline.cut_repeats(spark, docs.drop("n_chars"), "").columns == docs.drop("n_chars").columns


def test_documents_with_benchmark_items_go(spark, table, tmp_path):
    rng = random.Random(4)
    item = words(rng, 25, "q")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table([(1, f"{words(rng, 50)} {item} {words(rng, 50)}"), (2, item.replace(item.split()[9], "edit")),
                  (3, words(rng, 90)), (4, None)])
    assert set(kept(pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)), docs)) == {3, 4}
