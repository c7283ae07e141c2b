"""Documents from a raw collection to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Between stages
the documents are written as Parquet and read again, so a lost executor never
sets the job back by more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, packing, repeats, simhash, toxicity
from ledgerlens.llm.columns import make_room
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier, trained on the labelled ones, finds toxic for their language."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    rows = make_room(docs, "toxicity", "is_toxic")
    return toxicity.score_toxicity(rows, model).where(~F.col("is_toxic")).select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has too; leave out documents of which nothing remains.

    If there is a column ``n_chars``, it follows the shorter texts.
    """
    rows = make_room(docs, "n_words", "n_removed")
    cut = repeats.remove_repeats(rows)
    cut = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in rows.columns:
        length = F.length("text").cast(rows.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(*rows.columns).toDF(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a copy of a benchmark item."""
    copies = decontaminate.find_copies(docs, read_table(spark, sf_dir, "benchmark"), key="doc_id")
    found = copies.select("doc_id").distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences.

    Stage outputs go to a new folder beside the session's checkpoints.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
