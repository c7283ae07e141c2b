"""Sets of tables that replace each other as a whole.

Every release goes to a folder of its own. Only when all its tables are written
is it listed, with one small file, and readers take the last one listed. So a job
that stops half-way changes nothing for them, and no release ever mixes with
another. Earlier releases stay on disk until their owner deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import MissingInputError, read_parquet, write_parquet


def _listed(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return read_parquet(spark, f"{folder}/releases")
    except MissingInputError:
        return None


def release_tables(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write the tables and make them the current ones of the folder; returns their paths."""
    name = f"release-{uuid.uuid4().hex[:12]}"
    paths = {table: write_parquet(df, f"{folder}/{name}/{table}") for table, df in tables.items()}
    earlier = _listed(spark, folder)
    number = (earlier.agg(F.max("number")).first()[0] if earlier is not None else None) or 0
    rows = [(number + 1, table, f"{name}/{table}") for table in tables]
    spark.createDataFrame(rows, "number long, name string, place string").coalesce(1).write.mode("append").parquet(f"{folder}/releases")
    return paths


def current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the folder's current release by name; none if nothing was released yet."""
    listed = _listed(spark, folder)
    if listed is None:
        return {}
    last = listed.agg(F.max("number")).first()[0]
    return {r["name"]: read_parquet(spark, f"{folder}/{r['place']}") for r in listed.where(F.col("number") == last).collect()}
