"""Room for working columns beside whatever columns a caller's table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def make_room(docs: DataFrame, *needed: str) -> DataFrame:
    """The same table, with columns that are called like ``needed`` ones renamed; ``toDF(*docs.columns)`` undoes it."""
    return docs.toDF(*[f"given_{i}_{c}" if c.lower() in needed else c for i, c in enumerate(docs.columns)])
