"""Readers and writers for the raw and derived tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """An expected input table is not where the job looks for it."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Lower-case column names and cast each declared column by name.

    Columns absent from the input are added as typed NULLs so that the data
    quality checks can report them; undeclared columns are dropped.
    """
    lowered = df.toDF(*[c.lower() for c in df.columns])
    present = set(lowered.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source_type = lowered.schema[field.name].dataType
            if source_type == field.dataType:
                cols.append(F.col(field.name))
            else:
                cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return lowered.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"input table {name!r} not found at {path}") from exc
        raise
    schema = RAW_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV: every cell as text, only an empty cell is missing.

    ``NA`` and ``None`` stay values. Names are lower-cased and each declared
    column is cast by name, so leading zeros in text columns survive.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("nullValue", "").option("emptyValue", None)
           .option("nanValue", "__never_nan__").option("mode", "PERMISSIVE").csv(path))
    return conform(raw, schema)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load an earlier stage's output, failing clearly when it is absent."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        raise MissingInputError(f"expected stage output at {path}; run the earlier stage first") from exc


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Snappy-compressed Parquet to a new folder; one that exists is an error and stays as it is."""
    df.write.option("compression", "snappy").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a headed CSV report to a new folder. ``single_file`` is for bounded report tables only."""
    out = df.coalesce(1) if single_file else df
    out.write.option("header", True).option("escape", '"').csv(path)
    return path


def stage_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace named catalog tables, stored in new folders under ``folder``, and return full scans of them."""
    for name, df in tables.items():
        df.write.mode("overwrite").option("path", f"{folder}/{name}-{uuid.uuid4().hex[:12]}").saveAsTable(name)
    return {name: df.sparkSession.table(name) for name, df in tables.items()}
