"""Named data quality queries over the cleaned claim, agent and vendor tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.plans.common import cleaned_claim_tables

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str):
    t = cleaned_claim_tables(spark, data_dir)
    return t.claims, t.agents, t.vendors


def dq_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_required(*_tables(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_unique(*_tables(spark, data_dir))


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    claims, _, _ = _tables(spark, data_dir)
    return quality.check_range(claims)


def dq_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    claims, _, _ = _tables(spark, data_dir)
    return quality.check_domain(claims)


def dq_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_format(*_tables(spark, data_dir))


def dq_date_order(spark: SparkSession, data_dir: str, severity: str = "error") -> DataFrame:
    claims, _, _ = _tables(spark, data_dir)
    return quality.check_order(claims, severity=severity)


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_foreign_keys(*_tables(spark, data_dir))


def dq_volume(spark: SparkSession, data_dir: str, expected: dict | None = None) -> DataFrame:
    return quality.dq_volume(*_tables(spark, data_dir), expected=expected)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings; logs each one and whether the load may proceed (no error with violations)."""
    report = quality.dq_report(*_tables(spark, data_dir)).persist()
    failing = quality.log_findings(report)
    if failing:
        log.error("data quality failure: %d error check(s) have violations; the load may not proceed", failing)
    else:
        log.info("data quality passed; the load may proceed")
    return report
