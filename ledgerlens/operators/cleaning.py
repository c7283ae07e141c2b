"""Cleaning of the raw claim, agent and vendor tables.

Dates are parsed strictly, the two address lines are merged, sensitive numbers
are dropped, missing cities become ``Unknown`` and numeric gaps are filled with
exact medians. Nothing else is repaired: category spelling and case pass
through untouched so that the data quality checks can see them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import parse_date, parse_timestamp
from ledgerlens.operators.stats import exact_quantiles_of_columns

log = logging.getLogger(__name__)

CLAIM_TIMESTAMP_COLS = ("txn_date_time",)
CLAIM_DATE_COLS = ("policy_eff_dt", "loss_dt", "report_dt")
CLAIM_SENSITIVE_COLS = ("ssn", "routing_number", "acct_number")
ADDRESS_LINES = ("address_line1", "address_line2")
CLAIM_NUMERIC_COLS = ("premium_amount", "claim_amount", "age", "tenure", "no_of_family_members",
                      "any_injury", "police_report_available", "incident_hour_of_the_day")
CLAIM_CITY_COLS = ("city", "incident_city")
AGENT_SENSITIVE_COLS = ("emp_routing_number", "emp_acct_number")


@dataclass
class Cleaned:
    """A cleaned table and the report of what cleaning changed."""

    df: DataFrame
    report: DataFrame


def parse_dates(df: DataFrame, date_cols: Sequence[str] = (), timestamp_cols: Sequence[str] = ()) -> DataFrame:
    """Parse text columns in place; invalid text becomes NULL."""
    cols = {c: parse_date(c) for c in date_cols if c in df.columns}
    cols.update({c: parse_timestamp(c) for c in timestamp_cols if c in df.columns})
    return df.withColumns(cols)


def parse_failures(raw: DataFrame, table: str, date_cols: Sequence[str] = (),
                   timestamp_cols: Sequence[str] = ()) -> DataFrame:
    """Per column, the non-null texts that failed to parse."""
    specs = [(c, parse_date(c)) for c in date_cols if c in raw.columns]
    specs += [(c, parse_timestamp(c)) for c in timestamp_cols if c in raw.columns]
    if not specs:
        return _empty_report(raw)
    aggs = [F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(c) for c, parsed in specs]
    row = raw.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit("parse_failures").alias("step"),
                 F.lit(c).alias("column"), F.col(c).cast("bigint").alias("count"),
                 F.lit(None).cast("double").alias("value"))
        for c, _ in specs])).alias("r")).select("r.*")


def merge_address(df: DataFrame, lines: Sequence[str] = ADDRESS_LINES, out: str = "address") -> DataFrame:
    """Join the lines with one space (a NULL line counts as empty), trim, empty to NULL."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in lines if c in df.columns]
    if not parts:
        return df.withColumn(out, F.lit(None).cast("string"))
    joined = F.concat_ws(" ", *parts)
    return df.withColumn(out, F.nullif(F.trim(joined), F.lit("")))


def drop_sensitive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns; names not in the frame are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def fill_unknown(df: DataFrame, cols: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Replace NULL in the named string columns with ``value``."""
    present = [c for c in cols if c in df.columns]
    return df.na.fill(value, present) if present else df


def fill_numbers(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast the named columns to double and fill their NULLs."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in values.items()})


def impute_median(df: DataFrame, cols: Sequence[str], table: str = "") -> Cleaned:
    """Cast each column to double and fill NULLs with its exact median.

    Medians are exact and interpolated (the mean of the two middle values for
    an even count); a fractional median survives because the column becomes
    double first. The report has the imputed count and the median per column.
    """
    present = [c for c in cols if c in df.columns]
    med = {r["column"]: (r["median"], r["n"]) for r in
           exact_quantiles_of_columns(df, present, {"median": 0.5}, with_count=True).collect()}
    filled = fill_numbers(df, {c: med[c][0] if c in med else None for c in present})
    nulls = df.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                     for c in present]) if present else None
    if nulls is None:
        return Cleaned(filled, _empty_report(df))
    report = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit("median_imputed").alias("step"),
                 F.lit(c).alias("column"), F.col(c).cast("bigint").alias("count"),
                 F.lit(med[c][0] if c in med else None).cast("double").alias("value"))
        for c in present])).alias("r")).select("r.*")
    return Cleaned(filled, report)


def _empty_report(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table string, step string, column string, count bigint, value double")


def clean_claims(raw: DataFrame, impute: Sequence[str] = CLAIM_NUMERIC_COLS) -> Cleaned:
    """Clean raw claims: dates, address, sensitive columns, cities, numeric medians.

    Each median costs passes over the table, so callers that do not use every
    numeric column can name the ones to ``impute``.

    Rows are neither removed nor merged: repeated rows and keys are kept for
    the uniqueness check to report.
    """
    report = parse_failures(raw, "insurance_claims", CLAIM_DATE_COLS, CLAIM_TIMESTAMP_COLS)
    df = parse_dates(raw, CLAIM_DATE_COLS, CLAIM_TIMESTAMP_COLS)
    df = merge_address(df)
    df = drop_sensitive(df, ADDRESS_LINES + CLAIM_SENSITIVE_COLS)
    df = fill_unknown(df, CLAIM_CITY_COLS)
    if not impute:
        return Cleaned(df, report)
    imputed = impute_median(df, impute, "insurance_claims")
    return Cleaned(imputed.df, report.unionByName(imputed.report))


def clean_agents(raw: DataFrame) -> Cleaned:
    """Clean agents: joining date, address, bank numbers dropped, cities filled."""
    report = parse_failures(raw, "claim_agents", ("date_of_joining",))
    df = parse_dates(raw, ("date_of_joining",))
    df = merge_address(df)
    df = drop_sensitive(df, ADDRESS_LINES + AGENT_SENSITIVE_COLS)
    df = fill_unknown(df, ("city",))
    return Cleaned(df, report)


def clean_vendors(raw: DataFrame) -> Cleaned:
    """Clean vendors: address merged, raw lines dropped, cities filled."""
    df = merge_address(raw)
    df = drop_sensitive(df, ADDRESS_LINES)
    df = fill_unknown(df, ("city",))
    return Cleaned(df, _empty_report(raw))


def log_report(report: DataFrame) -> None:
    """Write the cleaning report to the log (it is a few rows per table)."""
    for r in report.collect():
        log.info("cleaning %s.%s %s: count=%s value=%s", r["table"], r["column"], r["step"],
                 r["count"], r["value"])
