"""Data quality checks over the cleaned claim, agent and vendor tables.

Each check yields rows ``(table, check, column, severity, violations)``. Row
level checks on one table are fused into a single aggregate, so a table is
scanned once for all of them. As in SQL ``CHECK`` constraints, NULL passes the
range, domain, format and date-order checks.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.stats import join_small

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("table", "check", "column", "severity", "violations")

# Required columns per table: the claim columns the loader insists on plus
# every column the claim, agent and vendor schemas declare NOT NULL.
REQUIRED = {
    "insurance_claims": ("txn_date_time", "transaction_id", "customer_id", "policy_number",
                         "policy_eff_dt", "loss_dt", "report_dt", "insurance_type",
                         "premium_amount", "claim_amount", "claim_status", "agent_id"),
    "claim_agents": ("agent_id", "agent_name", "date_of_joining"),
    "service_vendors": ("vendor_id", "vendor_name"),
}

PRIMARY_KEYS = {"insurance_claims": "transaction_id", "claim_agents": "agent_id",
                "service_vendors": "vendor_id"}

# Inclusive numeric ranges of claim columns; None leaves a side open.
RANGES = {
    "claim_amount": (0, None), "premium_amount": (0, None), "age": (0, None),
    "tenure": (0, None), "no_of_family_members": (0, None),
    "incident_hour_of_the_day": (0, 23),
}

# Allowed values of the claim category columns.
DOMAINS = {
    "insurance_type": ("Property", "Mobile", "Health", "Life", "Travel", "Motor"),
    "claim_status": ("A", "D"),
    "risk_segmentation": ("L", "M", "H"),
    "incident_severity": ("Total Loss", "Major Loss", "Minor Loss"),
    "authority_contacted": ("Police", "Ambulance", "Other", "None"),
    "marital_status": ("Y", "N"),
    "employment_status": ("Y", "N"),
    "house_type": ("Own", "Rent", "Mortgage"),
    "social_class": ("LI", "MI", "HI"),
    "customer_education_level": ("High School", "College", "Bachelor", "Masters", "MD", "PhD", "NA"),
    "any_injury": (0, 1),
    "police_report_available": (0, 1),
}

# Id prefixes (case-insensitive) and the columns that must be two characters.
PREFIXES = {"insurance_claims": ("transaction_id", "TXN"), "claim_agents": ("agent_id", "AGENT"),
            "service_vendors": ("vendor_id", "VNDR")}
STATE_COLUMNS = {"insurance_claims": ("state", "incident_state"), "claim_agents": ("state",),
                 "service_vendors": ("state",)}

EXPECTED_ROWS = {"insurance_claims": 10_000, "claim_agents": 1_200, "service_vendors": 600}


class DataQualityError(RuntimeError):
    """Raised when at least one error-severity check has violations."""

    def __init__(self, failing: int, report: DataFrame | None = None):
        super().__init__(f"data quality failure: {failing} error check(s) have violations")
        self.failing = failing
        self.report = report


@dataclass(frozen=True)
class RowCheck:
    """A per-row violation condition; the count of rows where it is true."""

    check: str
    column: str | None
    severity: str
    violated: Column


def run_row_checks(df: DataFrame, table: str, checks: Sequence[RowCheck]) -> DataFrame:
    """Count violations of all checks in one aggregate and return report rows."""
    if not checks:
        return empty_report(df)
    agg = df.agg(*[F.count_if(c.violated).alias(f"c{i}") for i, c in enumerate(checks)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c.check).alias("check"),
                 F.lit(c.column).cast("string").alias("column"), F.lit(c.severity).alias("severity"),
                 F.col(f"c{i}").cast("bigint").alias("violations"))
        for i, c in enumerate(checks)])).alias("r")).select("r.*")


def empty_report(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table string, check string, column string, severity string, violations bigint")


def required_checks(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> list[RowCheck]:
    """NULL count per required column; an absent column fails on every row."""
    cols = REQUIRED.get(table, ()) if cols is None else cols
    return [RowCheck("required", c, "error", F.col(c).isNull() if c in df.columns else F.lit(True))
            for c in cols]


def range_checks(df: DataFrame, ranges: Mapping[str, tuple] = RANGES) -> list[RowCheck]:
    out = []
    for c, (lo, hi) in ranges.items():
        if c not in df.columns:
            continue
        x = F.col(c).cast("double")
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (x < F.lit(float(lo)))
        if hi is not None:
            bad = bad | (x > F.lit(float(hi)))
        out.append(RowCheck("range", c, "error", F.coalesce(bad, F.lit(False))))
    return out


def _outside(c: str, allowed: Sequence) -> Column:
    if all(isinstance(a, str) for a in allowed):
        return F.col(c).isNotNull() & ~F.col(c).isin(*allowed)
    return F.col(c).isNotNull() & ~F.col(c).cast("double").isin(*[float(a) for a in allowed])


def domain_checks(df: DataFrame, domains: Mapping[str, Sequence] = DOMAINS) -> list[RowCheck]:
    return [RowCheck("domain", c, "error", _outside(c, allowed))
            for c, allowed in domains.items() if c in df.columns]


def format_checks(df: DataFrame, table: str) -> list[RowCheck]:
    out = []
    if table in PREFIXES:
        c, prefix = PREFIXES[table]
        if c in df.columns:
            head = F.upper(F.substring(F.col(c), 1, len(prefix)))
            out.append(RowCheck("format", c, "error",
                                F.col(c).isNotNull() & (head != F.lit(prefix.upper()))))
    for c in STATE_COLUMNS.get(table, ()):
        if c in df.columns:
            out.append(RowCheck("format", c, "error", F.col(c).isNotNull() & (F.length(c) != 2)))
    return out


def date_order_check(earlier: str = "loss_dt", later: str = "report_dt",
                     severity: str = "error") -> RowCheck:
    return RowCheck("date_order", later, severity,
                    F.coalesce(F.col(later) < F.col(earlier), F.lit(False)))


def check_required(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    return run_row_checks(df, table, required_checks(df, table, cols))


def check_unique(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Occurrences of each non-null key beyond its first, summed."""
    key = key or PRIMARY_KEYS[table]
    agg = df.agg((F.count(key) - F.count_distinct(key)).cast("bigint").alias("v"))
    return agg.select(F.lit(table).alias("table"), F.lit("unique").alias("check"),
                      F.lit(key).alias("column"), F.lit("error").alias("severity"),
                      F.col("v").alias("violations"))


def check_range(df: DataFrame, table: str = "insurance_claims",
                ranges: Mapping[str, tuple] = RANGES) -> DataFrame:
    return run_row_checks(df, table, range_checks(df, ranges))


def check_domain(df: DataFrame, table: str = "insurance_claims",
                 domains: Mapping[str, Sequence] = DOMAINS, with_values: bool = True) -> DataFrame:
    """Rows outside each allowed set, with the sorted distinct offending values."""
    checks = domain_checks(df, domains)
    counts = run_row_checks(df, table, checks)
    if not with_values:
        return counts
    if not checks:
        return counts.withColumn("unexpected", F.array().cast("array<string>"))
    vals = df.agg(*[F.array_sort(F.collect_set(F.when(c.violated, F.col(c.column).cast("string"))))
                    .alias(f"u{i}") for i, c in enumerate(checks)])
    pairs = vals.select(F.explode(F.array(*[
        F.struct(F.lit(c.column).alias("column"), F.col(f"u{i}").alias("unexpected"))
        for i, c in enumerate(checks)])).alias("r")).select("r.*")
    return counts.join(pairs, "column", "left").select(*REPORT_COLUMNS, "unexpected")


def check_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for table, df in tables.items():
        part = run_row_checks(df, table, format_checks(df, table))
        out = part if out is None else out.unionByName(part)
    return out


def check_order(df: DataFrame, table: str = "insurance_claims", earlier: str = "loss_dt",
                later: str = "report_dt", severity: str = "error") -> DataFrame:
    return run_row_checks(df, table, [date_order_check(earlier, later, severity)])


def check_foreign_key(df: DataFrame, col: str, dim: DataFrame, dim_col: str | None = None,
                      nullable: bool = False, table: str = "insurance_claims") -> DataFrame:
    """Rows whose key matches no dimension row; a NULL key fails unless ``nullable``."""
    dim_col = dim_col or col
    keys = dim.select(F.col(dim_col).alias(col)).where(F.col(col).isNotNull()).distinct().persist()
    rows = df.select(col)
    if nullable:
        rows = rows.where(F.col(col).isNotNull())
    orphans = join_small(rows, keys, col, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table"), F.lit("foreign_key").alias("check"), F.lit(col).alias("column"),
        F.lit("error").alias("severity"), "violations")


def check_volume(df: DataFrame, table: str, expected: int | None = None, floor: float = 0.9) -> DataFrame:
    """1 when the table has fewer than ``floor`` times its expected rows, else 0."""
    expected = EXPECTED_ROWS.get(table, 0) if expected is None else expected
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table"), F.lit("volume").alias("check"),
        F.lit(None).cast("string").alias("column"), F.lit("warning").alias("severity"),
        (F.col("n") < F.lit(floor * expected)).cast("bigint").alias("violations"))


def _claims_tables(claims: DataFrame, agents: DataFrame, vendors: DataFrame) -> dict[str, DataFrame]:
    return {"insurance_claims": claims, "claim_agents": agents, "service_vendors": vendors}


def dq_required(claims: DataFrame, agents: DataFrame, vendors: DataFrame) -> DataFrame:
    out = None
    for table, df in _claims_tables(claims, agents, vendors).items():
        part = check_required(df, table)
        out = part if out is None else out.unionByName(part)
    return out


def dq_unique(claims: DataFrame, agents: DataFrame, vendors: DataFrame) -> DataFrame:
    out = None
    for table, df in _claims_tables(claims, agents, vendors).items():
        part = check_unique(df, table)
        out = part if out is None else out.unionByName(part)
    return out


def dq_format(claims: DataFrame, agents: DataFrame, vendors: DataFrame) -> DataFrame:
    return check_format(_claims_tables(claims, agents, vendors))


def dq_foreign_keys(claims: DataFrame, agents: DataFrame, vendors: DataFrame) -> DataFrame:
    return (check_foreign_key(claims, "agent_id", agents, nullable=False)
            .unionByName(check_foreign_key(claims, "vendor_id", vendors, nullable=True)))


def dq_volume(claims: DataFrame, agents: DataFrame, vendors: DataFrame,
              expected: Mapping[str, int] | None = None) -> DataFrame:
    expected = {**EXPECTED_ROWS, **(expected or {})}
    out = None
    for table, df in _claims_tables(claims, agents, vendors).items():
        part = check_volume(df, table, expected[table])
        out = part if out is None else out.unionByName(part)
    return out


def dq_report(claims: DataFrame, agents: DataFrame, vendors: DataFrame,
              date_order_severity: str = "error",
              expected: Mapping[str, int] | None = None) -> DataFrame:
    """All findings in one report.

    Row checks on the claims (required, range, domain, format, date order)
    run in one aggregate over the claims, then the uniqueness, foreign-key and
    volume checks are added; the report is a few dozen rows.
    """
    claim_checks = (required_checks(claims, "insurance_claims")
                    + range_checks(claims) + domain_checks(claims)
                    + format_checks(claims, "insurance_claims")
                    + [date_order_check(severity=date_order_severity)])
    fused = run_row_checks(claims, "insurance_claims", claim_checks)
    agent_rows = run_row_checks(agents, "claim_agents",
                                required_checks(agents, "claim_agents") + format_checks(agents, "claim_agents"))
    vendor_rows = run_row_checks(vendors, "service_vendors",
                                 required_checks(vendors, "service_vendors")
                                 + format_checks(vendors, "service_vendors"))
    order = {"required": 0, "unique": 1, "range": 2, "domain": 3, "format": 4, "date_order": 5,
             "foreign_key": 6, "volume": 7}
    table_order = {"insurance_claims": 0, "claim_agents": 1, "service_vendors": 2}
    parts = [fused, agent_rows, vendor_rows, dq_unique(claims, agents, vendors),
             dq_foreign_keys(claims, agents, vendors), dq_volume(claims, agents, vendors, expected)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    check_rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    table_rank = F.create_map(*[x for k, v in table_order.items() for x in (F.lit(k), F.lit(v))])
    return (out.withColumn("_c", check_rank[F.col("check")]).withColumn("_t", table_rank[F.col("table")])
            .orderBy("_c", "_t").drop("_c", "_t"))


def log_findings(report: DataFrame) -> int:
    """Log every failing check and warning; returns the number of error checks with violations."""
    found = report.where(F.col("violations") > 0).collect()
    for r in found:
        log.log(logging.ERROR if r["severity"] == "error" else logging.WARNING, "data quality %s: %s %s %s violations=%s",
                r["severity"], r["table"], r["check"], r["column"], r["violations"])
    return sum(r["severity"] == "error" for r in found)


def enforce(report: DataFrame) -> None:
    """Log all findings; raise ``DataQualityError`` when any error check has violations."""
    failing = log_findings(report)
    if failing:
        raise DataQualityError(failing, report)


# -- row by row ---------------------------------------------------------------

def broken_rules(claims: DataFrame, agents: DataFrame, vendors: DataFrame, out: str = "reasons") -> DataFrame:
    """Add the rules that each claim row itself breaks, as sorted texts ``check:column``.

    The same rules as in the report: required, range, domain, format, date order
    and foreign keys, and ``unique`` for keys that several rows have.
    """
    table, key = "insurance_claims", PRIMARY_KEYS["insurance_claims"]
    rows = claims
    reasons = [F.when(c.violated, F.lit(f"{c.check}:{c.column}")) for c in [
        *required_checks(claims, table), *range_checks(claims), *domain_checks(claims), *format_checks(claims, table),
        date_order_check()]]
    for column, dim, nullable in (("agent_id", agents, False), ("vendor_id", vendors, True)):
        known = dim.where(F.col(column).isNotNull()).select(column, F.lit(True).alias(f"_known_{column}")).distinct()
        rows = join_small(rows, known, column, "left")
        orphan = F.col(f"_known_{column}").isNull() & (F.col(column).isNotNull() if nullable else F.lit(True))
        reasons.append(F.when(orphan, F.lit(f"foreign_key:{column}")))
    repeated = claims.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    rows = join_small(rows, repeated, key, "left")
    reasons.append(F.when(F.col("_rows") > 1, F.lit(f"unique:{key}")))
    return rows.withColumn(out, F.array_sort(F.array_compact(F.array(*reasons)))).select(*claims.columns, out)
