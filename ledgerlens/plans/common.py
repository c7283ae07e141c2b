"""Shared building blocks of the named queries: loading, cleaning, scoring.

Every query reads the raw tables of one data folder, so each can run on its
own; within a query, intermediate frames are persisted where they are reused.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DETECTORS, INSURANCE, ScenarioConfig
from ledgerlens.functions import proxy_label
from ledgerlens.operators import cleaning, features
from ledgerlens.operators.ensemble import explain, top_by_score
from ledgerlens.operators.neighbours import ROW_ID
from ledgerlens.operators.scoring import Scored, attach_names, score
from ledgerlens.sources import read_table

log = logging.getLogger(__name__)

CLAIM_KEY = "transaction_id"
CUSTOMER_FREQUENCY = "customer_claim_frequency"
# What the explanations of the claim rules name.
EXPLAINED = ("claim_to_premium_ratio", "state", "incident_state")


@dataclass
class ClaimTables:
    claims: DataFrame
    agents: DataFrame
    vendors: DataFrame
    report: DataFrame


def cleaned_claim_tables(spark: SparkSession, data_dir: str, persist: bool = True) -> ClaimTables:
    """Clean claims (with features), agents and vendors from a data folder."""
    c = cleaning.clean_claims(read_table(spark, data_dir, "insurance_claims"))
    a = cleaning.clean_agents(read_table(spark, data_dir, "claim_agents"))
    v = cleaning.clean_vendors(read_table(spark, data_dir, "service_vendors"))
    claims = features.claim_features(c.df)
    if persist:
        claims, agents, vendors = claims.persist(), a.df.persist(), v.df.persist()
    else:
        agents, vendors = a.df, v.df
    return ClaimTables(claims, agents, vendors, c.report.unionByName(a.report).unionByName(v.report))


def featured_claims(spark: SparkSession, data_dir: str, persist: bool = True, customer_counts: bool = True) -> DataFrame:
    """Cleaned claims with processing delay, ratio and, unless not wanted, customer claim frequency.

    Queries that read the result once pass ``persist=False``: caching would
    hold every column of every claim, while the plain plan lets the scan read
    only the columns the query needs.
    """
    c = cleaning.clean_claims(read_table(spark, data_dir, "insurance_claims"))
    featured = features.claim_features(c.df, customer_counts)
    return featured.persist() if persist else featured


def single_pass_claims(spark: SparkSession, data_dir: str, impute: Sequence[str] = ()) -> DataFrame:
    """Cleaned claims for a profile that reads few columns once: no cache, no customer counts, only named medians."""
    c = cleaning.clean_claims(read_table(spark, data_dir, "insurance_claims"), impute)
    return features.claim_features(c.df, customer_counts=False)


def clean_agent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_agents(read_table(spark, data_dir, "claim_agents")).df


def clean_vendor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_vendors(read_table(spark, data_dir, "service_vendors")).df


def insurance_inputs(featured: DataFrame, start: date | None = None) -> DataFrame:
    """Add the insurance preset's days since ``start`` (default: the first loss) and the proxy label."""
    if start is None:
        start = featured.agg(F.min("loss_dt")).first()[0]
    days = F.datediff(F.col("loss_dt"), F.lit(start)) if start is not None else F.lit(None).cast("int")
    return featured.withColumns({"days_since_start": days.cast("int"),
                                 "proxy_label": proxy_label("incident_severity")})


def scoring_inputs(featured: DataFrame, details: Sequence[str] = (), config: ScenarioConfig = INSURANCE) -> DataFrame:
    """What the insurance preset reads of the claims, and the named details.

    The scorer stores and joins its rows, so columns that nobody reads would only take up room.
    """
    rows = insurance_inputs(featured)
    wanted = {config.key_col, config.amount_col, config.group_col, *config.iso_features, *config.lof_features,
              "state", "incident_state", config.label_col, *details}
    return rows.select(*[c for c in rows.columns if c in wanted])


def scored_claims(spark: SparkSession, data_dir: str, methods=DETECTORS, config: ScenarioConfig = INSURANCE,
                  details: Sequence[str] = ()) -> Scored:
    """Claims scored by the chosen detectors of the insurance preset, with what explanations read and the named ``details``."""
    rows = scoring_inputs(featured_claims(spark, data_dir, persist=False, customer_counts=False), details, config)
    keep = {config.key_col, config.amount_col, config.group_col, config.label_col, *EXPLAINED, *details}
    return score(rows, config, methods, keep=keep)


def customer_frequency(rows: DataFrame) -> DataFrame:
    """The customer claim frequency by row id. Only ids move, not whole claims."""
    counted = features.entity_frequency(rows.select(ROW_ID, "customer_id"), "customer_id", CUSTOMER_FREQUENCY)
    return counted.select(ROW_ID, CUSTOMER_FREQUENCY)


def shortlist(scored: DataFrame, agents: DataFrame | None, config: ScenarioConfig, n: int) -> DataFrame:
    """The ``n`` highest ensemble scores with explanation (and agent name when given)."""
    top = top_by_score(scored, n, config.key_col)
    if agents is not None:
        top = attach_names(top, agents, "agent_id", "agent_name")
    return explain(top, config).orderBy(F.col("ensemble_score").desc(), F.col(config.key_col).asc())
