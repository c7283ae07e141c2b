"""Declared schemas of the raw input tables.

Raw claims arrive with their dates as text; cleaning parses them. Postal codes
and ids stay strings so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.DateType()
# Wall-clock event times without a zone, as the payment feed sends them.
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INSURANCE_CLAIMS = _schema(
    ("txn_date_time", S), ("transaction_id", S), ("customer_id", S), ("policy_number", S),
    ("policy_eff_dt", S), ("loss_dt", S), ("report_dt", S), ("insurance_type", S),
    ("premium_amount", D), ("claim_amount", D), ("customer_name", S),
    ("address_line1", S), ("address_line2", S), ("city", S), ("state", S), ("postal_code", S),
    ("ssn", S), ("marital_status", S), ("age", I), ("tenure", I), ("employment_status", S),
    ("no_of_family_members", I), ("risk_segmentation", S), ("house_type", S), ("social_class", S),
    ("routing_number", S), ("acct_number", S), ("customer_education_level", S),
    ("claim_status", S), ("incident_severity", S), ("authority_contacted", S),
    ("any_injury", I), ("police_report_available", I), ("incident_state", S),
    ("incident_city", S), ("incident_hour_of_the_day", I), ("agent_id", S), ("vendor_id", S),
)

CLAIM_AGENTS = _schema(
    ("agent_id", S), ("agent_name", S), ("date_of_joining", S), ("address_line1", S),
    ("address_line2", S), ("city", S), ("state", S), ("postal_code", S),
    ("emp_routing_number", S), ("emp_acct_number", S),
)

SERVICE_VENDORS = _schema(
    ("vendor_id", S), ("vendor_name", S), ("address_line1", S), ("address_line2", S),
    ("city", S), ("state", S), ("postal_code", S),
)

CARD_PAYMENTS = _schema(
    ("transaction_id", S), ("txn_datetime", NTZ), ("account_id", S), ("merchant_category", S),
    ("merchant_risk_score", I), ("transaction_amount", D), ("card_country", S),
    ("merchant_country", S),
)

FUND_SETTLEMENTS = _schema(
    ("settlement_id", S), ("fund_id", S), ("instrument_type", S), ("counterparty_id", S),
    ("counterparty_risk_rating", S), ("trade_date", DT), ("settlement_date", DT),
    ("settlement_amount", D), ("fund_base_currency", S), ("settlement_currency", S),
    ("counterparty_risk_score", I),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "insurance_claims": INSURANCE_CLAIMS,
    "claim_agents": CLAIM_AGENTS,
    "service_vendors": SERVICE_VENDORS,
    "card_payments": CARD_PAYMENTS,
    "fund_settlements": FUND_SETTLEMENTS,
}
