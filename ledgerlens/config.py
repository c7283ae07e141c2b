"""Per-domain scoring configuration.

A ``ScenarioConfig`` says which column is the key, which amount is compared
within which group, which features feed the isolation forest and LOF, which
business rules fire with what weight, and how each fired signal is explained.
The three presets cover insurance claims, card payments and fund settlements.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions import differs_or_missing, greater_or_false

# Ensemble weights per detector; renormalised over the detectors that ran.
ENSEMBLE_WEIGHTS = {"zscore": 0.30, "iso": 0.30, "lof": 0.25, "rule": 0.15}
DETECTORS = ("zscore", "iso", "lof", "rule")
NO_SIGNAL_TEXT = "Elevated ensemble score without any single method crossing its flag threshold"


def fixed(c: str | Column, decimals: int) -> Column:
    """A number as fixed-point text, rounded on its exact binary value.

    0.125 gives ``0.12`` and 2.675 gives ``2.67``, the same digits Python's
    ``format(x, '.2f')`` prints.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.format_number(x.cast("double"), decimals), ",", "")


def text_or_nan(c: str) -> Column:
    """The value as text, ``nan`` when it is missing."""
    return F.coalesce(F.col(c).cast("string"), F.lit("nan"))


@dataclass(frozen=True)
class Rule:
    """A named business rule: a boolean column, its weight and its explanation."""

    name: str
    condition: Callable[[], Column]
    weight: float | None
    phrase: Callable[[], Column]


@dataclass(frozen=True)
class ScenarioConfig:
    name: str
    key_col: str
    amount_col: str
    group_col: str
    iso_features: tuple[str, ...]
    lof_features: tuple[str, ...]
    rules: tuple[Rule, ...]
    label_col: str
    label_type: str
    z_threshold: float = 3.0
    contamination: float = 0.05
    n_trees: int = 200
    n_neighbors: int = 20
    seed: int = 42
    ensemble_weights: dict = field(default_factory=lambda: dict(ENSEMBLE_WEIGHTS))
    top_n: int = 50


def _z_phrase(group_col: str) -> Callable[[], Column]:
    return lambda: F.concat(F.lit("Z-score "), fixed("zscore", 1), F.lit("σ vs "),
                            F.col(group_col).cast("string"), F.lit(" average"))


INSURANCE = ScenarioConfig(
    name="insurance",
    key_col="transaction_id",
    amount_col="claim_amount",
    group_col="insurance_type",
    iso_features=("days_to_process", "incident_hour_of_the_day", "claim_amount", "premium_amount",
                  "claim_to_premium_ratio", "days_since_start"),
    lof_features=("age", "tenure", "no_of_family_members", "claim_amount", "premium_amount",
                  "claim_to_premium_ratio", "days_to_process", "any_injury", "police_report_available"),
    rules=(
        Rule("ratio_rule", lambda: greater_or_false("claim_to_premium_ratio", 10), 0.7,
             lambda: F.concat(F.lit("claim/premium ratio "), fixed("claim_to_premium_ratio", 1),
                              F.lit("x (>10x threshold)"))),
        Rule("state_mismatch_rule", lambda: differs_or_missing("state", "incident_state"), 0.3,
             lambda: F.concat(F.lit("policy state "), text_or_nan("state"), F.lit(" ≠ incident state "),
                              text_or_nan("incident_state"))),
    ),
    label_col="proxy_label",
    label_type="proxy",
)

PAYMENTS = ScenarioConfig(
    name="payments",
    key_col="transaction_id",
    amount_col="transaction_amount",
    group_col="merchant_category",
    iso_features=("days_since_start", "transaction_hour", "txn_count_last_1h", "transaction_amount",
                  "amount_to_account_avg_ratio"),
    lof_features=("transaction_amount", "amount_to_account_avg_ratio", "txn_count_last_1h",
                  "merchant_risk_score", "transaction_hour"),
    rules=(
        Rule("amount_spike_rule", lambda: greater_or_false("amount_to_account_avg_ratio", 5), 0.7,
             lambda: F.concat(F.lit("paid "), fixed("transaction_amount", 2), F.lit(" where this account usually pays "),
                              fixed(F.try_divide("transaction_amount", "amount_to_account_avg_ratio"), 2), F.lit("; more than 5 times is unusual"))),
        Rule("geo_mismatch_rule", lambda: differs_or_missing("card_country", "merchant_country"), 0.3,
             lambda: F.concat(F.lit("card from "), text_or_nan("card_country"),
                              F.lit(" used at a merchant in "), text_or_nan("merchant_country"))),
    ),
    label_col="is_synthetic_anomaly",
    label_type="true",
)

FUNDS = ScenarioConfig(
    name="funds",
    key_col="settlement_id",
    amount_col="settlement_amount",
    group_col="instrument_type",
    iso_features=("days_since_start", "settlement_days", "settlement_amount", "fund_concentration_ratio"),
    lof_features=("settlement_amount", "settlement_days", "counterparty_risk_score",
                  "fund_concentration_ratio"),
    rules=(
        Rule("settlement_delay_rule", lambda: greater_or_false("settlement_days", 5), 0.6,
             lambda: F.concat(F.lit("took "), fixed("settlement_days", 0), F.lit(" days to settle; 5 are allowed"))),
        Rule("currency_mismatch_rule", lambda: differs_or_missing("settlement_currency", "fund_base_currency"),
             0.4,
             lambda: F.concat(F.lit("settled in "), text_or_nan("settlement_currency"),
                              F.lit(" although the fund's currency is "), text_or_nan("fund_base_currency"))),
    ),
    label_col="is_synthetic_anomaly",
    label_type="true",
)

def z_phrase(config: ScenarioConfig) -> Column:
    return _z_phrase(config.group_col)()
