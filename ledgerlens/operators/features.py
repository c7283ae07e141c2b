"""Derived features for claims, card payments and fund settlements.

Entity statistics (customer claim counts, account and fund means) are
aggregated first and joined back, never computed with a window over the whole
entity: a hot account would otherwise sit in one task. The trailing one-hour
velocity is a range window over (account, hour bucket), with each row also
copied into the next bucket as context, so a window partition holds at most
two hours of one account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    MICROS_PER_HOUR, as_double, day_gap, floor_days_between, micros, safe_ratio,
)
from ledgerlens.operators.stats import join_small


# Order of payments at the same instant: key, then amount (NULL first), then the
# remaining columns so that only fully identical rows tie.
PAYMENT_PEER_ORDER = ("transaction_id", "transaction_amount", "merchant_risk_score", "merchant_category",
                      "card_country", "merchant_country")


def entity_frequency(df: DataFrame, entity: str, out: str) -> DataFrame:
    """Number of rows sharing ``entity`` (repeats counted), on every row."""
    counts = df.groupBy(entity).agg(F.count(F.lit(1)).alias(out))
    joined = df.join(counts, df[entity].eqNullSafe(counts[entity]), "left").drop(counts[entity])
    return joined.select(*df.columns, out)


def ratio_to_entity_mean(df: DataFrame, amount: str, entity: str, out: str) -> DataFrame:
    """``amount`` over the mean of the entity's non-null amounts; 1.0 when undefined.

    The mean covers all of the entity's rows, earlier and later ones alike.
    """
    means = df.groupBy(entity).agg(F.avg(as_double(amount)).alias("_entity_mean")).persist()
    joined = join_small(df, means, entity, "left")
    ratio = F.try_divide(as_double(amount), F.col("_entity_mean"))
    ratio = F.when(F.col("_entity_mean") == 0, None).otherwise(ratio)
    return joined.withColumn(out, F.coalesce(ratio, F.lit(1.0))).select(*df.columns, out)


def days_since_start(df: DataFrame, ts: str, out: str) -> DataFrame:
    """Whole elapsed days, floored, since the table's earliest ``ts``."""
    start = df.agg(F.min(micros(ts))).first()[0]
    if start is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, floor_days_between(F.lit(start), micros(ts)))


def days_since_first_date(df: DataFrame, date_col: str, out: str) -> DataFrame:
    """Days from the table's earliest ``date_col`` to each row's date."""
    start = df.agg(F.min(date_col)).first()[0]
    if start is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, F.datediff(F.col(date_col), F.lit(start)))


def trailing_count(df: DataFrame, entity: str, ts: str, order: list, out: str,
                   duration_micros: int = MICROS_PER_HOUR, flag: str | None = None) -> DataFrame:
    """Rows of the same entity in ``(t - duration, t)`` plus this row's place among equal times.

    Rows at exactly the same time count in ``order`` (a list of columns or
    column expressions), so minutes 0, 30, 30, 60, 90 give 1, 2, 3, 3, 2.
    Each row also goes to the next time bucket as context; a window partition
    is one entity's bucket, so one busy entity is spread over many tasks. A
    boolean column named by ``flag`` becomes true where it is true for any row in
    the period that ends at the row's time.
    """
    us = micros(ts)
    base = df.withColumn("_us", us).withColumn("_bucket", F.floor(F.col("_us") / duration_micros))
    own = base.withColumn("_own", F.lit(True))
    ctx = (base.where(F.col("_us").isNotNull())
           .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False)))
    both = own.unionByName(ctx)
    w_range = (Window.partitionBy(entity, "_bucket").orderBy("_us")
               .rangeBetween(-(duration_micros - 1), -1))
    counted = both.withColumn("_before", F.count(F.lit(1)).over(w_range))
    if flag:
        period = Window.partitionBy(entity, "_bucket").orderBy("_us").rangeBetween(-(duration_micros - 1), 0)
        counted = counted.withColumn(flag, F.max(flag).over(period))
    counted = counted.where(F.col("_own"))
    w_peer = Window.partitionBy(entity, "_bucket", "_us").orderBy(*order)
    ranked = counted.withColumn("_peer", F.row_number().over(w_peer))
    value = F.when(F.col("_us").isNotNull(), F.col("_before") + F.col("_peer"))
    return ranked.withColumn(out, value.cast("bigint")).select(*df.columns, out)


def claim_features(clean: DataFrame, customer_counts: bool = True) -> DataFrame:
    """Processing delay, claim-to-premium ratio and, unless not wanted, customer claim frequency (a join)."""
    df = clean.withColumns({
        "days_to_process": day_gap("loss_dt", "report_dt").cast("int"),
        "claim_to_premium_ratio": safe_ratio("claim_amount", "premium_amount"),
    })
    return entity_frequency(df, "customer_id", "customer_claim_frequency") if customer_counts else df


def payment_features(payments: DataFrame) -> DataFrame:
    """Hour, trailing one-hour account velocity, elapsed days, amount over account mean."""
    df = payments.withColumn("transaction_hour", F.hour("txn_datetime"))
    df = trailing_count(df, "account_id", "txn_datetime",
                        [F.col(c).asc_nulls_first() for c in PAYMENT_PEER_ORDER],
                        "txn_count_last_1h")
    df = days_since_start(df, "txn_datetime", "days_since_start")
    return ratio_to_entity_mean(df, "transaction_amount", "account_id", "amount_to_account_avg_ratio")


def fund_features(settlements: DataFrame) -> DataFrame:
    """Settlement delay, elapsed days since the first trade and amount over fund mean."""
    df = settlements.withColumn("settlement_days", day_gap("trade_date", "settlement_date").cast("int"))
    df = days_since_first_date(df, "trade_date", "days_since_start")
    return ratio_to_entity_mean(df, "settlement_amount", "fund_id", "fund_concentration_ratio")
