"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each statement reads the raw tables as views named after them
(``insurance_claims``, ``claim_agents``, ``service_vendors``,
``card_payments``, ``fund_settlements``) and recomputes the whole chain from
raw rows, so it is an independent check of the Spark plans. The tests compare
the Spark queries with these statements.
"""

from __future__ import annotations

_NUMERIC = ("premium_amount", "claim_amount", "age", "tenure", "no_of_family_members", "any_injury",
            "police_report_available", "incident_hour_of_the_day")


def _med(c: str) -> str:
    return f"coalesce(CAST(r.{c} AS DOUBLE), m.m_{c}) AS {c}"


# Clean claims: strict dates, merged address, dropped sensitive columns,
# 'Unknown' cities and exact medians for numeric gaps.
CLEAN_CLAIMS_CTE = f"""
claims_raw AS (SELECT * FROM insurance_claims),
claims_medians AS (
  SELECT {", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}" for c in _NUMERIC)}
  FROM claims_raw),
clean_claims AS (
  SELECT CAST(try_strptime(r.txn_date_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS txn_date_time,
         r.transaction_id, r.customer_id, r.policy_number,
         CAST(try_strptime(r.policy_eff_dt, '%Y-%m-%d') AS DATE) AS policy_eff_dt,
         CAST(try_strptime(r.loss_dt, '%Y-%m-%d') AS DATE) AS loss_dt,
         CAST(try_strptime(r.report_dt, '%Y-%m-%d') AS DATE) AS report_dt,
         r.insurance_type, {_med("premium_amount")}, {_med("claim_amount")}, r.customer_name,
         coalesce(r.city, 'Unknown') AS city, r.state, r.postal_code, r.marital_status,
         {_med("age")}, {_med("tenure")}, r.employment_status, {_med("no_of_family_members")},
         r.risk_segmentation, r.house_type, r.social_class, r.customer_education_level, r.claim_status,
         r.incident_severity, r.authority_contacted, {_med("any_injury")}, {_med("police_report_available")},
         r.incident_state, coalesce(r.incident_city, 'Unknown') AS incident_city,
         {_med("incident_hour_of_the_day")}, r.agent_id, r.vendor_id,
         nullif(trim(coalesce(r.address_line1, '') || ' ' || coalesce(r.address_line2, '')), '') AS address
  FROM claims_raw r CROSS JOIN claims_medians m)"""

FEATURED_CLAIMS_CTE = CLEAN_CLAIMS_CTE + """,
featured AS (
  SELECT *, CAST(date_diff('day', loss_dt, report_dt) AS INTEGER) AS days_to_process,
         CASE WHEN premium_amount > 0 THEN claim_amount / premium_amount END AS claim_to_premium_ratio,
         count(*) OVER (PARTITION BY customer_id) AS customer_claim_frequency
  FROM clean_claims)"""

CLEAN_AGENTS_CTE = """
clean_agents AS (
  SELECT agent_id, agent_name, CAST(try_strptime(date_of_joining, '%Y-%m-%d') AS DATE) AS date_of_joining,
         coalesce(city, 'Unknown') AS city, state, postal_code,
         nullif(trim(coalesce(address_line1, '') || ' ' || coalesce(address_line2, '')), '') AS address
  FROM claim_agents)"""

CLEAN_VENDORS_CTE = """
clean_vendors AS (
  SELECT vendor_id, vendor_name, coalesce(city, 'Unknown') AS city, state, postal_code,
         nullif(trim(coalesce(address_line1, '') || ' ' || coalesce(address_line2, '')), '') AS address
  FROM service_vendors)"""

CLEAN_CLAIMS = "WITH " + CLEAN_CLAIMS_CTE + "\nSELECT * FROM clean_claims"
CLAIM_FEATURES = "WITH " + FEATURED_CLAIMS_CTE + "\nSELECT * FROM featured"
CLEAN_AGENTS = "WITH " + CLEAN_AGENTS_CTE + "\nSELECT * FROM clean_agents"
CLEAN_VENDORS = "WITH " + CLEAN_VENDORS_CTE + "\nSELECT * FROM clean_vendors"

CLAIMS_GROUP_ZSCORE = "WITH " + FEATURED_CLAIMS_CTE + """,
g AS (SELECT insurance_type, avg(claim_amount) AS mu, stddev_samp(claim_amount) AS sd
      FROM featured WHERE insurance_type IS NOT NULL GROUP BY insurance_type),
z AS (SELECT f.transaction_id, f.insurance_type, f.claim_amount,
             coalesce(CASE WHEN g.sd > 0 THEN (f.claim_amount - g.mu) / g.sd END, 0.0) AS zscore
      FROM featured f LEFT JOIN g ON f.insurance_type = g.insurance_type)
SELECT transaction_id, insurance_type, claim_amount, zscore, abs(zscore) > 3 AS zscore_flag,
       least(abs(zscore) / 6.0, 1.0) AS zscore_score FROM z"""

IMPLIED_THRESHOLDS = "WITH " + FEATURED_CLAIMS_CTE + """,
g AS (SELECT insurance_type, round_even(avg(claim_amount), 2) AS group_mean,
             round_even(stddev_samp(claim_amount), 2) AS group_std
      FROM featured WHERE insurance_type IS NOT NULL GROUP BY insurance_type)
SELECT insurance_type, group_mean, group_std, round_even(group_mean + 3 * group_std, 2) AS implied_threshold
FROM g"""

_CLAIM_RULES = """
rules AS (SELECT transaction_id, coalesce(claim_to_premium_ratio > 10, false) AS ratio_rule,
                 coalesce(state <> incident_state, true) AS state_mismatch_rule
          FROM featured)"""

CLAIMS_RULE_SCORES = "WITH " + FEATURED_CLAIMS_CTE + "," + _CLAIM_RULES + """
SELECT transaction_id, ratio_rule, state_mismatch_rule, ratio_rule OR state_mismatch_rule AS rule_flag,
       (CASE WHEN ratio_rule THEN 0.7 ELSE 0.0 END + CASE WHEN state_mismatch_rule THEN 0.3 ELSE 0.0 END)::DOUBLE
         AS rule_score
FROM rules"""

RULE_BASE_RATES = "WITH " + FEATURED_CLAIMS_CTE + "," + _CLAIM_RULES + """,
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE ratio_rule) AS a, count(*) FILTER (WHERE state_mismatch_rule) AS b,
             count(*) FILTER (WHERE ratio_rule OR state_mismatch_rule) AS o FROM rules)
SELECT 'ratio_rule' AS rule, a AS hits, n AS "rows", a / n AS rate, a / n > 0.5 AS saturated FROM c
UNION ALL SELECT 'state_mismatch_rule', b, n, b / n, b / n > 0.5 FROM c
UNION ALL SELECT 'any', o, n, o / n, o / n > 0.9 FROM c"""

INSURANCE_TYPE_STATS = "WITH " + FEATURED_CLAIMS_CTE + """
SELECT insurance_type, count(*) AS claim_count, avg(claim_amount) AS avg_claim_amount,
       quantile_cont(claim_amount, 0.5) AS median_claim_amount, avg(premium_amount) AS avg_premium_amount,
       count(*) FILTER (WHERE claim_status = 'A') / count(*) AS approval_rate
FROM featured WHERE insurance_type IS NOT NULL GROUP BY insurance_type"""

SEVERITY_SHARE_BY_TYPE = "WITH " + FEATURED_CLAIMS_CTE + """,
b AS (SELECT insurance_type, incident_severity FROM featured
      WHERE insurance_type IS NOT NULL AND incident_severity IS NOT NULL),
c AS (SELECT insurance_type, incident_severity, count(*) AS cnt FROM b GROUP BY ALL),
t AS (SELECT insurance_type, sum(cnt) AS total FROM c GROUP BY ALL),
s AS (SELECT DISTINCT incident_severity FROM c)
SELECT t.insurance_type, s.incident_severity, coalesce(c.cnt, 0) / t.total AS share
FROM t CROSS JOIN s LEFT JOIN c ON c.insurance_type = t.insurance_type AND c.incident_severity = s.incident_severity"""

_AGENT_STATS = """
agent_stats AS (
  SELECT f.agent_id, n.agent_name, count(*) AS claim_count,
         count(*) FILTER (WHERE claim_status = 'A') / count(*) AS approval_rate,
         avg(claim_amount) AS avg_claim_amount, avg(claim_to_premium_ratio) AS avg_claim_to_premium_ratio
  FROM featured f LEFT JOIN (SELECT agent_id, min(agent_name) AS agent_name FROM claim_agents GROUP BY 1) n
    ON f.agent_id = n.agent_id
  WHERE f.agent_id IS NOT NULL GROUP BY f.agent_id, n.agent_name)"""

AGENT_CLAIM_STATS = "WITH " + FEATURED_CLAIMS_CTE + "," + _AGENT_STATS + "\nSELECT * FROM agent_stats"

AGENT_APPROVAL_SPREAD = "WITH " + FEATURED_CLAIMS_CTE + "," + _AGENT_STATS + """
SELECT count(*) AS agents, avg(approval_rate) AS mean_rate, stddev_samp(approval_rate) AS std_rate,
       min(approval_rate) AS min_rate, max(approval_rate) AS max_rate FROM agent_stats"""

TOP_AGENTS_BY_CLAIMS = "WITH " + FEATURED_CLAIMS_CTE + "," + _AGENT_STATS + """
SELECT CAST(row_number() OVER (ORDER BY claim_count DESC, agent_id) AS INTEGER) AS rank, agent_id, agent_name,
       claim_count
FROM agent_stats ORDER BY claim_count DESC, agent_id LIMIT 15"""

STATE_CLAIM_STATS = "WITH " + FEATURED_CLAIMS_CTE + """
SELECT state, count(*) AS claim_count, avg(claim_amount) AS avg_claim_amount, sum(claim_amount) AS total_claim_amount
FROM featured WHERE state IS NOT NULL GROUP BY state"""

STATE_MISMATCH_RATE = "WITH " + FEATURED_CLAIMS_CTE + """
SELECT count(*) AS "rows", count(*) FILTER (WHERE coalesce(state <> incident_state, true)) AS mismatches,
       count(*) FILTER (WHERE coalesce(state <> incident_state, true)) / count(*) AS mismatch_rate
FROM featured"""

_TEMPORAL = """
periods AS (
  SELECT 'month' AS period_type, strftime(loss_dt, '%Y-%m') AS period_value FROM featured WHERE loss_dt IS NOT NULL
  UNION ALL SELECT 'weekday', dayname(loss_dt) FROM featured WHERE loss_dt IS NOT NULL
  UNION ALL SELECT 'hour', CASE WHEN incident_hour_of_the_day = floor(incident_hour_of_the_day)
                           THEN CAST(CAST(incident_hour_of_the_day AS BIGINT) AS VARCHAR)
                           ELSE CAST(incident_hour_of_the_day AS VARCHAR) END
  FROM featured WHERE incident_hour_of_the_day IS NOT NULL),
counted AS (SELECT period_type, period_value, count(*) AS claim_count FROM periods GROUP BY ALL),
days AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
                               ('Saturday', 6), ('Sunday', 7)) t(d, o)),
temporal AS (
  SELECT period_type, period_value, claim_count FROM counted WHERE period_type <> 'weekday'
  UNION ALL
  SELECT 'weekday', days.d, coalesce(c.claim_count, 0) FROM days
  LEFT JOIN counted c ON c.period_type = 'weekday' AND c.period_value = days.d)"""

TEMPORAL_COUNTS = "WITH " + FEATURED_CLAIMS_CTE + "," + _TEMPORAL + "\nSELECT * FROM temporal"

PEAK_PERIODS = "WITH " + FEATURED_CLAIMS_CTE + "," + _TEMPORAL + """,
keyed AS (SELECT t.*, CASE period_type WHEN 'weekday' THEN d.o WHEN 'hour' THEN CAST(period_value AS DOUBLE)
                          ELSE 0 END AS num
          FROM temporal t LEFT JOIN days d ON t.period_type = 'weekday' AND d.d = t.period_value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY period_type ORDER BY claim_count DESC, num, period_value) AS rn
           FROM keyed)
SELECT period_type, period_value, claim_count FROM ranked WHERE rn = 1"""

RISK_TIER_STATS = "WITH " + FEATURED_CLAIMS_CTE + """,
tiers AS (SELECT * FROM (VALUES ('L', 0), ('M', 1), ('H', 2)) t(risk_segmentation, o)),
a AS (SELECT risk_segmentation, count(*) AS claim_count, avg(claim_amount) AS avg_claim_amount,
             avg(premium_amount) AS avg_premium_amount, avg(claim_to_premium_ratio) AS avg_claim_to_premium_ratio,
             count(*) FILTER (WHERE claim_status = 'A') / count(*) AS approval_rate
      FROM featured WHERE risk_segmentation IN ('L', 'M', 'H') GROUP BY 1)
SELECT tiers.risk_segmentation, a.claim_count, a.avg_claim_amount, a.avg_premium_amount,
       a.avg_claim_to_premium_ratio, a.approval_rate
FROM tiers LEFT JOIN a USING (risk_segmentation) ORDER BY tiers.o"""

_IQR = """
q AS (SELECT quantile_cont(claim_amount, 0.25) AS a1, quantile_cont(claim_amount, 0.75) AS a3,
             quantile_cont(claim_to_premium_ratio, 0.25) AS r1, quantile_cont(claim_to_premium_ratio, 0.75) AS r3
      FROM featured),
flags AS (
  SELECT f.*, coalesce(f.claim_amount < a1 - 1.5 * (a3 - a1) OR f.claim_amount > a3 + 1.5 * (a3 - a1), false)
           AS outlier_claim_amount,
         coalesce(f.claim_to_premium_ratio < r1 - 1.5 * (r3 - r1) OR f.claim_to_premium_ratio > r3 + 1.5 * (r3 - r1),
                  false) AS outlier_ratio
  FROM featured f CROSS JOIN q)"""

IQR_OUTLIER_FLAGS = "WITH " + FEATURED_CLAIMS_CTE + "," + _IQR + """
SELECT transaction_id, claim_amount, claim_to_premium_ratio, outlier_claim_amount, outlier_ratio,
       outlier_claim_amount OR outlier_ratio AS is_outlier FROM flags"""

OUTLIER_REPORT = "WITH " + FEATURED_CLAIMS_CTE + "," + _IQR + """
SELECT transaction_id, customer_id, agent_id, vendor_id, insurance_type, claim_amount, premium_amount,
       claim_to_premium_ratio, claim_status, incident_severity, outlier_claim_amount, outlier_ratio
FROM flags WHERE outlier_claim_amount OR outlier_ratio ORDER BY claim_amount DESC, transaction_id"""


def _summary_row(c: str) -> str:
    x = c
    return f"""SELECT '{c}' AS "column", count({x}) AS count, round_even(avg({x}), 4) AS mean,
       round_even(stddev_samp({x}), 4) AS std, round_even(min({x}), 4) AS min,
       round_even(quantile_cont({x}, 0.05), 4) AS p05, round_even(quantile_cont({x}, 0.25), 4) AS p25,
       round_even(quantile_cont({x}, 0.5), 4) AS p50, round_even(quantile_cont({x}, 0.75), 4) AS p75,
       round_even(quantile_cont({x}, 0.95), 4) AS p95, round_even(max({x}), 4) AS max,
       round_even(CASE WHEN count({x}) < 3 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0 ELSE skewness({x}) END, 4)
         AS skew,
       round_even(CASE WHEN count({x}) < 4 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0 ELSE kurtosis({x}) END, 4)
         AS kurtosis,
       count(*) - count({x}) AS missing
FROM featured"""


CLAIMS_SUMMARY_STATS = "WITH " + FEATURED_CLAIMS_CTE + "\n" + "\nUNION ALL\n".join(
    _summary_row(c) for c in ("claim_amount", "premium_amount", "days_to_process", "claim_to_premium_ratio"))

_BOX_COLS = ("claim_amount", "premium_amount", "days_to_process")
_LONG = "long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, {i} AS o, CAST({c} AS DOUBLE) AS v FROM featured WHERE {c} IS NOT NULL"
    for i, c in enumerate(_BOX_COLS)) + ")"

CLAIMS_BOX_STATS = "WITH " + FEATURED_CLAIMS_CTE + ",\n" + _LONG + """,
q AS (SELECT col, o, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY col, o)
SELECT q.col AS "column", q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outside
FROM q JOIN long USING (col) GROUP BY q.col, q.o, q1, median, q3 ORDER BY q.o"""

CLAIMS_HISTOGRAM = "WITH " + FEATURED_CLAIMS_CTE + ",\n" + _LONG + """,
r AS (SELECT col, o, CASE WHEN max(v) > min(v) THEN min(v) ELSE min(v) - 0.5 END AS lo0,
             CASE WHEN max(v) > min(v) THEN max(v) ELSE max(v) + 0.5 END AS hi0 FROM long GROUP BY col, o),
w AS (SELECT *, (hi0 - lo0) / 40.0 AS width FROM r),
b AS (SELECT long.col, least(greatest(CAST(floor((v - lo0) / width) AS INTEGER), 0), 39) AS bin, count(*) AS cnt
      FROM long JOIN w USING (col) GROUP BY ALL),
grid AS (SELECT w.*, CAST(g.range AS INTEGER) AS bin FROM w CROSS JOIN range(0, 40) g)
SELECT grid.col AS "column", grid.bin, lo0 + grid.bin * width AS lo, lo0 + (grid.bin + 1) * width AS hi,
       coalesce(b.cnt, 0) AS count
FROM grid LEFT JOIN b ON b.col = grid.col AND b.bin = grid.bin ORDER BY grid.o, grid.bin"""

_SEGMENTS = """
per AS (SELECT customer_id, count(*) AS claim_count, sum(claim_amount) AS total_claim_amount,
               avg(claim_amount) AS avg_claim_amount FROM featured GROUP BY customer_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY claim_count, customer_id) AS rc,
                  row_number() OVER (ORDER BY total_claim_amount NULLS FIRST, customer_id) AS rt,
                  count(*) OVER () AS n FROM per),
segments AS (
  SELECT customer_id, claim_count, total_claim_amount, avg_claim_amount,
         ['Low', 'Medium', 'High'][CASE WHEN n <= 1 THEN 1 ELSE least(3, CAST(floor(3 * (rc - 1) / (n - 1)) AS INTEGER) + 1) END]
           AS frequency_segment,
         ['Low', 'Medium', 'High'][CASE WHEN n <= 1 THEN 1 ELSE least(3, CAST(floor(3 * (rt - 1) / (n - 1)) AS INTEGER) + 1) END]
           AS amount_segment
  FROM ranked)"""

CUSTOMER_SEGMENTS = "WITH " + FEATURED_CLAIMS_CTE + "," + _SEGMENTS + "\nSELECT * FROM segments"

SEGMENT_SUMMARY = "WITH " + FEATURED_CLAIMS_CTE + "," + _SEGMENTS + """
SELECT frequency_segment, amount_segment, count(*) AS customers, avg(claim_count) AS avg_claim_count,
       avg(total_claim_amount) AS avg_total_claim_amount FROM segments GROUP BY ALL"""

PAYMENT_GROUP_ZSCORE = """
WITH g AS (SELECT merchant_category, avg(transaction_amount) AS mu, stddev_samp(transaction_amount) AS sd
           FROM card_payments WHERE merchant_category IS NOT NULL GROUP BY 1),
z AS (SELECT p.transaction_id, p.merchant_category, p.transaction_amount,
             coalesce(CASE WHEN g.sd > 0 THEN (p.transaction_amount - g.mu) / g.sd END, 0.0) AS zscore
      FROM card_payments p LEFT JOIN g ON p.merchant_category = g.merchant_category)
SELECT *, abs(zscore) > 3 AS zscore_flag, least(abs(zscore) / 6.0, 1.0) AS zscore_score FROM z"""

FUND_GROUP_ZSCORE = """
WITH g AS (SELECT instrument_type, avg(settlement_amount) AS mu, stddev_samp(settlement_amount) AS sd
           FROM fund_settlements WHERE instrument_type IS NOT NULL GROUP BY 1),
z AS (SELECT s.settlement_id, s.instrument_type, s.settlement_amount,
             coalesce(CASE WHEN g.sd > 0 THEN (s.settlement_amount - g.mu) / g.sd END, 0.0) AS zscore
      FROM fund_settlements s LEFT JOIN g ON s.instrument_type = g.instrument_type)
SELECT *, abs(zscore) > 3 AS zscore_flag, least(abs(zscore) / 6.0, 1.0) AS zscore_score FROM z"""

_FUND_FEATURES = """
fund_means AS (SELECT fund_id, avg(settlement_amount) AS mu FROM fund_settlements GROUP BY 1),
fund_features AS (
  SELECT s.*, CAST(date_diff('day', s.trade_date, s.settlement_date) AS INTEGER) AS settlement_days,
         CAST(date_diff('day', (SELECT min(trade_date) FROM fund_settlements), s.trade_date) AS INTEGER)
           AS days_since_start,
         coalesce(CASE WHEN m.mu <> 0 THEN s.settlement_amount / m.mu END, 1.0) AS fund_concentration_ratio
  FROM fund_settlements s LEFT JOIN fund_means m ON s.fund_id = m.fund_id)"""

FUND_FEATURES = "WITH " + _FUND_FEATURES + "\nSELECT * FROM fund_features"

FUND_RULE_SCORES = "WITH " + _FUND_FEATURES + """,
r AS (SELECT settlement_id, settlement_days, coalesce(settlement_days > 5, false) AS settlement_delay_rule,
             coalesce(settlement_currency <> fund_base_currency, true) AS currency_mismatch_rule FROM fund_features)
SELECT *, settlement_delay_rule OR currency_mismatch_rule AS rule_flag,
       (CASE WHEN settlement_delay_rule THEN 0.6 ELSE 0.0 END
        + CASE WHEN currency_mismatch_rule THEN 0.4 ELSE 0.0 END)::DOUBLE AS rule_score FROM r"""

_PAYMENT_FEATURES = """
p AS (SELECT *, epoch_us(txn_datetime) AS us FROM card_payments),
c AS (
  SELECT p.*,
         count(*) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND 1 PRECEDING)
           AS before_count,
         row_number() OVER (PARTITION BY account_id, us ORDER BY transaction_id NULLS FIRST, transaction_amount NULLS FIRST,
                                                     merchant_risk_score NULLS FIRST, merchant_category NULLS FIRST,
                                                     card_country NULLS FIRST, merchant_country NULLS FIRST)
           AS peer
  FROM p),
account_means AS (SELECT account_id, avg(transaction_amount) AS mu FROM card_payments GROUP BY 1),
payment_features AS (
  SELECT c.transaction_id, c.txn_datetime, c.account_id, c.merchant_category, c.merchant_risk_score,
         c.transaction_amount, c.card_country, c.merchant_country,
         CAST(hour(c.txn_datetime) AS INTEGER) AS transaction_hour,
         c.before_count + c.peer AS txn_count_last_1h,
         CAST(floor((c.us - (SELECT min(us) FROM p)) / 86400000000.0) AS INTEGER) AS days_since_start,
         coalesce(CASE WHEN m.mu <> 0 THEN c.transaction_amount / m.mu END, 1.0) AS amount_to_account_avg_ratio
  FROM c LEFT JOIN account_means m ON c.account_id = m.account_id)"""

PAYMENT_FEATURES = "WITH " + _PAYMENT_FEATURES + "\nSELECT * FROM payment_features"

PAYMENT_RULE_SCORES = "WITH " + _PAYMENT_FEATURES + """,
r AS (SELECT transaction_id, amount_to_account_avg_ratio, coalesce(amount_to_account_avg_ratio > 5, false)
               AS amount_spike_rule,
             coalesce(card_country <> merchant_country, true) AS geo_mismatch_rule FROM payment_features)
SELECT *, amount_spike_rule OR geo_mismatch_rule AS rule_flag,
       (CASE WHEN amount_spike_rule THEN 0.7 ELSE 0.0 END + CASE WHEN geo_mismatch_rule THEN 0.3 ELSE 0.0 END)::DOUBLE
         AS rule_score FROM r"""

_CLEAN_ALL = FEATURED_CLAIMS_CTE + "," + CLEAN_AGENTS_CTE + "," + CLEAN_VENDORS_CTE

_REQUIRED = {
    "insurance_claims": ("featured", ("txn_date_time", "transaction_id", "customer_id", "policy_number",
                                      "policy_eff_dt", "loss_dt", "report_dt", "insurance_type", "premium_amount",
                                      "claim_amount", "claim_status", "agent_id")),
    "claim_agents": ("clean_agents", ("agent_id", "agent_name", "date_of_joining")),
    "service_vendors": ("clean_vendors", ("vendor_id", "vendor_name")),
}


def _check(table: str, check: str, column: str | None, source: str, violated: str, severity: str = "error") -> str:
    col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{table}' AS \"table\", '{check}' AS \"check\", {col} AS \"column\", '{severity}' AS severity, "
            f"CAST(count(*) FILTER (WHERE {violated}) AS BIGINT) AS violations FROM {source}")


DQ_REQUIRED = "WITH " + _CLEAN_ALL + "\n" + "\nUNION ALL\n".join(
    _check(t, "required", c, src, f"{c} IS NULL") for t, (src, cols) in _REQUIRED.items() for c in cols)

DQ_UNIQUE = "WITH " + _CLEAN_ALL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", 'unique' AS \"check\", '{k}' AS \"column\", 'error' AS severity, "
    f"CAST(count({k}) - count(DISTINCT {k}) AS BIGINT) AS violations FROM {src}"
    for t, src, k in (("insurance_claims", "featured", "transaction_id"), ("claim_agents", "clean_agents", "agent_id"),
                      ("service_vendors", "clean_vendors", "vendor_id")))

_RANGES = (("claim_amount", "claim_amount < 0"), ("premium_amount", "premium_amount < 0"), ("age", "age < 0"),
           ("tenure", "tenure < 0"), ("no_of_family_members", "no_of_family_members < 0"),
           ("incident_hour_of_the_day", "incident_hour_of_the_day < 0 OR incident_hour_of_the_day > 23"))

DQ_RANGE = "WITH " + _CLEAN_ALL + "\n" + "\nUNION ALL\n".join(
    _check("insurance_claims", "range", c, "featured", cond) for c, cond in _RANGES)

_DOMAINS = (
    ("insurance_type", "'Property', 'Mobile', 'Health', 'Life', 'Travel', 'Motor'"),
    ("claim_status", "'A', 'D'"), ("risk_segmentation", "'L', 'M', 'H'"),
    ("incident_severity", "'Total Loss', 'Major Loss', 'Minor Loss'"),
    ("authority_contacted", "'Police', 'Ambulance', 'Other', 'None'"),
    ("marital_status", "'Y', 'N'"), ("employment_status", "'Y', 'N'"), ("house_type", "'Own', 'Rent', 'Mortgage'"),
    ("social_class", "'LI', 'MI', 'HI'"),
    ("customer_education_level", "'High School', 'College', 'Bachelor', 'Masters', 'MD', 'PhD', 'NA'"),
    ("any_injury", "0, 1"), ("police_report_available", "0, 1"),
)


def _domain_row(c: str, allowed: str) -> str:
    bad = f"{c} IS NOT NULL AND {c} NOT IN ({allowed})"
    text = f"CAST({c} AS VARCHAR)" if "'" in allowed else f"CAST(CAST({c} AS DOUBLE) AS VARCHAR)"
    return (f"SELECT 'insurance_claims' AS \"table\", 'domain' AS \"check\", '{c}' AS \"column\", 'error' AS severity, "
            f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS violations, "
            f"coalesce(list_sort(list_distinct(list({text}) FILTER (WHERE {bad}))), []) AS unexpected FROM featured")


DQ_DOMAIN = "WITH " + _CLEAN_ALL + "\n" + "\nUNION ALL\n".join(_domain_row(c, a) for c, a in _DOMAINS)

_FORMATS = (
    ("insurance_claims", "transaction_id", "featured", "upper(substr(transaction_id, 1, 3)) <> 'TXN'"),
    ("insurance_claims", "state", "featured", "length(state) <> 2"),
    ("insurance_claims", "incident_state", "featured", "length(incident_state) <> 2"),
    ("claim_agents", "agent_id", "clean_agents", "upper(substr(agent_id, 1, 5)) <> 'AGENT'"),
    ("claim_agents", "state", "clean_agents", "length(state) <> 2"),
    ("service_vendors", "vendor_id", "clean_vendors", "upper(substr(vendor_id, 1, 4)) <> 'VNDR'"),
    ("service_vendors", "state", "clean_vendors", "length(state) <> 2"),
)

DQ_FORMAT = "WITH " + _CLEAN_ALL + "\n" + "\nUNION ALL\n".join(
    _check(t, "format", c, src, f"{c} IS NOT NULL AND ({cond})") for t, c, src, cond in _FORMATS)

DQ_DATE_ORDER = "WITH " + _CLEAN_ALL + "\n" + _check("insurance_claims", "date_order", "report_dt", "featured",
                                                      "report_dt < loss_dt")

DQ_FOREIGN_KEYS = "WITH " + _CLEAN_ALL + """
SELECT 'insurance_claims' AS "table", 'foreign_key' AS "check", 'agent_id' AS "column", 'error' AS severity,
       CAST(count(*) FILTER (WHERE agent_id IS NULL OR agent_id NOT IN (SELECT agent_id FROM clean_agents
                                                                       WHERE agent_id IS NOT NULL)) AS BIGINT)
         AS violations FROM featured
UNION ALL
SELECT 'insurance_claims', 'foreign_key', 'vendor_id', 'error',
       CAST(count(*) FILTER (WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM clean_vendors
                                                                              WHERE vendor_id IS NOT NULL)) AS BIGINT)
FROM featured"""

DQ_VOLUME = "WITH " + _CLEAN_ALL + """
SELECT 'insurance_claims' AS "table", 'volume' AS "check", CAST(NULL AS VARCHAR) AS "column", 'warning' AS severity,
       CAST(count(*) < 0.9 * 10000 AS BIGINT) AS violations FROM featured
UNION ALL SELECT 'claim_agents', 'volume', NULL, 'warning', CAST(count(*) < 0.9 * 1200 AS BIGINT) FROM clean_agents
UNION ALL SELECT 'service_vendors', 'volume', NULL, 'warning', CAST(count(*) < 0.9 * 600 AS BIGINT) FROM clean_vendors"""


def _dq_report() -> str:
    parts = [DQ_REQUIRED, DQ_UNIQUE, DQ_RANGE, DQ_FORMAT, DQ_DATE_ORDER, DQ_FOREIGN_KEYS, DQ_VOLUME]
    domain = "\nUNION ALL\n".join(
        _check("insurance_claims", "domain", c, "featured", f"{c} IS NOT NULL AND {c} NOT IN ({a})") for c, a in _DOMAINS)
    selects = [p[len("WITH " + _CLEAN_ALL):] for p in parts]
    selects.insert(3, "\n" + domain)
    return "WITH " + _CLEAN_ALL + "\n" + "\nUNION ALL\n".join(s.strip() for s in selects)


DQ_REPORT = _dq_report()


APPROVAL_OUTLIERS = "WITH " + FEATURED_CLAIMS_CTE + """,
chances AS (
    SELECT agent_id, vendor_id, coalesce(claim_status = 'A', false)::INT AS ok,
           avg(coalesce(claim_status = 'A', false)::INT) OVER (
               PARTITION BY insurance_type, incident_severity, coalesce(claim_to_premium_ratio > 10, false)) AS p
    FROM featured),
parties AS (
    SELECT 'agent' AS party_type, agent_id AS party_id, ok, p FROM chances WHERE agent_id IS NOT NULL
    UNION ALL SELECT 'vendor', vendor_id, ok, p FROM chances WHERE vendor_id IS NOT NULL),
scored AS (
    SELECT party_type, party_id, count(*) AS claims, sum(ok)::BIGINT AS approved, sum(p) AS expected,
           CASE WHEN sum(p * (1 - p)) > 0 THEN (sum(ok) - sum(p)) / sqrt(sum(p * (1 - p))) ELSE 0 END AS zscore
    FROM parties GROUP BY ALL)
SELECT *, abs(zscore) > 3 AS unusual FROM scored"""

UNUSUAL_PURCHASE_RUNS = """
WITH payments AS (SELECT DISTINCT account_id, txn_datetime, transaction_id, merchant_category FROM card_payments),
following AS (
    SELECT *, lag(txn_datetime) OVER w AS before, lag(merchant_category) OVER w AS source FROM payments
    WINDOW w AS (PARTITION BY account_id ORDER BY txn_datetime, transaction_id, merchant_category)),
marked AS (
    SELECT *, coalesce(txn_datetime - before <= INTERVAL 60 MINUTE, false) AS goes_on FROM following),
numbered AS (
    SELECT *, sum((NOT goes_on)::INT) OVER (
        PARTITION BY account_id ORDER BY txn_datetime, transaction_id, merchant_category) AS run FROM marked),
steps AS (
    SELECT source, merchant_category, log2(sum(count(*)) OVER (PARTITION BY source) / count(*)) AS bits
    FROM marked WHERE goes_on GROUP BY source, merchant_category)
SELECT account_id, min(txn_datetime) AS run_start, max(txn_datetime) AS run_end, count(*) AS payments,
       avg(bits) AS surprise, max(bits) AS max_surprise
FROM numbered n LEFT JOIN steps s ON n.goes_on AND n.source = s.source AND n.merchant_category = s.merchant_category
GROUP BY n.account_id, n.run HAVING count(*) > 1"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables."""
    return {
        "clean_claims": CLEAN_CLAIMS, "claim_features": CLAIM_FEATURES, "clean_agents": CLEAN_AGENTS,
        "clean_vendors": CLEAN_VENDORS, "claims_group_zscore": CLAIMS_GROUP_ZSCORE,
        "implied_thresholds": IMPLIED_THRESHOLDS, "claims_rule_scores": CLAIMS_RULE_SCORES,
        "rule_base_rates": RULE_BASE_RATES, "insurance_type_stats": INSURANCE_TYPE_STATS,
        "severity_share_by_type": SEVERITY_SHARE_BY_TYPE, "agent_claim_stats": AGENT_CLAIM_STATS,
        "agent_approval_spread": AGENT_APPROVAL_SPREAD, "top_agents_by_claims": TOP_AGENTS_BY_CLAIMS,
        "state_claim_stats": STATE_CLAIM_STATS, "state_mismatch_rate": STATE_MISMATCH_RATE,
        "temporal_counts": TEMPORAL_COUNTS, "peak_periods": PEAK_PERIODS, "risk_tier_stats": RISK_TIER_STATS,
        "iqr_outlier_flags": IQR_OUTLIER_FLAGS, "outlier_report": OUTLIER_REPORT,
        "claims_summary_stats": CLAIMS_SUMMARY_STATS, "claims_box_stats": CLAIMS_BOX_STATS,
        "claims_histogram": CLAIMS_HISTOGRAM, "customer_segments": CUSTOMER_SEGMENTS,
        "segment_summary": SEGMENT_SUMMARY, "payment_group_zscore": PAYMENT_GROUP_ZSCORE,
        "fund_group_zscore": FUND_GROUP_ZSCORE, "fund_features": FUND_FEATURES, "fund_rule_scores": FUND_RULE_SCORES,
        "payment_features": PAYMENT_FEATURES, "payment_rule_scores": PAYMENT_RULE_SCORES,
        "dq_required": DQ_REQUIRED, "dq_unique": DQ_UNIQUE, "dq_range": DQ_RANGE, "dq_domain": DQ_DOMAIN,
        "dq_format": DQ_FORMAT, "dq_date_order": DQ_DATE_ORDER, "dq_foreign_keys": DQ_FOREIGN_KEYS,
        "dq_volume": DQ_VOLUME, "dq_report": DQ_REPORT,
        "approval_outliers": APPROVAL_OUTLIERS, "unusual_purchase_runs": UNUSUAL_PURCHASE_RUNS,
    }
