"""Independent DuckDB statements of the export reading, preparation joins and features.

The export tables are registered as views under their own names.
"""


def _date(c: str) -> str:
    t = f"trim({c})"
    y2 = f"CAST(substr({t}, 8, 2) AS INTEGER)"
    full = f"substr({t}, 1, 7) || CAST(CASE WHEN {y2} >= 69 THEN 1900 + {y2} ELSE 2000 + {y2} END AS VARCHAR)"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({full}, '%d-%b-%Y') AS DATE) END")


_PLAIN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _money(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), {_PLAIN}) "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(18, 4)) END")


def _integral(c: str, t: str) -> str:
    v = f"TRY_CAST(trim({c}) AS DECIMAL(38, 8))"
    return (f"CASE WHEN regexp_full_match(trim({c}), {_PLAIN}) AND {v} = floor({v}) "
            f"THEN CAST({v} AS {t}) END")


_READ = f"""
WITH ec AS (
  SELECT {_integral('customer_id_norm', 'BIGINT')} AS customer_id, nullif(full_name_clean, '') AS full_name,
    nullif(email_clean, '') AS email, nullif(phone_clean, '') AS phone, {_date('reg_date_clean')} AS reg_date,
    {_integral('email_valid_flag', 'INTEGER')} AS email_valid_flag,
    {_integral('phone_valid_flag', 'INTEGER')} AS phone_valid_flag,
    {_integral('reg_date_valid_flag', 'INTEGER')} AS reg_date_valid_flag,
    {_integral('name_valid_flag', 'INTEGER')} AS name_valid_flag,
    {_integral('dq_score', 'INTEGER')} AS dq_score
  FROM export_customers),
eo AS (
  SELECT {_integral('order_id_clean', 'BIGINT')} AS order_id,
    {_integral('customer_id_norm', 'BIGINT')} AS customer_id, {_date('order_date_clean')} AS order_date,
    {_money('amount_num')} AS amount, nullif(currency_clean, '') AS currency,
    {_integral('customer_valid_flag', 'INTEGER')} AS customer_valid_flag,
    {_integral('order_date_valid_flag', 'INTEGER')} AS order_date_valid_flag,
    {_integral('amount_valid_flag', 'INTEGER')} AS amount_valid_flag,
    {_integral('currency_valid_flag', 'INTEGER')} AS currency_valid_flag,
    {_integral('dq_score', 'INTEGER')} AS dq_score
  FROM export_orders),
ep AS (
  SELECT nullif(payment_id_clean, '') AS payment_id, {_integral('order_id_norm', 'BIGINT')} AS order_id,
    {_date('payment_date_clean')} AS payment_date, {_money('amount_num')} AS amount,
    nullif(payment_method_clean, '') AS method,
    {_integral('order_valid_flag', 'INTEGER')} AS order_valid_flag,
    {_integral('date_valid_flag', 'INTEGER')} AS date_valid_flag,
    {_integral('amount_valid_flag', 'INTEGER')} AS amount_valid_flag,
    {_integral('payment_method_clean_flag', 'INTEGER')} AS payment_method_clean_flag,
    {_integral('dq_score', 'INTEGER')} AS dq_score
  FROM export_payments),
kc AS (SELECT * FROM ec WHERE customer_id IS NOT NULL),
ko AS (SELECT * FROM eo WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
kp AS (SELECT * FROM ep WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
merged AS (
  SELECT p.payment_id, p.order_id, p.payment_date, p.amount, p.method, p.order_valid_flag,
    p.date_valid_flag, p.amount_valid_flag, p.payment_method_clean_flag, p.dq_score,
    o.customer_id, o.order_date, o.amount AS amount_order, o.currency, o.customer_valid_flag,
    o.order_date_valid_flag, o.amount_valid_flag AS amount_valid_flag_order, o.currency_valid_flag,
    o.dq_score AS dq_score_order, c.full_name, c.email, c.phone, c.reg_date, c.email_valid_flag,
    c.phone_valid_flag, c.reg_date_valid_flag, c.name_valid_flag, c.dq_score AS dq_score_cust
  FROM kp p JOIN ko o ON p.order_id = o.order_id LEFT JOIN kc c ON o.customer_id = c.customer_id)
"""

READ_CLEAN_EXPORT_SQL = _READ + "SELECT * FROM ec"

MERGED_PAYMENTS_BUILD_SQL = _READ + "SELECT * FROM merged"

MERGE_FUNNEL_SQL = _READ + """
SELECT 'customers_read' AS stage, CAST(count(*) AS BIGINT) AS value FROM ec
UNION ALL SELECT 'orders_read', count(*) FROM eo
UNION ALL SELECT 'payments_read', count(*) FROM ep
UNION ALL SELECT 'customers_kept', count(*) FROM kc
UNION ALL SELECT 'orders_kept', count(*) FROM ko
UNION ALL SELECT 'payments_kept', count(*) FROM kp
UNION ALL SELECT 'merged_rows', count(*) FROM merged
UNION ALL SELECT 'merged_customers', count(DISTINCT customer_id) FROM merged
UNION ALL SELECT 'merged_orders', count(DISTINCT order_id) FROM merged
"""

CUSTOMER_COVERAGE_SQL = _READ + """
, n AS (SELECT customer_id, count(*) AS k FROM merged WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.email, c.reg_date, c.dq_score, n.k IS NOT NULL AS has_payment_data,
  CAST(coalesce(n.k, 0) AS BIGINT) AS num_payments
FROM kc c LEFT JOIN n USING (customer_id)
"""

CUSTOMER_FEATURES_SQL = _READ + """
, r AS (SELECT *, payment_date - order_date AS delay FROM merged WHERE customer_id IS NOT NULL),
modes AS (
  SELECT customer_id, method FROM (
    SELECT customer_id, method, row_number() OVER (PARTITION BY customer_id
      ORDER BY count(*) DESC, method) AS k
    FROM r WHERE method IS NOT NULL GROUP BY customer_id, method) WHERE k = 1),
a AS (
  SELECT customer_id,
    CAST(count(DISTINCT order_id) AS DOUBLE) AS order_id_nunique,
    CAST(count(payment_id) AS DOUBLE) AS payment_id_count,
    CAST(sum(amount) AS DOUBLE) AS amount_sum, CAST(avg(amount) AS DOUBLE) AS amount_mean,
    median(CAST(amount AS DOUBLE)) AS amount_median, stddev_samp(CAST(amount AS DOUBLE)) AS amount_std,
    CAST(sum(amount_order) AS DOUBLE) AS amount_order_sum,
    CAST(avg(amount_order) AS DOUBLE) AS amount_order_mean,
    median(CAST(amount_order AS DOUBLE)) AS amount_order_median,
    avg(delay) AS payment_delay_days_mean, median(CAST(delay AS DOUBLE)) AS payment_delay_days_median,
    CAST(min(delay) AS DOUBLE) AS payment_delay_days_min,
    CAST(max(delay) AS DOUBLE) AS payment_delay_days_max,
    stddev_samp(CAST(delay AS DOUBLE)) AS payment_delay_days_std,
    min(payment_date) AS payment_date_min, max(payment_date) AS payment_date_max,
    min(reg_date) AS reg_date_first
  FROM r GROUP BY customer_id),
latest AS (SELECT max(payment_date) AS d FROM merged),
f AS (
  SELECT a.*, CAST(latest.d - payment_date_max AS DOUBLE) AS recency_days,
    CAST(latest.d - reg_date_first AS DOUBLE) AS customer_lifetime_days
  FROM a, latest)
SELECT f.customer_id,
  coalesce(order_id_nunique, 0) AS order_id_nunique, coalesce(payment_id_count, 0) AS payment_id_count,
  coalesce(amount_sum, 0) AS amount_sum, coalesce(amount_mean, 0) AS amount_mean,
  coalesce(amount_median, 0) AS amount_median, coalesce(amount_std, 0) AS amount_std,
  coalesce(amount_order_sum, 0) AS amount_order_sum, coalesce(amount_order_mean, 0) AS amount_order_mean,
  coalesce(amount_order_median, 0) AS amount_order_median,
  coalesce(payment_delay_days_mean, 0) AS payment_delay_days_mean,
  coalesce(payment_delay_days_median, 0) AS payment_delay_days_median,
  coalesce(payment_delay_days_min, 0) AS payment_delay_days_min,
  coalesce(payment_delay_days_max, 0) AS payment_delay_days_max,
  coalesce(payment_delay_days_std, 0) AS payment_delay_days_std,
  coalesce(recency_days, 0) AS recency_days, coalesce(customer_lifetime_days, 0) AS customer_lifetime_days,
  coalesce(payment_id_count / CASE WHEN customer_lifetime_days = 0 THEN 1 ELSE customer_lifetime_days END,
           0) AS payment_frequency,
  payment_date_min, payment_date_max, reg_date_first,
  coalesce(m.method, 'unknown') AS preferred_method
FROM f LEFT JOIN modes m USING (customer_id)
"""

EXPAND_PARTIAL_FEATURES_SQL = """
SELECT prospect_id, CAST(order_id_nunique AS DOUBLE) AS order_id_nunique,
  CAST(payment_id_count AS DOUBLE) AS payment_id_count, amount_sum,
  CASE WHEN payment_id_count = 0 THEN amount_sum ELSE amount_sum / payment_id_count END AS amount_mean,
  0.95 * CASE WHEN payment_id_count = 0 THEN amount_sum ELSE amount_sum / payment_id_count END AS amount_median,
  0.15 * CASE WHEN payment_id_count = 0 THEN amount_sum ELSE amount_sum / payment_id_count END AS amount_std,
  amount_sum * 1.02 AS amount_order_sum,
  CASE WHEN order_id_nunique = 0 THEN amount_sum * 1.02 ELSE amount_sum * 1.02 / order_id_nunique END
    AS amount_order_mean,
  0.98 * CASE WHEN order_id_nunique = 0 THEN amount_sum * 1.02 ELSE amount_sum * 1.02 / order_id_nunique END
    AS amount_order_median,
  payment_delay_days_mean, 0.9 * payment_delay_days_mean AS payment_delay_days_median,
  0.2 * payment_delay_days_mean AS payment_delay_days_min, payment_delay_days_max,
  0.4 * abs(payment_delay_days_max - payment_delay_days_mean) AS payment_delay_days_std,
  CAST(recency_days AS DOUBLE) AS recency_days,
  CAST(customer_lifetime_days AS DOUBLE) AS customer_lifetime_days,
  CASE WHEN customer_lifetime_days > 0 THEN payment_id_count / customer_lifetime_days ELSE 0.01 END
    AS payment_frequency
FROM prospects
"""

_FEATURE_NAMES = ["order_id_nunique", "payment_id_count", "amount_sum", "amount_mean", "amount_median",
                  "amount_std", "amount_order_sum", "amount_order_mean", "amount_order_median",
                  "payment_delay_days_mean", "payment_delay_days_median", "payment_delay_days_min",
                  "payment_delay_days_max", "payment_delay_days_std", "recency_days",
                  "customer_lifetime_days", "payment_frequency"]

STANDARDIZE_FEATURES_SQL = f"""
WITH cf AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, """ + ",\n  ".join(
    f"CASE WHEN stddev_pop({f}) OVER () > 0 THEN ({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () "
    f"ELSE 0.0 END AS {f}" for f in _FEATURE_NAMES) + """
FROM cf
"""

TRANSACTION_RISK_FEATURES_SQL = _READ + """
, r AS (SELECT payment_id, customer_id, amount, payment_date,
          CAST(payment_date - order_date AS INTEGER) AS payment_delay_days FROM merged),
st AS (SELECT avg(CAST(amount AS DOUBLE)) AS am, stddev_samp(CAST(amount AS DOUBLE)) AS asd,
         avg(payment_delay_days) AS dm, stddev_samp(CAST(payment_delay_days AS DOUBLE)) AS dsd FROM r)
SELECT payment_id, customer_id, amount, payment_date, payment_delay_days,
  CASE WHEN asd > 0 THEN abs(CAST(amount AS DOUBLE) - am) / asd END AS amount_zscore,
  CASE WHEN dsd > 0 THEN abs(payment_delay_days - dm) / dsd END AS delay_zscore,
  CAST(coalesce(dayofweek(payment_date) IN (0, 6), false) AS INTEGER) AS is_weekend,
  CAST(coalesce(abs(payment_delay_days) > 365, false) AS INTEGER) AS unusual_delay
FROM r, st
"""
