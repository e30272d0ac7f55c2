"""Independent DuckDB statements of the cleansing jobs and the payment reports.

The raw staging tables are registered as views under their own names.  Each
statement restates one job end to end, from raw text through cleansing.
"""

_CLEAN_CTE = r"""
WITH c AS (
  SELECT nullif(customer_id, '') AS customer_id, nullif(full_name, '') AS full_name,
    nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(reg_date, '') AS reg_date
  FROM st_customers),
o AS (
  SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
    nullif(order_date, '') AS order_date, nullif(amount, '') AS amount,
    nullif(currency, '') AS currency
  FROM st_orders),
p AS (
  SELECT nullif(payment_id, '') AS payment_id, nullif(order_id, '') AS order_id,
    nullif(payment_date, '') AS payment_date, nullif(amount, '') AS amount,
    nullif(method, '') AS method
  FROM st_payments),
dw_customers AS (
  SELECT
    TRY_CAST(nullif(regexp_replace(customer_id, '[^0-9]', '', 'g'), '') AS BIGINT) AS customer_id_norm,
    nullif(trim(regexp_replace(replace(full_name, '/', ' '), '[^A-Za-z ]', '', 'g')), '') AS full_name_clean,
    CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN email END AS email_clean,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 8 AND 15
         THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_clean,
    CASE
      WHEN regexp_full_match(reg_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(reg_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(reg_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(reg_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(reg_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(reg_date, '%d-%b-%Y') AS DATE)
      WHEN regexp_full_match(reg_date, '[0-9]{2}-[A-Za-z]{3,9}-[0-9]{4}')
        THEN CAST(coalesce(try_strptime(reg_date, '%d-%B-%Y'), try_strptime(reg_date, '%d-%b-%Y')) AS DATE)
      WHEN regexp_full_match(reg_date, '[A-Za-z]{3} [0-9]{2}, [0-9]{4}') THEN CAST(try_strptime(reg_date, '%b %d, %Y') AS DATE)
    END AS reg_date_clean,
    CAST(coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS INTEGER) AS email_valid_flag,
    CAST(coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10, false) AS INTEGER) AS phone_valid_flag,
    CAST(coalesce(regexp_full_match(reg_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      OR regexp_full_match(reg_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      OR regexp_full_match(reg_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}'), false) AS INTEGER) AS reg_date_valid_flag,
    CAST(coalesce(strpos(full_name, ' ') > 0 OR strpos(full_name, chr(160)) > 0, false) AS INTEGER) AS name_valid_flag,
    CAST(coalesce(
      (regexp_full_match(reg_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(reg_date, '%m/%d/%Y') IS NOT NULL)
      OR (regexp_full_match(reg_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(reg_date, '%d-%m-%Y') IS NOT NULL)
      OR (regexp_full_match(reg_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') AND try_strptime(reg_date, '%d-%b-%Y') IS NOT NULL),
      false) AS INTEGER) AS date_term
  FROM c),
od AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trim(order_id)
      ORDER BY order_date NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST,
               amount NULLS LAST, currency NULLS LAST) AS rn
    FROM o) WHERE rn = 1),
oc AS (
  SELECT *,
    TRY_CAST(regexp_replace(amount, '[^0-9.\-]', '', 'g') AS DECIMAL(18, 4)) AS num,
    coalesce(regexp_matches(amount, '(?i)REFUND'), false) OR coalesce(upper(currency) = 'REFUND', false) AS is_refund
  FROM od),
dw_orders AS (
  SELECT
    nullif(regexp_replace(order_id, '[^0-9]', '', 'g'), '') AS order_id_clean,
    TRY_CAST(nullif(regexp_replace(customer_id, '[^0-9]', '', 'g'), '') AS BIGINT) AS customer_id_norm,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{2} [A-Za-z]{3,9} [0-9]{4}')
        THEN CAST(coalesce(try_strptime(order_date, '%d %B %Y'), try_strptime(order_date, '%d %b %Y')) AS DATE)
    END AS order_date_clean,
    CASE WHEN num IS NULL THEN NULL
         WHEN num < 0 AND is_refund THEN abs(num)
         WHEN num < 0 AND currency IS NULL THEN num
         WHEN num < 0 THEN NULL
         ELSE num END AS amount_num,
    CASE WHEN regexp_matches(amount, '(?i)(EURO|\bEUR\b)') THEN 'EUR'
         WHEN regexp_matches(amount, '(?i)US[D$]') THEN 'USD'
         WHEN regexp_matches(amount, '(?i)HUF') THEN 'HUF'
         WHEN upper(currency) IN ('EUR', 'EURO') THEN 'EUR'
         WHEN upper(currency) IN ('USD', 'US$') THEN 'USD'
         WHEN upper(currency) = 'HUF' THEN 'HUF'
         WHEN upper(currency) = 'REFUND' THEN 'REFUND' END AS currency_clean,
    CAST(coalesce(regexp_matches(customer_id, '[0-9]'), false) AS INTEGER) AS customer_valid_flag,
    CAST(coalesce(regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      OR regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR regexp_full_match(order_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
      OR regexp_full_match(order_date, '[0-9]{2} [A-Za-z]{3,9} [0-9]{4}'), false) AS INTEGER) AS order_date_valid_flag
  FROM oc),
dw_payments AS (
  SELECT
    nullif(regexp_replace(payment_id, '[^0-9]', '', 'g'), '') AS payment_id_clean,
    TRY_CAST(nullif(regexp_replace(order_id, '[^0-9]', '', 'g'), '') AS BIGINT) AS order_id_norm,
    CASE
      WHEN regexp_full_match(payment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(payment_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(payment_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(payment_date, '%d-%b-%Y') AS DATE)
      WHEN regexp_full_match(payment_date, '[0-9]{2} [A-Za-z]{3,9} [0-9]{4}')
        THEN CAST(coalesce(try_strptime(payment_date, '%d %B %Y'), try_strptime(payment_date, '%d %b %Y')) AS DATE)
    END AS payment_date_clean,
    TRY_CAST(regexp_replace(amount, '[^0-9.\-]', '', 'g') AS DECIMAL(18, 4)) AS amount_num,
    CASE WHEN regexp_full_match(method, '(?i)(bank_transfer|back_transfer|bank[_-]?tf)') THEN 'BANK_TRANSFER'
         WHEN regexp_full_match(method, '(?i)pay[-_]?pal') THEN 'PAYPAL'
         WHEN regexp_full_match(method, '(?i)cash') THEN 'CASH'
         WHEN regexp_full_match(method, '(?i)card') THEN 'CARD' END AS payment_method_clean,
    CAST(coalesce(regexp_matches(order_id, '[0-9]'), false) AS INTEGER) AS order_valid_flag,
    CAST(coalesce(regexp_full_match(payment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      OR regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR regexp_full_match(payment_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
      OR regexp_full_match(payment_date, '[0-9]{2} [A-Za-z]{3,9} [0-9]{4}'), false) AS INTEGER) AS date_valid_flag
  FROM p),
details AS (
  SELECT c.customer_id_norm AS customer_id, c.full_name_clean AS full_name, c.email_clean AS email,
    o.order_id_clean AS order_id, o.order_date_clean AS order_date, o.amount_num AS order_amount,
    p.payment_id_clean AS payment_id, p.payment_date_clean AS payment_date, p.amount_num AS paid_amount,
    CAST(p.payment_date_clean - o.order_date_clean AS INTEGER) AS delay_days
  FROM dw_customers c
  LEFT JOIN dw_orders o ON o.customer_id_norm = c.customer_id_norm
  LEFT JOIN dw_payments p ON CAST(p.order_id_norm AS VARCHAR) = o.order_id_clean
  WHERE c.customer_id_norm IS NOT NULL),
d AS (
  SELECT *, CASE WHEN payment_date IS NULL THEN 'Never Paid' WHEN delay_days < 0 THEN 'Early'
    WHEN delay_days BETWEEN 0 AND 30 THEN 'On-Time' WHEN delay_days > 30 THEN 'Late'
    ELSE 'Unknown' END AS payment_timing
  FROM details)
"""

CLEANSE_CUSTOMERS_SQL = _CLEAN_CTE + """
SELECT customer_id_norm, full_name_clean, email_clean, phone_clean, reg_date_clean,
  email_valid_flag, phone_valid_flag, reg_date_valid_flag, name_valid_flag,
  CAST(30 * email_valid_flag + 20 * phone_valid_flag + 20 * date_term + 30 * name_valid_flag
       AS INTEGER) AS dq_score
FROM dw_customers
"""

CLEANSE_ORDERS_SQL = _CLEAN_CTE + """
SELECT order_id_clean, customer_id_norm, order_date_clean, amount_num, currency_clean,
  customer_valid_flag, order_date_valid_flag,
  CAST(amount_num IS NOT NULL AS INTEGER) AS amount_valid_flag,
  CAST(currency_clean IS NOT NULL AS INTEGER) AS currency_valid_flag,
  CAST(25 * (customer_valid_flag + order_date_valid_flag + CAST(amount_num IS NOT NULL AS INTEGER)
       + CAST(currency_clean IS NOT NULL AS INTEGER)) AS INTEGER) AS dq_score
FROM dw_orders
"""

CLEANSE_PAYMENTS_SQL = _CLEAN_CTE + """
SELECT payment_id_clean, order_id_norm, payment_date_clean, amount_num, payment_method_clean,
  order_valid_flag, date_valid_flag,
  CAST(amount_num IS NOT NULL AS INTEGER) AS amount_valid_flag,
  CAST(payment_method_clean IS NOT NULL AS INTEGER) AS payment_method_clean_flag,
  CAST(25 * (order_valid_flag + date_valid_flag + CAST(amount_num IS NOT NULL AS INTEGER)
       + CAST(payment_method_clean IS NOT NULL AS INTEGER)) AS INTEGER) AS dq_score
FROM dw_payments
"""

PAYMENT_DETAILS_SQL = _CLEAN_CTE + "SELECT * FROM d"


def _half_up(num: str, den: str, scale: int) -> str:
    """num / den rounded half up (away from zero) to ``scale`` decimals, exactly."""
    f = 10 ** scale
    return (f"CAST(sign({num}) * ((abs(CAST({num} AS HUGEINT)) * {2 * f} + ({den})) // (2 * ({den})))"
            f" AS DECIMAL(38, 0)) / {f}")


_STATS = """
  count(DISTINCT order_id) AS orders, count(payment_id) AS payments,
  CAST(sum(order_amount) AS DECIMAL(38, 4)) AS order_value,
  CAST(sum(paid_amount) AS DECIMAL(38, 4)) AS paid,
  count(*) FILTER (WHERE payment_timing = 'Early') AS early,
  count(*) FILTER (WHERE payment_timing = 'On-Time') AS on_time,
  count(*) FILTER (WHERE payment_timing = 'Late') AS late,
  count(*) FILTER (WHERE payment_timing = 'Never Paid') AS unpaid,
  sum(delay_days) AS dsum, count(delay_days) AS dn,
  min(delay_days) AS min_delay, max(delay_days) AS max_delay
"""

_SEGMENT = """
  CASE WHEN payments = 0 THEN 'Non-Payer'
       WHEN late > on_time + early THEN 'Chronic Late Payer'
       WHEN late * 10 > payments * 3 THEN 'Frequent Late Payer'
       WHEN dn > 0 AND dsum > 30 * dn THEN 'Occasional Late Payer'
       WHEN dn > 0 AND dsum <= 0 THEN 'Early Payer'
       ELSE 'On-Time Payer' END
"""

CUSTOMER_BEHAVIOR_SUMMARY_SQL = _CLEAN_CTE + f"""
, s AS (SELECT customer_id, full_name, email, {_STATS} FROM d GROUP BY customer_id, full_name, email)
SELECT customer_id, full_name, email, CAST(orders AS BIGINT) AS orders,
  CAST(payments AS BIGINT) AS payments, order_value, paid, CAST(early AS BIGINT) AS early,
  CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late, CAST(unpaid AS BIGINT) AS unpaid,
  CASE WHEN dn > 0 THEN CAST({_half_up('dsum', 'dn', 1)} AS DECIMAL(10, 1)) END AS avg_delay,
  CAST(min_delay AS INTEGER) AS min_delay, CAST(max_delay AS INTEGER) AS max_delay,
  CASE WHEN orders = 0 THEN CAST(0 AS DECIMAL(10, 2))
       ELSE CAST({_half_up('100 * payments', 'orders', 2)} AS DECIMAL(10, 2)) END AS completion_pct,
  CASE WHEN payments = 0 THEN CAST(0 AS DECIMAL(10, 2))
       ELSE CAST({_half_up('100 * late', 'payments', 2)} AS DECIMAL(10, 2)) END AS late_pct,
  {_SEGMENT} AS segment,
  CAST(ntile(4) OVER (ORDER BY paid ASC NULLS FIRST, customer_id ASC NULLS FIRST,
       full_name ASC NULLS FIRST, email ASC NULLS FIRST) AS INTEGER) AS quartile
FROM s
"""

_PER_CUSTOMER = f"""
, s AS (SELECT customer_id, {_STATS} FROM d GROUP BY customer_id),
sc AS (SELECT *, {_SEGMENT} AS segment, CASE WHEN dn > 0 THEN dsum / dn END AS mean_delay FROM s)
"""

BEHAVIOR_SEGMENT_SUMMARY_SQL = _CLEAN_CTE + _PER_CUSTOMER + f"""
, g AS (SELECT segment, count(*) AS customers, CAST(sum(paid) AS DECIMAL(38, 4)) AS total_revenue,
    CAST(round(avg(CAST(paid AS DOUBLE)), 2) AS DECIMAL(38, 2)) AS avg_revenue,
    CAST(round(avg(mean_delay), 1) AS DECIMAL(10, 1)) AS avg_delay,
    CAST(sum(orders) AS BIGINT) AS total_orders, CAST(sum(payments) AS BIGINT) AS total_payments
  FROM sc GROUP BY segment)
SELECT segment, CAST(customers AS BIGINT) AS customers,
  CAST({_half_up('100 * customers', 'sum(customers) OVER ()', 2)} AS DECIMAL(10, 2)) AS pct_customers,
  total_revenue, avg_revenue, avg_delay, total_orders, total_payments
FROM g
"""

DELAY_DISTRIBUTION_SQL = _CLEAN_CTE + f"""
, b AS (SELECT *, CASE WHEN delay_days IS NULL THEN 'Unknown'
    WHEN delay_days < 0 THEN 'Early (< 0 days)' WHEN delay_days <= 7 THEN '0-7 days'
    WHEN delay_days <= 30 THEN '8-30 days' WHEN delay_days <= 60 THEN '31-60 days'
    WHEN delay_days <= 90 THEN '61-90 days' WHEN delay_days <= 180 THEN '91-180 days'
    WHEN delay_days <= 365 THEN '181-365 days' ELSE 'Over 1 year' END AS bucket
  FROM d WHERE payment_date IS NOT NULL),
g AS (SELECT bucket, count(DISTINCT customer_id) AS customers, count(*) AS payments,
    CAST(sum(paid_amount) AS DECIMAL(38, 4)) AS revenue, sum(delay_days) AS dsum,
    count(delay_days) AS dn FROM b GROUP BY bucket)
SELECT bucket, CAST(customers AS BIGINT) AS customers, CAST(payments AS BIGINT) AS payments,
  CAST({_half_up('100 * payments', 'sum(payments) OVER ()', 2)} AS DECIMAL(10, 2)) AS pct, revenue,
  CASE WHEN dn > 0 THEN CAST({_half_up('dsum', 'dn', 1)} AS DECIMAL(10, 1)) END AS avg_delay
FROM g
"""

PAYMENT_EXECUTIVE_SUMMARY_SQL = _CLEAN_CTE + f"""
, a AS (SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
    count(payment_id) AS payments,
    count(DISTINCT CASE WHEN payment_id IS NOT NULL THEN customer_id END) AS paying_customers,
    CAST(sum(order_amount) AS DECIMAL(38, 4)) AS order_value,
    CAST(sum(paid_amount) AS DECIMAL(38, 4)) AS collected,
    sum(delay_days) AS dsum, count(delay_days) AS dn,
    count(*) FILTER (WHERE delay_days > 30) AS late,
    count(*) FILTER (WHERE payment_timing = 'Never Paid') AS unpaid FROM d)
SELECT CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
  CAST(payments AS BIGINT) AS payments, CAST(paying_customers AS BIGINT) AS paying_customers,
  CASE WHEN orders > 0 THEN CAST({_half_up('100 * payments', 'orders', 2)} AS DECIMAL(20, 2)) END
    AS payment_rate,
  order_value, collected,
  CASE WHEN order_value <> 0 THEN CAST(round(CAST(collected AS DECIMAL(38, 4)) * 100 / order_value, 2)
    AS DECIMAL(20, 2)) END AS collection_rate,
  CASE WHEN dn > 0 THEN CAST({_half_up('dsum', 'dn', 1)} AS DECIMAL(10, 1)) END AS avg_delay,
  CAST(late AS BIGINT) AS late,
  CASE WHEN payments > 0 THEN CAST({_half_up('100 * late', 'payments', 2)} AS DECIMAL(20, 2)) END
    AS late_rate,
  CAST(unpaid AS BIGINT) AS unpaid
FROM a
"""

TOP_CUSTOMERS_SQL = _CLEAN_CTE + f"""
, s AS (SELECT customer_id, full_name, email, {_STATS} FROM d GROUP BY customer_id, full_name, email)
SELECT CAST(row_number() OVER (ORDER BY paid DESC NULLS FIRST, dsum / nullif(dn, 0) ASC NULLS LAST,
    customer_id, full_name NULLS FIRST, email NULLS FIRST) AS INTEGER) AS rank,
  customer_id, full_name, email, paid, CAST(payments AS BIGINT) AS payments,
  CASE WHEN dn > 0 THEN CAST({_half_up('dsum', 'dn', 1)} AS DECIMAL(10, 1)) END AS avg_delay
FROM s WHERE payments > 0
ORDER BY rank LIMIT 10
"""

RISKY_CUSTOMERS_SQL = _CLEAN_CTE + f"""
, s AS (SELECT customer_id, full_name, email, {_STATS} FROM d GROUP BY customer_id, full_name, email)
SELECT CAST(row_number() OVER (ORDER BY dsum / nullif(dn, 0) DESC NULLS LAST, late DESC, unpaid DESC,
    customer_id, full_name NULLS FIRST, email NULLS FIRST) AS INTEGER) AS rank,
  customer_id, full_name, email,
  CASE WHEN dn > 0 THEN CAST({_half_up('dsum', 'dn', 1)} AS DECIMAL(10, 1)) END AS avg_delay,
  CAST(max_delay AS INTEGER) AS max_delay, CAST(late AS BIGINT) AS late,
  CAST(unpaid AS BIGINT) AS unpaid, CAST(coalesce(paid, 0) AS DECIMAL(38, 4)) AS paid
FROM s WHERE payments > 0 OR unpaid > 0
ORDER BY rank LIMIT 10
"""

REVENUE_QUARTILE_SUMMARY_SQL = _CLEAN_CTE + _PER_CUSTOMER + """
, q AS (SELECT *, ntile(4) OVER (ORDER BY paid ASC NULLS FIRST, customer_id) AS quartile FROM sc)
SELECT CAST(quartile AS INTEGER) AS quartile,
  CASE quartile WHEN 1 THEN 'Q1 (Lowest 25%)' WHEN 2 THEN 'Q2 (25-50%)' WHEN 3 THEN 'Q3 (50-75%)'
    ELSE 'Q4 (Top 25%)' END AS label,
  CAST(count(*) AS BIGINT) AS customers, CAST(sum(paid) AS DECIMAL(38, 4)) AS total_revenue,
  CAST(round(avg(CAST(paid AS DOUBLE)), 2) AS DECIMAL(38, 2)) AS avg_revenue,
  CAST(min(paid) AS DECIMAL(38, 4)) AS min_revenue, CAST(max(paid) AS DECIMAL(38, 4)) AS max_revenue,
  CAST(round(avg(mean_delay), 1) AS DECIMAL(10, 1)) AS avg_delay,
  CAST(sum(payments) AS BIGINT) AS total_payments
FROM q GROUP BY quartile
"""

MONTHLY_PAYMENT_TREND_SQL = _CLEAN_CTE + f"""
, once AS (SELECT p.payment_id_clean AS payment_id, p.payment_date_clean AS payment_date, p.amount_num AS paid_amount,
    o.customer_id_norm AS customer_id, date_diff('day', o.order_date_clean, p.payment_date_clean) AS delay_days
  FROM dw_payments p JOIN dw_orders o ON o.order_id_clean = CAST(p.order_id_norm AS VARCHAR)
  WHERE o.customer_id_norm IN (SELECT customer_id_norm FROM dw_customers WHERE customer_id_norm IS NOT NULL))
, g AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(payment_id) AS payments,
    CAST(sum(paid_amount) AS DECIMAL(38, 4)) AS paid, count(DISTINCT customer_id) AS paying_customers,
    sum(delay_days) AS dsum, count(delay_days) AS dn,
    count(*) FILTER (WHERE delay_days > 30) AS late
  FROM once WHERE payment_date IS NOT NULL GROUP BY 1)
SELECT month, CAST(payments AS BIGINT) AS payments, paid, CAST(paying_customers AS BIGINT) AS paying_customers,
  CASE WHEN dn > 0 THEN CAST({_half_up('dsum', 'dn', 1)} AS DECIMAL(10, 1)) END AS avg_delay,
  CASE WHEN dn > 0 THEN CAST({_half_up('100 * late', 'dn', 2)} AS DECIMAL(10, 2)) END AS late_pct
FROM g
"""

CURRENCY_TOTALS_SQL = _CLEAN_CTE + """
SELECT currency_clean AS currency, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(amount_num) AS BIGINT) AS valued_orders, CAST(sum(amount_num) AS DECIMAL(38, 4)) AS amount,
  CAST(round(avg(amount_num), 2) AS DECIMAL(38, 2)) AS avg_amount
FROM dw_orders GROUP BY currency_clean
"""

WAREHOUSE_REFRESH_SQL = f"""
WITH cc AS ({CLEANSE_CUSTOMERS_SQL}), co AS ({CLEANSE_ORDERS_SQL}), cp AS ({CLEANSE_PAYMENTS_SQL})
SELECT 'dw_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
  CAST(coalesce(sum(dq_score), 0) AS BIGINT) AS dq_score_sum,
  CAST(count(*) FILTER (WHERE customer_id_norm IS NULL) AS BIGINT) AS null_keys FROM cc
UNION ALL SELECT 'dw_orders', count(*), coalesce(sum(dq_score), 0),
  count(*) FILTER (WHERE order_id_clean IS NULL) FROM co
UNION ALL SELECT 'dw_payments', count(*), coalesce(sum(dq_score), 0),
  count(*) FILTER (WHERE payment_id_clean IS NULL) FROM cp
"""
