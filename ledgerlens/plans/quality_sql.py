"""Independent DuckDB statements of the validation rules and quality reports.

They restate, in plain SQL over the raw staging tables (registered as views
``st_customers``, ``st_orders``, ``st_payments``), what the validation jobs
and the log reports return, so tests can compare both implementations.
Rounding to two decimals is done in integer arithmetic (half up).
"""

_FLAGS_CTE = r"""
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
cf AS (
  SELECT customer_id, full_name, email, phone,
    CAST(customer_id IS NULL OR trim(customer_id) = '' AS INTEGER) AS cust_missing_id,
    CAST(full_name IS NULL OR trim(full_name) = '' AS INTEGER) AS cust_missing_name,
    CAST(email IS NULL OR trim(email) = '' AS INTEGER) AS cust_missing_email,
    CAST(phone IS NULL OR trim(phone) = '' AS INTEGER) AS cust_missing_phone,
    CAST(reg_date IS NULL OR trim(reg_date) = '' AS INTEGER) AS cust_missing_reg_date,
    CAST(coalesce(email IS NOT NULL AND NOT regexp_full_match(email,
         '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS INTEGER) AS cust_invalid_email,
    CAST(coalesce(phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) < 7, false)
         AS INTEGER) AS cust_invalid_phone,
    CAST(coalesce(reg_date IS NOT NULL AND trim(reg_date) NOT IN ('', 'NULL', 'null', 'N/A')
         AND NOT regexp_full_match(substr(reg_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
         AS INTEGER) AS cust_invalid_reg_date
  FROM c),
ofl AS (
  SELECT o.order_id, o.customer_id, o.amount, o.currency,
    CAST(o.order_id IS NULL OR trim(o.order_id) = '' AS INTEGER) AS ord_missing_id,
    CAST(o.customer_id IS NULL OR trim(o.customer_id) = '' AS INTEGER) AS ord_missing_customer_id,
    CAST(o.amount IS NULL OR trim(o.amount) = '' AS INTEGER) AS ord_missing_amount,
    CAST(o.currency IS NULL OR trim(o.currency) = '' AS INTEGER) AS ord_missing_currency,
    CAST(o.order_date IS NULL OR trim(o.order_date) = '' AS INTEGER) AS ord_missing_order_date,
    CAST(o.customer_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM c WHERE c.customer_id = o.customer_id) AS INTEGER) AS ord_invalid_customer,
    CAST(coalesce(o.amount IS NOT NULL AND trim(o.amount) NOT IN ('', 'NULL', 'null', 'N/A', 'unknown')
         AND (length(regexp_replace(o.amount, '[^0-9.\-]', '', 'g')) = 0
              OR upper(trim(o.amount)) IN ('N/A', 'UNKNOWN')), false) AS INTEGER) AS ord_invalid_amount,
    CAST(coalesce(TRY_CAST(regexp_replace(o.amount, '[^0-9.\-]', '', 'g') AS DECIMAL(38, 8)) < 0
         AND coalesce(upper(o.currency), '') <> 'REFUND', false) AS INTEGER) AS ord_negative_not_refund,
    CAST(coalesce(o.currency IS NOT NULL AND upper(o.currency) NOT IN
         ('USD', 'EUR', 'GBP', 'HUF', 'RON', 'REFUND', 'US$', 'EURO', '$', '€'), false)
         AS INTEGER) AS ord_invalid_currency,
    CAST(coalesce(o.order_date IS NOT NULL AND trim(o.order_date) NOT IN ('', 'NULL', 'null', 'N/A')
         AND NOT regexp_full_match(substr(o.order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
         AS INTEGER) AS ord_invalid_order_date
  FROM o),
ofacts AS (
  SELECT order_id,
    min(TRY_CAST(regexp_replace(amount, '[^0-9.\-]', '', 'g') AS DECIMAL(38, 8))) AS min_amount,
    max(CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN substr(order_date, 1, 10) END) AS max_iso
  FROM o WHERE order_id IS NOT NULL GROUP BY order_id),
pfl AS (
  SELECT p.payment_id, p.order_id, p.amount, p.method,
    CAST(p.payment_id IS NULL OR trim(p.payment_id) = '' AS INTEGER) AS pay_missing_id,
    CAST(p.order_id IS NULL OR trim(p.order_id) = '' AS INTEGER) AS pay_missing_order_id,
    CAST(p.amount IS NULL OR trim(p.amount) = '' AS INTEGER) AS pay_missing_amount,
    CAST(p.payment_date IS NULL OR trim(p.payment_date) = '' AS INTEGER) AS pay_missing_payment_date,
    CAST(p.method IS NULL OR trim(p.method) = '' AS INTEGER) AS pay_missing_method,
    CAST(p.order_id IS NOT NULL AND f.order_id IS NULL AS INTEGER) AS pay_invalid_order,
    CAST(coalesce(p.amount IS NOT NULL AND trim(p.amount) NOT IN ('', 'NULL', 'null', 'N/A', 'unknown')
         AND (length(regexp_replace(p.amount, '[^0-9.\-]', '', 'g')) = 0
              OR upper(trim(p.amount)) IN ('N/A', 'UNKNOWN')), false) AS INTEGER) AS pay_invalid_amount,
    CAST(coalesce(TRY_CAST(regexp_replace(p.amount, '[^0-9.\-]', '', 'g') AS DECIMAL(38, 8)) < 0, false)
         AS INTEGER) AS pay_negative_amount,
    CAST(coalesce(TRY_CAST(regexp_replace(p.amount, '[^0-9.\-]', '', 'g') AS DECIMAL(38, 8))
         > f.min_amount, false) AS INTEGER) AS pay_amount_exceeds_order,
    CAST(coalesce(CASE WHEN regexp_full_match(substr(p.payment_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN substr(p.payment_date, 1, 10) END < f.max_iso, false) AS INTEGER) AS pay_date_before_order,
    CAST(coalesce(p.payment_date IS NOT NULL AND trim(p.payment_date) NOT IN ('', 'NULL', 'null', 'N/A')
         AND NOT regexp_full_match(substr(p.payment_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
         AS INTEGER) AS pay_invalid_payment_date,
    CAST(coalesce(p.method IS NOT NULL AND upper(p.method) NOT IN
         ('CARD', 'CREDIT CARD', 'DEBIT CARD', 'PAYPAL', 'BANK TRANSFER', 'WIRE', 'CASH', 'CHECK'), false)
         AS INTEGER) AS pay_invalid_method
  FROM p LEFT JOIN ofacts f ON p.order_id = f.order_id),
vc AS (
  SELECT coalesce(customer_id, 'NULL_ID') AS record_id, cust_missing_id, cust_missing_name,
    cust_missing_email, cust_missing_phone, cust_missing_reg_date, cust_invalid_email,
    cust_invalid_phone, cust_invalid_reg_date, total_issues,
    CASE WHEN cust_missing_id + cust_missing_name + cust_missing_email >= 2 THEN 'CRITICAL'
         WHEN total_issues >= 3 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
    substr('ID:' || coalesce(customer_id, '') || ' | Name:' || coalesce(full_name, '')
           || ' | Email:' || coalesce(email, '') || ' | Phone:' || coalesce(phone, ''), 1, 500)
      AS raw_data_sample
  FROM (SELECT *, cust_missing_id + cust_missing_name + cust_missing_email + cust_missing_phone
               + cust_missing_reg_date + cust_invalid_email + cust_invalid_phone
               + cust_invalid_reg_date AS total_issues FROM cf)
  WHERE total_issues > 0),
vo AS (
  SELECT coalesce(order_id, 'NULL_ID') AS record_id, ord_missing_id, ord_missing_customer_id,
    ord_missing_amount, ord_missing_currency, ord_missing_order_date, ord_invalid_customer,
    ord_invalid_amount, ord_negative_not_refund, ord_invalid_currency, ord_invalid_order_date,
    total_issues,
    CASE WHEN total_issues >= 4 THEN 'CRITICAL' WHEN total_issues >= 2 THEN 'HIGH'
         ELSE 'MEDIUM' END AS severity,
    substr('OrderID:' || coalesce(order_id, '') || ' | CustID:' || coalesce(customer_id, '')
           || ' | Amount:' || coalesce(amount, '') || ' | Currency:' || coalesce(currency, ''), 1, 500)
      AS raw_data_sample
  FROM (SELECT *, ord_missing_id + ord_missing_customer_id + ord_missing_amount + ord_missing_currency
               + ord_missing_order_date + ord_invalid_customer + ord_invalid_amount
               + ord_negative_not_refund + ord_invalid_currency + ord_invalid_order_date
               AS total_issues FROM ofl)
  WHERE total_issues > 0),
vp AS (
  SELECT coalesce(payment_id, 'NULL_ID') AS record_id, pay_missing_id, pay_missing_order_id,
    pay_missing_amount, pay_missing_payment_date, pay_missing_method, pay_invalid_order,
    pay_invalid_amount, pay_negative_amount, pay_amount_exceeds_order, pay_date_before_order,
    pay_invalid_payment_date, pay_invalid_method, total_issues,
    CASE WHEN total_issues >= 4 THEN 'CRITICAL' WHEN total_issues >= 2 THEN 'HIGH'
         ELSE 'MEDIUM' END AS severity,
    substr('PaymentID:' || coalesce(payment_id, '') || ' | OrderID:' || coalesce(order_id, '')
           || ' | Amount:' || coalesce(amount, '') || ' | Method:' || coalesce(method, ''), 1, 500)
      AS raw_data_sample
  FROM (SELECT *, pay_missing_id + pay_missing_order_id + pay_missing_amount
               + pay_missing_payment_date + pay_missing_method + pay_invalid_order
               + pay_invalid_amount + pay_negative_amount + pay_amount_exceeds_order
               + pay_date_before_order + pay_invalid_payment_date AS total_issues FROM pfl)
  WHERE total_issues > 0),
log AS (
  SELECT 'ST_CUSTOMERS' AS source_table, record_id, severity, raw_data_sample, total_issues,
    cust_missing_id, cust_missing_email, cust_invalid_email, cust_missing_phone, cust_invalid_phone,
    0 AS ord_missing_customer_id, 0 AS ord_missing_amount, 0 AS ord_negative_not_refund,
    0 AS ord_invalid_customer, 0 AS ord_invalid_currency, 0 AS pay_amount_exceeds_order,
    0 AS pay_date_before_order, 0 AS pay_invalid_order, 0 AS pay_negative_amount,
    0 AS pay_invalid_method FROM vc
  UNION ALL
  SELECT 'ST_ORDERS', record_id, severity, raw_data_sample, total_issues, 0, 0, 0, 0, 0,
    ord_missing_customer_id, ord_missing_amount, ord_negative_not_refund, ord_invalid_customer,
    ord_invalid_currency, 0, 0, 0, 0, 0 FROM vo
  UNION ALL
  SELECT 'ST_PAYMENTS', record_id, severity, raw_data_sample, total_issues, 0, 0, 0, 0, 0,
    0, 0, 0, 0, 0, pay_amount_exceeds_order, pay_date_before_order, pay_invalid_order,
    pay_negative_amount, pay_invalid_method FROM vp)
"""


def _half_up(num: str, den: str) -> str:
    """num / den rounded half up to two decimals, for non-negative integers."""
    return (f"CAST(CAST(({num}) * 200 + ({den}) AS HUGEINT) // (2 * ({den})) AS DECIMAL(38, 0)) "
            f"/ 100")


VALIDATE_CUSTOMERS_SQL = _FLAGS_CTE + "SELECT * FROM vc"
VALIDATE_ORDERS_SQL = _FLAGS_CTE + "SELECT * FROM vo"
VALIDATE_PAYMENTS_SQL = _FLAGS_CTE + "SELECT * FROM vp"

DQ_RUN_COUNTS_SQL = _FLAGS_CTE + """
SELECT source_table, CAST(count(*) AS BIGINT) AS logged_rows FROM log GROUP BY ROLLUP (source_table)
"""

DQ_SEVERITY_SUMMARY_SQL = _FLAGS_CTE + f"""
SELECT source_table, severity, CAST(count(*) AS BIGINT) AS logged_rows,
  CAST({_half_up('sum(total_issues)', 'count(*)')} AS DECIMAL(10, 2)) AS avg_issues
FROM log GROUP BY source_table, severity
"""

DQ_HEADLINE_RULES_SQL = _FLAGS_CTE + """
SELECT rule, CASE split_part(rule, '_', 1) WHEN 'cust' THEN 'Customer' WHEN 'ord' THEN 'Order'
  ELSE 'Payment' END AS category, CAST(issue_count AS BIGINT) AS issue_count
FROM (
  SELECT 'cust_missing_id' AS rule, sum(cust_missing_id) AS issue_count FROM log
  UNION ALL SELECT 'cust_invalid_email', sum(cust_invalid_email) FROM log
  UNION ALL SELECT 'ord_negative_not_refund', sum(ord_negative_not_refund) FROM log
  UNION ALL SELECT 'ord_invalid_customer', sum(ord_invalid_customer) FROM log
  UNION ALL SELECT 'pay_amount_exceeds_order', sum(pay_amount_exceeds_order) FROM log
  UNION ALL SELECT 'pay_date_before_order', sum(pay_date_before_order) FROM log)
"""

DQ_CRITICAL_RECORDS_SQL = _FLAGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_issues DESC, source_table, record_id, raw_data_sample)
            AS INTEGER) AS rank, source_table, record_id, CAST(total_issues AS INTEGER) AS total_issues,
  raw_data_sample
FROM log WHERE severity = 'CRITICAL'
ORDER BY total_issues DESC, source_table, record_id, raw_data_sample LIMIT 10
"""

DQ_EXECUTIVE_SUMMARY_SQL = _FLAGS_CTE + f"""
SELECT CAST(count(DISTINCT record_id) AS BIGINT) AS distinct_records,
  CAST(count(*) AS BIGINT) AS logged_rows, CAST(sum(total_issues) AS BIGINT) AS total_issues,
  CAST({_half_up('sum(total_issues)', 'count(*)')} AS DECIMAL(10, 2)) AS avg_issues,
  CAST(count(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical,
  CAST(count(*) FILTER (WHERE severity = 'HIGH') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE severity = 'MEDIUM') AS BIGINT) AS medium
FROM log
"""

DQ_ISSUES_BY_TABLE_SQL = _FLAGS_CTE + f"""
SELECT source_table, CAST(count(*) AS BIGINT) AS logged_rows,
  CAST(sum(total_issues) AS BIGINT) AS issue_sum,
  CAST({_half_up('sum(total_issues)', 'count(*)')} AS DECIMAL(10, 2)) AS avg_issues,
  CAST(max(total_issues) AS INTEGER) AS max_issues
FROM log GROUP BY source_table
"""

DQ_TOP_RULES_SQL = _FLAGS_CTE + """
, counts AS (
  SELECT 'cust_missing_id' AS rule, sum(cust_missing_id) AS n FROM log
  UNION ALL SELECT 'cust_invalid_email', sum(cust_invalid_email) FROM log
  UNION ALL SELECT 'cust_missing_email', sum(cust_missing_email) FROM log
  UNION ALL SELECT 'cust_missing_phone', sum(cust_missing_phone) FROM log
  UNION ALL SELECT 'ord_negative_not_refund', sum(ord_negative_not_refund) FROM log
  UNION ALL SELECT 'ord_invalid_customer', sum(ord_invalid_customer) FROM log
  UNION ALL SELECT 'ord_missing_customer_id', sum(ord_missing_customer_id) FROM log
  UNION ALL SELECT 'ord_missing_amount', sum(ord_missing_amount) FROM log
  UNION ALL SELECT 'pay_amount_exceeds_order', sum(pay_amount_exceeds_order) FROM log
  UNION ALL SELECT 'pay_date_before_order', sum(pay_date_before_order) FROM log
  UNION ALL SELECT 'pay_invalid_order', sum(pay_invalid_order) FROM log
  UNION ALL SELECT 'pay_negative_amount', sum(pay_negative_amount) FROM log)
SELECT CAST(row_number() OVER (ORDER BY n DESC, rule) AS INTEGER) AS rank, rule,
  CAST(n AS BIGINT) AS issue_count
FROM counts WHERE n > 0 ORDER BY n DESC, rule LIMIT 10
"""

DQ_SEVERITY_SHARE_SQL = _FLAGS_CTE + f"""
, g AS (SELECT source_table, severity, count(*) AS n FROM log GROUP BY source_table, severity)
SELECT source_table, severity, CAST(n AS BIGINT) AS logged_rows,
  CAST({_half_up('100 * n', 'sum(n) OVER (PARTITION BY source_table)')} AS DECIMAL(10, 2))
    AS pct_of_table
FROM g
"""


def _worst_sql(table: str, cols: list[str]) -> str:
    shown = ", ".join(f"CAST({c} AS INTEGER) AS {c}" for c in cols)
    return _FLAGS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY total_issues DESC, record_id, raw_data_sample) AS INTEGER)
  AS rank, record_id, CAST(total_issues AS INTEGER) AS total_issues, severity, {shown},
  raw_data_sample
FROM log WHERE source_table = '{table}'
ORDER BY total_issues DESC, record_id, raw_data_sample LIMIT 20
"""


DQ_WORST_CUSTOMERS_SQL = _worst_sql("ST_CUSTOMERS", [
    "cust_missing_id", "cust_missing_email", "cust_invalid_email", "cust_missing_phone",
    "cust_invalid_phone"])
DQ_WORST_ORDERS_SQL = _worst_sql("ST_ORDERS", [
    "ord_invalid_customer", "ord_negative_not_refund", "ord_missing_amount", "ord_invalid_currency"])
DQ_WORST_PAYMENTS_SQL = _worst_sql("ST_PAYMENTS", [
    "pay_invalid_order", "pay_amount_exceeds_order", "pay_date_before_order",
    "pay_negative_amount", "pay_invalid_method"])

DQ_TABLE_SCORES_SQL = _FLAGS_CTE + f"""
, totals AS (
  SELECT 'ST_CUSTOMERS' AS source_table, count(*) AS total_rows FROM st_customers
  UNION ALL SELECT 'ST_ORDERS', count(*) FROM st_orders
  UNION ALL SELECT 'ST_PAYMENTS', count(*) FROM st_payments),
faulty AS (SELECT source_table, count(DISTINCT record_id) AS f FROM log GROUP BY source_table)
SELECT t.source_table, CAST(t.total_rows AS BIGINT) AS total_rows,
  CAST(coalesce(f.f, 0) AS BIGINT) AS faulty_records,
  CAST(t.total_rows - coalesce(f.f, 0) AS BIGINT) AS clean_rows,
  CASE WHEN t.total_rows > 0 THEN CAST(
    {_half_up('t.total_rows - coalesce(f.f, 0)', 't.total_rows').replace('* 200', '* 20000')}
    AS DECIMAL(10, 2)) END AS quality_score
FROM totals t LEFT JOIN faulty f USING (source_table)
"""
