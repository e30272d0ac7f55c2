"""Independent DuckDB statements of the staging reads and key reconciliation.

The raw tables are registered as views under their own names.
"""

READ_STAGING_SQL = """
SELECT nullif(customer_id, '') AS customer_id, nullif(full_name, '') AS full_name,
  nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(reg_date, '') AS reg_date
FROM st_customers
"""

PROFILE_MISSING_SQL = """
WITH c AS (
  SELECT nullif(customer_id, '') AS customer_id, nullif(full_name, '') AS full_name,
    nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(reg_date, '') AS reg_date
  FROM st_customers),
l AS (
  SELECT 'customer_id' AS column_name, customer_id AS v FROM c
  UNION ALL SELECT 'full_name', full_name FROM c
  UNION ALL SELECT 'email', email FROM c
  UNION ALL SELECT 'phone', phone FROM c
  UNION ALL SELECT 'reg_date', reg_date FROM c)
SELECT column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(v) AS BIGINT) AS non_null,
  CAST(count(*) - count(v) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE v IN ('null', 'NULL', '(null)', '0', 'N/A')) AS BIGINT)
    AS placeholder_count
FROM l GROUP BY column_name
"""

RECONCILE_NULL_KEYS_SQL = """
WITH o AS (
  SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
    nullif(order_date, '') AS order_date, nullif(amount, '') AS amount,
    nullif(currency, '') AS currency
  FROM st_orders),
d AS (
  SELECT *, row_number() OVER (PARTITION BY trim(order_id)
    ORDER BY order_date NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST,
             amount NULLS LAST, currency NULLS LAST) AS rn
  FROM o)
SELECT 'raw_order_customer' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT)
  AS null_rows FROM o
UNION ALL
SELECT 'clean_order_customer', CAST(count(*) FILTER (WHERE TRY_CAST(nullif(regexp_replace(
  customer_id, '[^0-9]', '', 'g'), '') AS BIGINT) IS NULL) AS BIGINT) FROM d WHERE rn = 1
UNION ALL
SELECT 'raw_payment_order', CAST(count(*) FILTER (WHERE nullif(order_id, '') IS NULL) AS BIGINT)
  FROM st_payments
"""

FLAG_DUPLICATE_PAYMENTS_SQL = """
WITH p AS (
  SELECT nullif(payment_id, '') AS payment_id, nullif(order_id, '') AS order_id,
    nullif(payment_date, '') AS payment_date, nullif(amount, '') AS amount
  FROM st_payments),
g AS (
  SELECT order_id, amount, payment_date, count(*) AS n FROM p
  WHERE order_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1)
SELECT coalesce(p.payment_id, 'NULL_ID') AS record_id, p.order_id, p.amount, p.payment_date,
  CAST(g.n AS BIGINT) AS group_rows
FROM p JOIN g USING (order_id, amount, payment_date)
"""

FLAG_ORDER_BEFORE_SIGNUP_SQL = """
WITH c AS (SELECT nullif(customer_id, '') AS customer_id, nullif(reg_date, '') AS reg_date
           FROM st_customers),
o AS (SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
             nullif(order_date, '') AS order_date FROM st_orders),
f AS (SELECT customer_id, min(CASE WHEN regexp_full_match(substr(reg_date, 1, 10),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(reg_date, 1, 10) END) AS first_reg_prefix
      FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id),
op AS (SELECT coalesce(order_id, 'NULL_ID') AS record_id, customer_id,
        CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN substr(order_date, 1, 10) END AS order_date_prefix FROM o)
SELECT op.record_id, op.customer_id, op.order_date_prefix, f.first_reg_prefix
FROM op JOIN f ON op.customer_id = f.customer_id
WHERE op.order_date_prefix < f.first_reg_prefix
"""


def _values(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, nullif({c}, '') AS value FROM {table}"
        for c in cols)


PROFILING_RUN_SQL = f"""
WITH vals AS (
  {_values('st_customers', ['customer_id', 'full_name', 'email', 'phone', 'reg_date'])}
  UNION ALL {_values('st_orders', ['order_id', 'customer_id', 'order_date', 'amount', 'currency'])}
  UNION ALL {_values('st_payments', ['payment_id', 'order_id', 'payment_date', 'amount', 'method'])}),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM vals WHERE value IS NOT NULL
            GROUP BY ALL),
m AS (SELECT c.entry_id, v.value, v.n FROM profile_catalog c
      JOIN counted v ON v.table_name = c.table_name AND v.column_name = c.column_name
      WHERE regexp_matches(v.value, c.regex)),
s AS (SELECT entry_id, sum(n) AS form, count(*) FILTER (WHERE n > 1) AS dups, min(value) AS lo,
        max(value) AS hi FROM m GROUP BY entry_id),
totals AS (SELECT 'st_customers' AS table_name, count(*) AS total FROM st_customers
           UNION ALL SELECT 'st_orders', count(*) FROM st_orders
           UNION ALL SELECT 'st_payments', count(*) FROM st_payments),
r AS (SELECT c.*, t.total, coalesce(s.form, 0) AS form, coalesce(s.dups, 0) AS dups,
        CASE WHEN regexp_full_match(s.lo, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
             THEN CAST(s.lo AS DOUBLE) END AS lo_num,
        CASE WHEN regexp_full_match(s.hi, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
             THEN CAST(s.hi AS DOUBLE) END AS hi_num
      FROM profile_catalog c LEFT JOIN totals t USING (table_name) LEFT JOIN s USING (entry_id))
SELECT CAST(entry_id AS BIGINT) AS entry_id, table_name, column_name, input_form, regex, normalized_form,
  CAST(total AS BIGINT) AS no_records, CAST(form AS BIGINT) AS no_records_form,
  CASE WHEN total > 0 THEN form / total END AS percentage, CAST(dups AS BIGINT) AS duplicates,
  CASE WHEN lo_num IS NOT NULL AND hi_num IS NOT NULL THEN lo_num END AS min_value,
  CASE WHEN lo_num IS NOT NULL AND hi_num IS NOT NULL THEN hi_num END AS max_value
FROM r
"""
