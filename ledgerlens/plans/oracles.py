"""Registry of the independent SQL statements, by the name of the job they restate."""

from ledgerlens.plans import payments_sql as k
from ledgerlens.plans import preparation_sql as e
from ledgerlens.plans import quality_sql as q
from ledgerlens.plans import staging_sql as s

ORACLES: dict[str, str] = {
    "read_staging": s.READ_STAGING_SQL,
    "reconcile_null_keys": s.RECONCILE_NULL_KEYS_SQL,
    "flag_duplicate_payments": s.FLAG_DUPLICATE_PAYMENTS_SQL,
    "flag_order_before_signup": s.FLAG_ORDER_BEFORE_SIGNUP_SQL,
    "validate_customers": q.VALIDATE_CUSTOMERS_SQL,
    "validate_orders": q.VALIDATE_ORDERS_SQL,
    "validate_payments": q.VALIDATE_PAYMENTS_SQL,
    "dq_run_counts": q.DQ_RUN_COUNTS_SQL,
    "dq_severity_summary": q.DQ_SEVERITY_SUMMARY_SQL,
    "dq_headline_rules": q.DQ_HEADLINE_RULES_SQL,
    "dq_critical_records": q.DQ_CRITICAL_RECORDS_SQL,
    "dq_executive_summary": q.DQ_EXECUTIVE_SUMMARY_SQL,
    "dq_issues_by_table": q.DQ_ISSUES_BY_TABLE_SQL,
    "dq_top_rules": q.DQ_TOP_RULES_SQL,
    "dq_severity_share": q.DQ_SEVERITY_SHARE_SQL,
    "dq_worst_customers": q.DQ_WORST_CUSTOMERS_SQL,
    "dq_worst_orders": q.DQ_WORST_ORDERS_SQL,
    "dq_worst_payments": q.DQ_WORST_PAYMENTS_SQL,
    "dq_table_scores": q.DQ_TABLE_SCORES_SQL,
    "cleanse_customers": k.CLEANSE_CUSTOMERS_SQL,
    "cleanse_orders": k.CLEANSE_ORDERS_SQL,
    "cleanse_payments": k.CLEANSE_PAYMENTS_SQL,
    "payment_details": k.PAYMENT_DETAILS_SQL,
    "customer_behavior_summary": k.CUSTOMER_BEHAVIOR_SUMMARY_SQL,
    "behavior_segment_summary": k.BEHAVIOR_SEGMENT_SUMMARY_SQL,
    "delay_distribution": k.DELAY_DISTRIBUTION_SQL,
    "payment_executive_summary": k.PAYMENT_EXECUTIVE_SUMMARY_SQL,
    "top_customers": k.TOP_CUSTOMERS_SQL,
    "risky_customers": k.RISKY_CUSTOMERS_SQL,
    "revenue_quartile_summary": k.REVENUE_QUARTILE_SUMMARY_SQL,
    "monthly_payment_trend": k.MONTHLY_PAYMENT_TREND_SQL,
    "currency_totals": k.CURRENCY_TOTALS_SQL,
    "read_clean_export": e.READ_CLEAN_EXPORT_SQL,
    "merged_payments_build": e.MERGED_PAYMENTS_BUILD_SQL,
    "merge_funnel": e.MERGE_FUNNEL_SQL,
    "customer_coverage": e.CUSTOMER_COVERAGE_SQL,
    "customer_features": e.CUSTOMER_FEATURES_SQL,
    "expand_partial_features": e.EXPAND_PARTIAL_FEATURES_SQL,
    "standardize_features": e.STANDARDIZE_FEATURES_SQL,
    "transaction_risk_features": e.TRANSACTION_RISK_FEATURES_SQL,
    "warehouse_refresh": k.WAREHOUSE_REFRESH_SQL,
}
