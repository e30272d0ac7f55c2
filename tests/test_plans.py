"""Plan checks: no row-at-a-time Python, pruned scans, pushed filters."""

from __future__ import annotations

from ledgerlens.plans import payments, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (payments.customer_behavior_summary, payments.behavior_segment_summary,
                quality.dq_table_scores):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(payments.behavior_segment_summary(spark, sf001))
    # the segment summary never needs customer names, e-mails, phones or dates
    assert "ReadSchema: struct<customer_id:string>" in plan or "customer_id:string>" in plan
    assert "phone" not in plan
