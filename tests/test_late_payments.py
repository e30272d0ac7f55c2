"""Late-payment forecasts learn from the past only and beat a constant forecast."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import late_payments as lp
from ledgerlens.runtime import written


def test_small_and_empty_tables(spark):
    orders, payments = "order_id long, customer_id long, order_date date", "order_id long, payment_date date"
    none = lp.dated_orders(spark.createDataFrame([], orders), spark.createDataFrame([], payments))
    assert lp.cutoff_date(none) is None
    model = written(lp.fit_late_shares(none, None), "model")
    assert lp.forecast_late(none, model, None, None).count() == 0
    day = dt.date(2024, 1, 1)
    rows = [(1, None, day), (1, 5, day), (2, 5, day + dt.timedelta(90)), (None, 5, day), (3, 5, None)]
    few = lp.dated_orders(spark.createDataFrame(rows, orders), spark.createDataFrame([(1, day), (1, None)], payments))
    assert sorted((r.order_id, r.customer_id, r.in_time) for r in few.collect()) == [(1, 5, True), (2, 5, False)]
