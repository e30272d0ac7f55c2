"""Model properties on planted data built in the test."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlens.operators.features import FEATURES
from ledgerlens.plans.modeling import score_transactions

EIGHT = [f"f{i}" for i in range(8)]


@pytest.fixture(scope="module")
def blobs(spark):
    """Four well-separated seeded blobs in 17 dimensions."""
    rng = np.random.default_rng(7)
    rows = []
    for c in range(4):
        centre = np.zeros(17)
        centre[c * 4] = 12.0
        for i in range(60):
            x = centre + rng.normal(0, 0.5, 17)
            rows.append((c * 1000 + i, c, *map(float, x)))
    schema = "customer_id long, truth int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def outliers(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(0, 1, (300, 8))
    x[:6] += 12.0
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                                 "customer_id long, " + ", ".join(f"{f} double" for f in EIGHT))


def test_transactions_are_merged_once(spark):
    merged = spark.range(40).selectExpr("id AS payment_id", "id % 7 AS customer_id", "id AS order_id", "CAST(id * id AS decimal(12,2)) AS amount",
                                        "date_add(DATE'2024-01-01', CAST(id * 3 AS int)) AS payment_date", "DATE'2024-01-01' AS order_date", "'card' AS method")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            read.add(len(pdf))
            yield pdf

    scored = score_transactions(merged.mapInPandas(count, merged.schema)).collect()
    assert len(scored) == 40 and read.value == 40
