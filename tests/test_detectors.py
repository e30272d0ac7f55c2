"""Samples and detectors against exact fits on small data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import sampling

NAMES = [f"f{i}" for i in range(8)]
SCHEMA = "customer_id long, " + ", ".join(f"{f} double" for f in NAMES)


def frame(spark, x):
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], SCHEMA).repartition(4)


def test_samples_hold_copies_in_proportion(spark):
    df = spark.range(20_000).select(F.when(F.col("id") < 8000, 0).otherwise(F.col("id")).alias("v"))
    drawn, m = sampling.draw_samples(df, ["v"], 100, 256)
    rows = drawn.withColumn("v", F.col("x")[0]).groupBy("sample").agg(F.count("v").alias("n"), F.count_if(F.col("v") == 0).alias("hot")).collect()
    assert m == 256 and len(rows) == 100 and all(r.n == 256 for r in rows)
    hot = [r.hot for r in rows]
    # 40 % of the rows are equal: binomial with mean 102 and deviation 8 in each sample.
    assert abs(np.mean(hot) - 102.4) < 4 and 4 < np.std(hot) < 12
    again, _ = sampling.draw_samples(df.repartition(7), ["v"], 100, 256)
    assert drawn.exceptAll(again).isEmpty()
    few, m = sampling.draw_samples(df.limit(5), ["v"], 3, 256)
    assert m == 5 and few.count() == 15


def exact_one_class(x: np.ndarray, nu: float, gamma: float) -> np.ndarray:
    """Decision values of the exact dual problem, solved two variables at a time."""
    k = np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(-1))
    n = len(x)
    top = 1 / (nu * n)
    alpha = np.zeros(n)
    alpha[:int(nu * n)] = top
    slope = k @ alpha
    for _ in range(200_000):
        up, down = np.where(alpha < top - 1e-15, slope, np.inf).argmin(), np.where(alpha > 1e-15, slope, -np.inf).argmax()
        if slope[down] - slope[up] < 1e-6:
            break
        move = min((slope[down] - slope[up]) / max(2 - 2 * k[up, down], 1e-12), top - alpha[up], alpha[down])
        alpha[up] += move
        alpha[down] -= move
        slope += move * (k[up] - k[down])
    return slope - np.quantile(slope, nu)
