"""Random samples of exact size in which equal rows count one by one.

Hashing a row to decide whether it is drawn treats all its copies alike: a row that
recurs a million times is drawn as a whole or missed as a whole.  Here equal rows are
counted first, and what is drawn is how many copies of each enter which sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.runtime import written


DRAWN_AT_ONCE = 1 << 14


def uniform(rows: np.ndarray, draw: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random number in (0, 1] for each row hash and draw."""
    x = rows + (2 * draw.astype(np.uint64) + np.uint64(2 * seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / (1 << 53) + 2.0 ** -54


def draw_copies(rows: np.ndarray, copies: np.ndarray, samples: int, share: float, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Let each copy of each row enter each sample with probability ``share``.

    Yields indexes of rows, the samples that one copy of each enters, and random numbers to
    order them by.  All copies of a row for all samples stand in one line, and the gaps between drawn ones are geometric, so the
    work is in what is drawn, not in how often a row occurs.
    """
    at, left, step = np.full(len(rows), -1, np.int64), np.arange(len(rows)), 0
    while len(left):
        steps = np.arange(step, step + max(1, DRAWN_AT_ONCE // len(left)))  # many at once when few rows are left
        gaps = np.zeros((len(left), len(steps)))
        if share < 1:
            gaps = np.minimum(np.log(uniform(rows[left, None], steps, seed)) / math.log1p(-share), 2.0 ** 48)
        reached = at[left, None] + np.cumsum(1 + gaps.astype(np.int64), axis=1)
        row, column = np.nonzero(reached < (copies[left] * samples)[:, None])
        yield left[row], reached[row, column] % samples, uniform(rows[left[row]], steps[column], seed + 1)
        at[left] = reached[:, -1]
        left, step = left[at[left] < copies[left] * samples], steps[-1] + 1


def draw_samples(df: DataFrame, features: list[str], samples: int, size: int, seed: int = 42) -> tuple[DataFrame, int]:
    """Draw ``samples`` independent samples of ``size`` rows each, or of all rows if there are fewer.

    Returns rows ``sample``, ``u`` (their random order) and ``x`` (the features as an array),
    and the number of rows in a sample.  What is drawn depends on the features and the seed
    only, not on how the rows lie.
    """
    x = F.array(*[F.col(f).cast("double") for f in features])
    distinct = written(df.groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("copies")), "distinct-rows")
    n = distinct.agg(F.sum("copies")).first()[0] or 0
    m = min(size, n)
    hashed = distinct.select(F.xxhash64("x").alias("h"), "copies", "x")
    share = min(1.0, (1.5 * m + 64) / max(n, 1))
    while True:
        def draw(batches: Iterator[pd.DataFrame], share: float = share) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                rows = pdf["h"].to_numpy().view(np.uint64)
                for row, sample, u in draw_copies(rows, pdf["copies"].to_numpy(), samples, share, seed):
                    yield pd.DataFrame({"sample": sample, "u": u, "x": pdf["x"].to_numpy()[row]})

        drawn = written(hashed.mapInPandas(draw, "sample int, u double, x array<double>"), "samples")
        counts = drawn.groupBy("sample").count().collect()
        if share == 1.0 or (len(counts) == samples and min(r["count"] for r in counts) >= m):
            break
        share = min(1.0, share * 2)
    order = Window.partitionBy("sample").orderBy("u", "x")
    return drawn.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= m).drop("_r"), m
