"""k-means over many vectors that compares again only those whose nearest centroid may have changed.

A vector's *gap* is how much nearer its centroid is than the second nearest.  When
centroids move, the gap shrinks by at most what its own centroid and the farthest mover
moved.  Each cluster therefore keeps its vectors in a heap by gap, offset by the drift
that the cluster had gathered when the vector was compared: every vector whose key is
below the drift gathered by now has expired, and no other one needs a look.

The heaps are written tables sorted by key, one per round.  A round reads the expired
rows of all earlier tables, where Parquet's statistics skip the rest, compares them with
all centroids and writes them as a new table.  Nothing is rewritten and no vector is
shuffled; only sums by cluster leave the tasks.

Vectors become integers, ``floor(scale * x)``, so that every sum and distance is exact
and the result doesn't depend on how the rows lie.  Rows without a vector, or with
another number of components, or with a null or non-finite one, are left out.
Components are clamped to a bound that keeps squared distances within 64 bits (2**27 for
64 components).  Repeated rows count as often as they occur.  With fewer vectors than
clusters each vector starts one; an empty table gives an empty result.  Only the
identifier and the vector are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.scratch import Scratch, scratch
from ledgerlens.runtime import spread, written

SLACK = 1e-5  # more than the rounding errors of a gap; a vector this close to expiry is compared
COMPARED = 1 << 21  # distances that a task holds at once


def integer_vectors(df: DataFrame, size: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``, the components as integers, of all rows with a whole vector."""
    bound = float(min(isqrt((1 << 60) // size), (1 << 31) - 1))
    x = F.col("vector")
    usable = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable)
            .select("id", F.transform(x, lambda v: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), v * scale))).cast("int")).alias("vector")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances; products go through floats only where those are exact."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    exact = np.float64 if 4 * largest * largest * vectors.shape[1] < 1 << 53 else np.int64
    v, c = vectors.astype(exact), centroids.astype(exact)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def _compare(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Find the nearest centroid of each row (``was`` is its former one) and its key in the heap."""
    schema = T.StructType([rows.schema["id"], rows.schema["vector"], T.StructField("was", T.IntegerType()),
                           T.StructField("cluster", T.IntegerType()), T.StructField("key", T.DoubleType())])
    k, size = centroids.shape

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, COMPARED // k)):
                b = batch.slice(at, max(1, COMPARED // k))
                d = _distances(_matrix(b.column(1), size), centroids)
                nearest = d.argmin(1)
                first = np.sqrt(d[np.arange(len(d)), nearest])
                second = np.sqrt(np.partition(d, 1, axis=1)[:, 1]) if k > 1 else np.inf
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(nearest.astype(np.int32)),
                                                  pa.array(second - first + drift[nearest])], schema.names)

    return rows.select("id", "vector", "was").mapInArrow(compared, schema)


def _moves(rows: DataFrame, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What the rows that changed cluster add to each cluster's sums and counts."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)  # the last column counts
        for batch in batches:
            v = _matrix(batch.column(0), size)
            v = np.hstack([v, np.ones((len(v), 1), v.dtype)])
            was, cluster = batch.column(1).fill_null(-1).to_numpy(), batch.column(2).to_numpy()
            for c in range(k):
                total[c] += v[cluster == c].sum(0, dtype=np.int64) - v[was == c].sum(0, dtype=np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    changed = rows.where("was is null or was <> cluster").select("vector", "was", "cluster")
    total = np.zeros(k * (size + 1), object)
    # One row for each component of a centroid, whatever the number of vectors.
    for r in changed.mapInArrow(summed, "at long, n long").groupBy("at").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect():
        total[r.at] = int(r.n)
    total = total.reshape(k, size + 1)
    return total[:, :-1], total[:, -1]


class _Heaps:
    """The heaps of all clusters: one written table for each round, sorted by key."""

    def __init__(self, s: Scratch, clusters: int):
        self._s, self._folder, self._round, self._schema = s, s.folder("heaps"), 0, None
        self.drift = self._before = np.zeros(clusters)

    def _above(self, drift: np.ndarray):
        return F.col("key") > F.get(F.lit([float(x) + SLACK for x in drift]), F.col("cluster"))

    def _rows(self) -> DataFrame:
        return self._s.spark.read.schema(self._schema).parquet(self._folder)

    def push(self, compared: DataFrame) -> DataFrame:
        """Write compared rows as this round's table; returns them."""
        self._round += 1
        compared.sortWithinPartitions("key").write.option("compression", "zstd").parquet(f"{self._folder}/round={self._round}")
        self._schema = T.StructType([*compared.schema.fields, T.StructField("round", T.IntegerType())])
        return self._rows().where(F.col("round") == self._round)

    def pop(self, moved: np.ndarray) -> DataFrame:
        """The rows that expire when each centroid moves by ``moved``."""
        self._before = self.drift
        others = np.array([np.delete(moved, c).max(initial=0.0) for c in range(len(moved))])
        self.drift = self._before + moved + others
        # The first condition is the one that Parquet can check by its statistics.
        return (self.current(self._before).where(F.col("key") <= float(self.drift.max()) + SLACK).where(~self._above(self.drift))
                .select("id", "vector", F.col("cluster").alias("was")))

    def current(self, drift: np.ndarray | None = None) -> DataFrame:
        """All rows but those popped so far: each vector once."""
        return self._rows().where((F.col("round") == self._round) | self._above(self.drift if drift is None else drift))


def first_vectors(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` vectors picked by a hash of seed and identifier, in the order of the hashes."""
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    return np.array([r.vector for r in vectors.orderBy(by_hash, "vector").limit(k).collect()], np.int64)


def cluster_vectors(df: DataFrame, k: int, rounds: int, size: int, scale: float = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after ``rounds`` rounds of k-means.

    A round assigns all vectors (ties go to the smaller number) and moves each centroid to
    the floor of its vectors' mean; one without vectors stays.  Columns: the identifier,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256`` (of the centroid's
    components joined by commas).
    """
    spark = df.sparkSession
    with scratch(spark, "centroids") as s:
        vectors = s.keep(integer_vectors(spread(df.select(id_col, vector_col)), size, scale, id_col, vector_col))
        centroids = first_vectors(vectors, k, seed).reshape(-1, size)
        heaps = _Heaps(s, len(centroids))
        if len(centroids):
            sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), object)
            expired = vectors.withColumn("was", F.lit(None).cast("int"))
            for _ in range(rounds):
                added, joined = _moves(heaps.push(_compare(expired, centroids, heaps.drift)), *centroids.shape)
                sums, counts = sums + added, counts + joined
                means = np.array([row // n if n else old for row, n, old in zip(sums, counts, centroids)], np.int64)
                moved = np.sqrt(((means - centroids).astype(float) ** 2).sum(1))
                centroids, expired = means, heaps.pop(moved)
            heaps.push(_compare(expired, centroids, heaps.drift))
            assigned = heaps.current()
        else:
            assigned = vectors.withColumn("cluster", F.lit(0))
        placed = written(_with_distance(assigned, centroids), "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {r.cluster: int(r.n) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    # One row for each cluster.
    clusters = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), d) for c, d in enumerate(digests)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _with_distance(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    schema = T.StructType([rows.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            apart = _matrix(b.column(1), centroids.shape[1]) - centroids[b.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array((apart * apart).sum(1))], schema.names)

    return rows.select("id", "vector", "cluster").mapInArrow(measured, schema)
