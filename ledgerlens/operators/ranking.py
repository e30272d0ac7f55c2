"""Exact global ranks and tiles without a single-partition window.

``row_number().over(Window.orderBy(...))`` without ``partitionBy`` moves every
row into one task.  Here rows are range-partitioned on the full sort order
(which must be total, so equal keys can still be split between tasks), sorted
inside each partition and numbered by position; a prefix sum over the
per-partition counts (one small row per partition) turns local positions into
global ranks.  The numbered rows are written once, so that counts and positions come
from the same partitions however Spark plans the rest.  Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.runtime import written

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33
LARGE_GROUP = 1_000_000  # rows of one group that one task sorts at most


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                total_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank in ``order`` (a total order) and optionally the row total."""
    n_parts = partitions or _partitions(df)
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = (written(ranged.withColumn("_rk_mid", mid), "ranked")
              .withColumn("_rk_part", F.shiftrightunsigned(F.col("_rk_mid"), _POSITION_BITS))
              .withColumn("_rk_pos", F.col("_rk_mid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    counts = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per partition: a tiny, bounded window.
    prefix = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rk_part",
        F.coalesce(F.sum("_rk_n").over(prefix), F.lit(0)).alias("_rk_off"),
        F.sum("_rk_n").over(Window.partitionBy(F.lit(1))).alias("_rk_total"))
    out = tagged.join(F.broadcast(offsets), "_rk_part")
    out = out.withColumn(name, (F.col("_rk_off") + F.col("_rk_pos") + 1).cast("long"))
    if total_name:
        out = out.withColumn(total_name, F.col("_rk_total").cast("long"))
    return out.drop("_rk_mid", "_rk_part", "_rk_pos", "_rk_off", "_rk_total")


def tile_from_rank(rank: Column, total: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a rank: sizes differ by at most one, lower tiles larger."""
    base = F.floor(total / tiles)
    extra = total - base * tiles
    big = extra * (base + 1)
    in_big = rank <= big
    tile = F.when(in_big, F.floor((rank - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((rank - big - 1) / F.greatest(base, F.lit(1))) + 1)
    return tile.cast("int")


def ntile(df: DataFrame, order: list[Column], tiles: int, name: str) -> DataFrame:
    """Equal-count tiles over the whole frame in ``order`` (which must be total)."""
    ranked = global_rank(df, order, name="_nt_rank", total_name="_nt_total")
    return (ranked.withColumn(name, tile_from_rank(F.col("_nt_rank"), F.col("_nt_total"), tiles))
            .drop("_nt_rank", "_nt_total"))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a rank 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so only those rows move; the final
    numbering runs on the n survivors.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolating linearly at (n - 1) p.

    Aggregates such as ``percentile`` keep every distinct value of a group in
    one buffer, which fails when one group (a house account, a hot key) holds
    a large share of the rows.  Here groups of up to ``LARGE_GROUP`` rows are
    sorted and numbered by one window.  The rows of larger ones are ranked globally
    in (group, value) order, so that each is spread over many range partitions.
    Only the two order statistics around each position are then kept.  NULL
    values and keys are ignored; a group with no values yields no row.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).dropna(subset=[*keys, "_v"])
    # At most one row for every LARGE_GROUP rows of the input.
    large = written(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_GROUP), "large-groups")
    spread = not large.isEmpty()
    small = rows.join(F.broadcast(large), keys, "left_anti") if spread else rows
    group = Window.partitionBy(*keys)
    placed = small.select(*keys, "_v", (F.row_number().over(group.orderBy("_v")) - 1).cast("long").alias("_within"),
                          F.count(F.lit(1)).over(group).alias("_n"))
    out = _order_statistics(placed, keys, probs, names)
    return out.unionByName(_order_statistics(_placed_globally(rows, large, keys), keys, probs, names)) if spread else out


def _placed_globally(rows: DataFrame, large: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the ``large`` groups with their 0-based position: the global rank minus the group's smallest one."""
    tied = rows.join(F.broadcast(large.select(*keys)), keys, "left_semi").withColumn("_tie", F.monotonically_increasing_id())
    ranked = global_rank(tied, [*[F.col(k) for k in keys], F.col("_v"), F.col("_tie")], name="_r")
    bounds = ranked.groupBy(*keys).agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return ranked.join(F.broadcast(bounds), keys).select(*keys, "_v", (F.col("_r") - F.col("_first")).alias("_within"), "_n")


def _order_statistics(placed: DataFrame, keys: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Quantiles from rows with their position ``_within`` a group of ``_n``."""
    within = F.col("_within")
    wanted = None
    aggs = []
    for p, name in zip(probs, names):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        cond = (within == lo) | (within == hi)
        wanted = cond if wanted is None else (wanted | cond)
        aggs += [F.max(F.when(within == lo, F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when(within == hi, F.col("_v"))).alias(f"_{name}_hi"),
                 F.max(h - lo).alias(f"_{name}_frac")]
    picked = placed.where(wanted).groupBy(*keys).agg(*aggs)
    return picked.select(*keys, *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
        for n in names])
