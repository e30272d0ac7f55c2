"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import Scratch


def components(edges: DataFrame, s: Scratch) -> DataFrame:
    """``v`` and ``c``, the smallest vertex of its component, for every vertex of edges (``a``, ``b``).

    Every vertex takes the smallest label among its neighbours, then the label of its
    label, until nothing changes; the second step halves the way to go each time.
    """
    both = s.keep(edges.select(F.col("a").alias("v"), F.col("b").alias("w")).union(edges.select("b", "a")).distinct())
    labels = s.keep(both.groupBy("v").agg(F.min("w").alias("c")).select("v", F.least("v", "c").alias("c")))
    while True:
        around = both.join(labels.withColumnRenamed("v", "w"), "w").groupBy("v").agg(F.min("c").alias("m"))
        nearer = labels.join(around, "v").select("v", F.col("c").alias("old"), F.least("c", "m").alias("via"))
        onward = nearer.select(F.col("v").alias("via"), F.col("via").alias("c"))
        stepped = s.keep(nearer.join(onward, "via").select("v", "old", "c"))
        if stepped.where("old <> c").isEmpty():
            return labels
        labels = stepped.select("v", "c")
