"""Tables and files that a job writes on the way to its result.

They lie in the folder that the session names in ``spark.checkpoint.dir``, which all
executors share, so work survives the loss of an executor.  What a job no longer
needs is removed when it ends; what its lazy result still reads stays there, like any
Spark checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.runtime import shared_folder, written_to


class Scratch:
    """Tables of one job that go when the job ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self._root, self._n = spark, shared_folder(spark, name), 0

    def folder(self, name: str) -> str:
        """The path of a folder that goes with the job."""
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once; later steps read the written rows."""
        self._n += 1
        return written_to(df, f"{self._root}/{self._n}")

    def remove(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Scratch]:
    """``with scratch(spark, "links") as s: t = s.keep(df)``: ``t`` is gone afterwards."""
    s = Scratch(spark, name)
    try:
        yield s
    finally:
        s.remove()
