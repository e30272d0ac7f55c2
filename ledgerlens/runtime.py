"""Where jobs keep their tables and checkpoints.

Jobs that write tables resolve one warehouse folder per session: the
``spark.ledgerlens.warehouse.dir`` setting if present, else a ``ledgerlens`` folder
under Spark's own ``spark.sql.warehouse.dir``.  Rows that several steps must see alike are written once
to the folder named by ``spark.checkpoint.dir``; a checkpoint folder is only chosen here
when the session has none.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.ledgerlens.warehouse.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writing = Lock()
_writers: WeakKeyDictionary[SparkSession, int] = WeakKeyDictionary()
_before: WeakKeyDictionary[SparkSession, str | None] = WeakKeyDictionary()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return posixpath.join(base.rstrip("/"), "ledgerlens")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Path of one warehouse table."""
    return posixpath.join((root or warehouse_dir(spark)).rstrip("/"), name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or table_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for files of one run, below the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return posixpath.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with ``shared_folder``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query in this block as soon as the query ends.

    Otherwise they fill the executors' disks until the driver happens to collect garbage.
    """
    with _writing:
        if not _writers.get(spark):
            _before[spark] = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        _writers[spark] = _writers.get(spark, 0) + 1
    try:
        yield
    finally:
        with _writing:
            _writers[spark] -= 1
            if not _writers[spark]:  # the last of the threads that write at a time
                before = _before.pop(spark)
                if before is None:
                    spark.conf.unset(SHUFFLE_CLEANUP_CONF)
                else:
                    spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def written_to(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a Parquet table and read it back; its shuffle files go."""
    spark = df.sparkSession
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back."""
    return written_to(df, shared_folder(df.sparkSession, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir.rstrip("/"), f"{name}.parquet"))


def extended_schema(df: DataFrame, name: str, type_: str = "double") -> T.StructType:
    """A copy of ``df``'s schema with one more nullable column (the original is left alone)."""
    extra = T.StructField(name, T._parse_datatype_string(type_), True)
    return T.StructType(list(df.schema.fields) + [extra])


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarse input over the cluster's cores before CPU-heavy work.

    A large table arrives in many file splits and is left alone.  A small one
    stored as a single file is read by one task; when that would leave most
    cores idle, the rows are dealt round-robin to one partition per core
    (a cheap shuffle, since the input is small).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
