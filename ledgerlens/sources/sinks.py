"""Table sinks.

Each run writes a table to a new folder below the table's path.  The folder counts once
Spark has marked it complete, and readers take the latest complete one, so a stopped run
leaves the table as it was and frames that read an earlier run stay readable.  Folders
of earlier runs are left for the owner of the warehouse to remove.

A stream adds numbered batches to a run, each in a folder of its own.  A batch that is
written again after a failure takes the place of its first attempt, so it counts once.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def latest_run(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest complete run of the table at ``path``; None when there is none."""
    store, folder = _folder(spark, path)
    if not store.exists(folder):
        return None
    names = sorted((f.getPath().getName() for f in store.listStatus(folder) if f.isDirectory()), reverse=True)
    return next((run for n in names if n.startswith("run-")
                 and store.exists(_folder(spark, posixpath.join(run := posixpath.join(path, n), "_SUCCESS"))[1])), None)


def _batches_folder(run: str) -> str:
    path, name = posixpath.split(run)
    return posixpath.join(path, f"added-{name}")


def added_batches(spark: SparkSession, run: str) -> list[str]:
    """Folders of the complete batches added to a run."""
    store, folder = _folder(spark, _batches_folder(run))
    if not store.exists(folder):
        return []
    names = sorted(f.getPath().getName() for f in store.listStatus(folder))
    batches = [posixpath.join(_batches_folder(run), n) for n in names]
    return [b for b in batches if store.exists(_folder(spark, posixpath.join(b, "_SUCCESS"))[1])]


def add_batch(df: DataFrame, run: str, number: int) -> None:
    """Add ``df`` to a run as its batch of that number; a batch written before is replaced."""
    df.write.mode("overwrite").parquet(posixpath.join(_batches_folder(run), f"batch-{number:012d}"))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its latest complete run wrote it, with the batches added since."""
    run = latest_run(spark, path)
    if run is None:
        raise FileNotFoundError(f"no run has written {path}")
    table, batches = spark.read.parquet(run), added_batches(spark, run)
    return table.unionByName(spark.read.parquet(*batches)) if batches else table


def new_run(path: str) -> str:
    """Folder for a new run of the table at ``path``; later runs sort after earlier ones."""
    return posixpath.join(path, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def refresh_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Make ``df`` the content of the Parquet table at ``path``; return the rows read back."""
    spark = df.sparkSession
    run = new_run(path)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(run)
    store, _ = _folder(spark, run)
    if not any(f.isDirectory() or f.getPath().getName().startswith("part-") for f in store.listStatus(_folder(spark, run)[1])):
        # Without rows a partitioned table has no files; one empty file keeps its columns.
        df.limit(0).coalesce(1).write.mode("append").parquet(run)
    return spark.read.schema(df.schema).parquet(run).count()


#: Spaces, quotes and line breaks inside values come back as they were.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> int:
    """Replace the header CSV folder at ``path`` with ``df``; return the rows read back."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv_export(df.sparkSession, path, df).count()


def read_csv_export(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a header CSV folder, with the schema of ``like`` when given."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.csv(path)
