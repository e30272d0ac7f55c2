"""Best-fit packing of documents into token sequences of fixed capacity.

Only the histogram of piece lengths is planned: it has at most ``capacity`` rows,
however many documents there are.  Best-fit decreasing runs over the counts and places
runs of equal pieces into runs of equal sequences.  The pieces then take their places by
their rank among the pieces of their length.  Each task numbers its own pieces of every
length while it encodes them, and the counts of the tasks before it, one small row for
each task and length, turn these numbers into ranks.  No ids are sorted or shuffled for it.

Null and empty texts hold only the end id.  Repeated rows are packed like any other;
an empty table gives an empty result.  Only the identifier and the text are read.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tokens import encoder
from ledgerlens.runtime import written

class Run(NamedTuple):
    """Pieces ``rank`` to ``last`` of one length, ``each`` per sequence from ``sequence`` on."""

    length: int
    rank: int
    last: int
    sequence: int
    each: int
    offset: int


def plan(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over counts by length.

    Sequences with equal free space are kept as runs (free, first, number).  Placing
    pieces splits at most one run per length, so the plan stays small for any count.
    """
    runs: list[Run] = []
    free: list[tuple[int, int, int]] = []
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(free, (length,))
            if at < len(free):
                space, first, number = free.pop(at)
            else:
                space, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = space // length
            full = min(number, left // each)
            used = full or 1  # else one sequence takes the rest
            each = each if full else left
            runs.append(Run(length, rank, rank + used * each - 1, first, each, capacity - space))
            if used < number:
                insort(free, (space, first + used, number - used))
            if space > each * length:
                insort(free, (space - each * length, first, used))
            left -= used * each
            rank += used * each
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's ids and its end id, cut into pieces of at most ``capacity`` ids.

    Columns: the identifier, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers), and ``_task`` and ``_nth``, which count the pieces of each
    length in each task from 0.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = T.StructType([T.StructField(id_col, rows.schema[0].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("_task", T.IntegerType()), T.StructField("_nth", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e, size, task = encoder(tokenizer), 4 * capacity, TaskContext.get().partitionId()
        met = np.zeros(capacity + 1, np.int64)  # pieces of each length so far
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                b = batch.slice(k, 1000)
                of, starts, ids = [], [], []
                for i, text in enumerate(b.column(1)):
                    all_ids = e.encode(text.as_py()) + end
                    for at in range(0, len(all_ids), size):
                        of.append(i)
                        starts.append(at // 4)
                        ids.append(all_ids[at:at + size])
                start, length = np.array(starts, np.int64), np.array([len(x) // 4 for x in ids], np.int64)
                order = np.argsort(length, kind="stable")
                nth = np.empty(len(ids), np.int64)
                nth[order] = np.arange(len(ids)) - np.searchsorted(length[order], length[order]) + met[length[order]]
                met += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(of)), pa.array((start // capacity).astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(ids, pa.binary()), pa.array(np.full(len(ids), task, np.int32)), pa.array(nth)], schema.names)

    return rows.mapInArrow(encoded, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces from ``token_pieces`` of the same capacity."""
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    counts = written(pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    # At most a few runs for each length up to the capacity, whatever the number of pieces.
    runs = spark.createDataFrame(plan(histogram, capacity), "_length long, _from long, _to long, _sequence long, _each long, _offset long")

    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("_task", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.join(ranks, ["_task", "length"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    place = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_from"), F.col("_to")))
            .select(*[c for c in pieces.columns if c not in ("_task", "_nth")],
                    (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and give each piece its sequence and its place there."""
    return pack(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)
