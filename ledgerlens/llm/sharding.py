"""Shards of nearly equal bytes by histogram sort.

Rows are sorted by a 64-bit key that mixes a seed with the row's number, which deals
sources, hot identifiers and repeated texts evenly.  The boundaries between shards come
from exact counts: each round adds up the bytes in the cells of a grid over the key
space, finds the cell where each boundary lies, and lays a finer grid over those cells
only.  Rows move once, when all boundaries are known.

A row larger than a hundredth of a shard could spoil a boundary.  There are at most a
hundred of them per shard; they are placed first, largest first into the emptiest shard,
and the boundaries are set for what is left.

Null texts count as empty.  Repeated rows are dealt like any other.  An empty table
gives an empty result.  Columns other than the text are carried along.
"""

from __future__ import annotations

from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.runtime import written

TOLERANCE = 0.001   # how far a boundary may be off, as a share of a shard
LARGE_SHARE = 0.01  # larger rows, as a share of a shard, are placed one by one
KEY_BITS = 60
GRID_BITS = 12
SORT_BYTES = 8 << 20  # about as many bytes are put in order by one task


def deal_large(sizes: list[tuple[int, int]], shards: int, total: int) -> tuple[dict[int, int], list[float]]:
    """Shards of large rows, given as (size, key), and the bytes that each shard still lacks."""
    heap = [(0, i) for i in range(shards)]
    of, held = {}, [0] * shards
    for size, key in sorted(sizes, reverse=True):
        filled, i = heap[0]
        heapreplace(heap, (filled + size, i))
        of[key], held[i] = i, filled + size
    rest, level = total - sum(held), 0.0
    for n, h in enumerate(ordered := sorted(held), 1):  # pour the rest in, as water over steps
        level = (rest + sum(ordered[:n])) / n
        if n == shards or level <= ordered[n]:
            break
    return of, [max(0.0, level - h) for h in held]


def find_splitters(rows: DataFrame, wanted: list[float]) -> list[int]:
    """Keys that begin shards 1, 2, ... when shard i is to hold ``wanted[i]`` bytes.

    ``rows`` has ``_key`` and ``_size``.  Every boundary is within ``TOLERANCE`` of a
    shard's mean bytes, or as near as single rows allow.
    """
    allowed = TOLERANCE * sum(wanted) / len(wanted)
    found = [0] * (len(wanted) - 1)
    # Of each open boundary: the bytes before it, its cell so far and the bytes before that cell.
    searched = {i: (t, 0, 0) for i, t in enumerate(accumulate(wanted[:-1]))}
    width, inside = KEY_BITS, rows
    while searched:
        shift = max(0, width - GRID_BITS)
        cells: dict[int, list[tuple[int, int]]] = {}
        for c, b in sorted(map(tuple, inside.groupBy(F.shiftright("_key", shift)).agg(F.sum("_size")).collect())):
            cells.setdefault(c >> (width - shift), []).append((c, b))
        narrower = {}
        for i, (target, parent, below) in searched.items():
            cell, held = 0, 0
            for cell, held in cells.get(parent, []):
                if below + held >= target:
                    break
                below += held
            before, behind = target - below, below + held - target
            if min(abs(before), abs(behind)) <= allowed or shift == 0:
                found[i] = (cell if abs(before) <= abs(behind) else cell + 1) << shift
            else:
                narrower[i] = target, cell, below
        searched, width = narrower, shift
        inside = rows.where(F.shiftright("_key", shift).isin([cell for _, cell, _ in searched.values()]))
    return found


def _shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The shard of a key, by halving the list of splitters."""
    if not splitters:
        return F.lit(first)
    half = len(splitters) // 2
    return F.when(key < splitters[half], _shard_of(key, splitters[:half], first)).otherwise(
        _shard_of(key, splitters[half + 1:], first + half + 1))


def shard_by_bytes(docs: DataFrame, shards: int, text_col: str = "text", row_bytes: int = 8, seed: int = 0) -> DataFrame:
    """Add ``size`` (UTF-8 bytes and ``row_bytes``), ``shard`` and ``slot`` (place in the shard, from 0)."""
    size = F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long") + row_bytes
    key = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), 64 - KEY_BITS)
    rows = written(docs.withColumns({"_size": size, "_key": key}), "shard-rows")
    total = rows.agg(F.sum("_size")).first()[0] or 0
    is_large = F.col("_size") > LARGE_SHARE * total / shards
    own, wanted = deal_large([tuple(r) for r in rows.where(is_large).select("_size", "_key").collect()], shards, total)
    splitters = find_splitters(rows.where(~is_large), wanted)

    # A shard is put in order in several parts of its key range; counts place each part.
    parts = 1 + total // SORT_BYTES
    large = docs.sparkSession.createDataFrame(list(own.items()), "_key long, _own int")
    placed = rows.join(F.broadcast(large), "_key", "left").withColumns({
        "_shard": F.coalesce("_own", _shard_of(F.col("_key"), splitters)),
        "_part": F.floor(F.col("_key") / F.lit(float(1 << KEY_BITS)) * parts)})
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_shard", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_part = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_key"))
    return placed.join(starts, ["_shard", "_part"]).select(
        *docs.columns, F.col("_size").alias("size"), F.col("_shard").alias("shard"),
        (F.col("_start") + in_part - 1).cast("long").alias("slot"))
