"""Passages of 50 words or more that several documents share, exactly or nearly.

For each of several hash functions over shingles of five words, the Cartesian tree of a
text's hashes gives its compact windows: stretches in which one shingle, the pivot, has
the smallest hash of every passage around it.  A passage shared by two texts has the same
pivot in both.  Pivots are joined by their hash together with the smallest hash in the
23 shingles before them, or after them, one of which lies inside the passage; a phrase
that many texts use in passing therefore doesn't bring them together.

Each window is compared with one leader of its group, never with all others, and
verified on the shingles around the pivot: of 46 in a row in either text, 41 must occur
in the other, as for a similarity of 0.8.

A leader may have no more than a common phrase of the passage.  Groups with windows that
don't match their leader are therefore split: by every stretch of 46 shingles around the
pivot, so that all who share an exact passage meet in a group of their own, and by single
shingles there, for passages with changed words: one in eight of all pairs of a pivot and
a shingle, the same ones in every text.  Each part has its own leader.

Repeats inside one document don't count.  Null texts count as empty, and texts of fewer
than 50 words share nothing.  Rows with the same identifier and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.scratch import Scratch, scratch, unused_name
from ledgerlens.llm.words import hash_words, mixed, text_slices
from ledgerlens.runtime import written

SHINGLE, PASSAGE = 5, 50           # words
SPAN = PASSAGE - SHINGLE + 1       # shingles in the shortest passage
SIDE = SPAN // 2
SHARED = 41                        # of SPAN shingles, for a similarity of 0.8
HASHES = 3                         # 97 % of 50-word passages with one changed word get a common key
SINGLES = np.uint64((1 << 61) - 1)  # the highest hash of a pivot and a shingle that splits groups: one in eight
_PLACE = np.uint64((1 << 24) - 1)  # low bits of a hash that give way to its place
_BASE = 0x9E3779B97F4A7C15
_UP = np.array([pow(_BASE, i, 1 << 64) for i in range(2 * SPAN - 1)], np.uint64)
_DOWN = np.array([pow(_BASE, -i, 1 << 64) for i in range(SPAN)], np.uint64)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all full shingles, the text of each and the first shingle of each text."""
    words, _, _, first = hash_words(texts)
    counts = np.maximum(np.diff(first) - SHINGLE + 1, 0)
    of = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    at = np.arange(len(of)) - begins[of] + first[:-1][of]
    total = np.zeros(len(of), np.uint64)
    for i in range(SHINGLE):
        total = mixed(total + words[at + i])
    return total, of, np.append(begins, len(of))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each place on; the last ones see fewer."""
    size = 1
    values = values.copy()
    while size < width:
        step = min(size, width - size)
        if len(values) > step:
            values[:-step] = np.minimum(values[:-step], values[step:])
        size += step
    return values


def compact_windows(hashes: np.ndarray, of: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pivot, first and last shingle of every compact window of at least ``SPAN`` shingles.

    Only the smallest hash of some stretch of ``SPAN`` can be such a pivot, and so can the
    smaller hashes that bound its window; the tree is built over these alone.
    """
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    full = first[1:][of] - np.arange(len(hashes)) >= SPAN
    pivots = np.unique(_least(ranked, SPAN)[full] & _PLACE).astype(np.int64)
    begin, end = first[:-1][of[pivots]], first[1:][of[pivots]] - 1
    open_windows: list[int] = []
    order, texts = ranked[pivots].tolist(), of[pivots].tolist()
    places = pivots.tolist()
    for i, value in enumerate(order):
        while open_windows and (texts[open_windows[-1]] != texts[i] or order[open_windows[-1]] > value):
            j = open_windows.pop()
            if texts[j] == texts[i]:
                end[j] = places[i] - 1
        if open_windows:
            begin[i] = places[open_windows[-1]] + 1
        open_windows.append(i)
    return pivots, begin, end


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group key, text and pivot (shingle of the text) for each side of each compact window."""
    values, of, first = shingles(texts)
    out = []
    beside = mixed(values, 77)
    nearby = _least(beside, SIDE)
    for k in range(HASHES):
        hashes = mixed(values, k)
        pivots, begin, end = compact_windows(hashes, of, first)
        for side, (has, start) in enumerate(((pivots - begin >= SIDE, pivots - SIDE), (end - pivots >= SIDE, pivots + 1))):
            p = pivots[has]
            out.append((mixed(mixed(hashes[p], side) + nearby[start[has]]), of[p], p - first[of[p]]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).cast("long").alias("id"), text.alias("text"))


def _shared_pivots(rows: DataFrame, s: Scratch) -> DataFrame:
    """Pairs of documents (``row``, ``lead``) with the pivots (``p``, ``q``) that they share, and if ``more`` windows do."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_slices(batch, 1):
                key, of, pivot = _keys(b.column(1))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), b.column(0).take(pa.array(of)),
                                                  pa.array(pivot.astype(np.int32))], ["key", "row", "p"])

    windows = rows.select("row", "text").mapInArrow(keys, "key long, row long, p int")
    return s.keep(_led(windows, _leaders(windows)))


def _leaders(windows: DataFrame) -> DataFrame:
    leaders = windows.groupBy("key").agg(F.min(F.struct("row", "p")).alias("at"), F.max("row").alias("other"), F.count(F.lit(1)).alias("n"))
    return leaders.where("at.row <> other").select("key", F.col("at.row").alias("lead"), F.col("at.p").alias("q"), (F.col("n") > 2).cast("int").alias("more"))


def _led(windows: DataFrame, leaders: DataFrame) -> DataFrame:
    return windows.join(leaders, "key").where("row <> lead").groupBy("row", "lead").agg(
        F.collect_set(F.struct("p", "q", "more")).alias("pivots"))


def split_keys(a: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of the stretches and shingles around pivots of a text, and a pivot for each.

    A pivot stands for all places of its shingle.
    """
    places = np.flatnonzero(np.isin(a, a[pivots]))
    keys, at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for k in range(0, len(places), 4096):
        p = places[k:k + 4096, None]
        x = p + np.arange(-SPAN + 1, SPAN)
        inside = (x >= 0) & (x < len(a))
        values = a[np.clip(x, 0, len(a) - 1)].astype(np.uint64)
        sums = np.cumsum(np.pad(mixed(values) * _UP, ((0, 0), (1, 0))), 1, np.uint64)
        stretches = mixed((sums[:, SPAN:] - sums[:, :-SPAN]) * _DOWN, 1)
        single = mixed(values ^ (a[p].astype(np.uint64) << np.uint64(32)), 2)
        new = np.concatenate([stretches, single], 1)
        has = np.concatenate([inside[:, :SPAN] & inside[:, SPAN - 1:], inside & (values != a[p]) & (single <= SINGLES)], 1)
        keys, first = np.unique(np.concatenate([keys, new[has]]), return_index=True)
        at = np.concatenate([at, np.broadcast_to(p, new.shape)[has]])[first]
    return keys, at


def _split(pairs: DataFrame, compared: DataFrame, known: DataFrame, s: Scratch) -> DataFrame:
    """Pairs like those of ``_shared_pivots`` from the parts of groups in which a window failed."""
    failed = compared.where("begin is null").select("lead", "q").distinct()
    members = pairs.select("row", "lead", F.explode("pivots").alias("at")).select("row", "lead", "at.p", "at.q").join(failed, ["lead", "q"])
    wanted = members.select("row", "p").union(failed.select("lead", "q")).groupBy("row").agg(F.collect_set("p").alias("ps"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                key, p = split_keys(np.frombuffer(batch.column(1)[i].as_py(), np.uint32), batch.column(2)[i].values.to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(key), batch.column(0)[i].as_py())),
                                                  pa.array(p.astype(np.int32))], ["key", "row", "p"])

    parts = s.keep(known.join(wanted, "row").select("row", "s", "ps").mapInArrow(keys, "key long, row long, p int"))
    return s.keep(_led(parts, _leaders(parts)).join(pairs.withColumnRenamed("pivots", "before"), ["row", "lead"], "left").select(
        "row", "lead", F.array_except("pivots", F.coalesce("before", F.array().cast(pairs.schema["pivots"].dataType))).alias("pivots")).where(
        F.size("pivots") > 0))


def _verified(a: np.ndarray, b: np.ndarray, pivots: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Word ranges of ``a`` in passages around pivots that ``b`` has too, and the pivots without one."""
    p, q = pivots[:, :1], pivots[:, 1:2]
    around = np.arange(-SPAN + 1, SPAN)
    x, y = p + around, q + around
    inside = (x >= 0) & (x < len(a)) & (y >= 0) & (y < len(b))
    left, right = a[np.clip(x, 0, len(a) - 1)], b[np.clip(y, 0, len(b) - 1)]

    def in_span(hits: np.ndarray) -> np.ndarray:
        """Of each run of SPAN shingles, how many are hits."""
        sums = np.cumsum(np.pad(hits, ((0, 0), (1, 0))), 1)
        return sums[:, SPAN:] - sums[:, :-SPAN]

    whole = in_span(inside) == SPAN
    good = whole & (in_span(inside & (left == right)) >= SHARED)
    for i in np.flatnonzero(whole.any(1) & ~good.any(1)):  # words put in or left out shift the rest
        m, n = left[i][inside[i]], right[i][inside[i]]
        both = np.stack([np.isin(left[i], n), np.isin(right[i], m)]) & inside[i]
        good[i] = whole[i] & (in_span(both).min(0) >= SHARED)
    row, start = np.nonzero(good)
    begins = np.unique(p[row, 0] - SPAN + 1 + start)
    failed = pivots[~good.any(1)]
    if not len(begins):
        return [], failed
    cuts = np.flatnonzero(np.diff(begins) > PASSAGE)
    return list(zip(begins[np.append(0, cuts + 1)].tolist(), (begins[np.append(cuts, -1)] + PASSAGE).tolist())), failed


def _repeats(rows: DataFrame, s: Scratch) -> DataFrame:
    """``row``, ``id``, ``lead_id``, ``begin``, ``end``: words of a document that the leading one has too."""
    pairs = _shared_pivots(rows, s)
    involved = pairs.select("row").union(pairs.select("lead")).distinct()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_slices(batch, 2):
                values, _, first = shingles(b.column(2))
                small = (values >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(
                    [small[i:j].tobytes() for i, j in zip(first, first[1:])], pa.binary())], ["row", "id", "s"])

    known = s.keep(rows.join(involved, "row").mapInArrow(hashed, "row long, id long, s binary").dropDuplicates(["row"]))
    compared = s.keep(_compared(pairs, known))
    again = _compared(_split(pairs, compared, known, s), known)
    return compared.union(again).where("begin is not null").select("row", "id", "lead_id", "begin", "end")


def _compared(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Word ranges that pairs share; a row without a range for each leader's pivot ``q`` that one of several windows failed against."""
    joined = pairs.join(known.select("row", "id", F.col("s").alias("a")), "row").join(
        known.select(F.col("row").alias("lead"), F.col("id").alias("lead_id"), F.col("s").alias("b")), "lead")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                row, who, lead, lead_id, a, b, pivots = (batch.column(c)[i] for c in range(7))
                pq = np.stack([pivots.values.field(k).to_numpy() for k in range(3)], 1).astype(np.int64)
                spans, failed = _verified(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32), pq)
                pair = row.as_py(), who.as_py(), lead.as_py(), lead_id.as_py()
                out += [(*pair, None, *span) for span in spans] + [(*pair, q, None, None) for q in np.unique(failed[failed[:, 2] > 0, 1]).tolist()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 4 else pa.int64()) for k, c in enumerate(zip(*out))],
                                                 ["row", "id", "lead", "lead_id", "q", "begin", "end"])

    return joined.select("row", "id", "lead", "lead_id", "a", "b", "pivots").mapInArrow(
        verify, "row long, id long, lead long, lead_id long, q int, begin long, end long")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of a document that another one leads: identifiers and word range.

    ``first_<id>`` is the document that keeps the passage when repeats are cut.
    """
    with scratch(docs.sparkSession, "passages") as s:
        return written(_repeats(_rows(docs, id_col, text_col), s).select(
            F.col("id").alias(id_col), F.col("lead_id").alias(f"first_{id_col}"), "begin", "end"), "repeats")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the passages that another one leads; those left without words go."""
    row, found = unused_name(docs, "_row"), unused_name(docs, "_spans")
    with scratch(docs.sparkSession, "passages") as s:
        spans = written(_repeats(_rows(docs, id_col, text_col), s).groupBy("row").agg(
            F.collect_set(F.struct("begin", "end")).alias(found)), "repeats")
    key = F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    joined = docs.withColumn(row, key).join(spans.withColumnRenamed("row", row), row, "left").select(*docs.columns, found)
    names, column = docs.columns, docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_slices(batch, column):
                texts, stays = b.column(column).to_pylist(), np.ones(b.num_rows, bool)
                spans = b.column(len(names)).to_pylist()
                for i in (i for i, x in enumerate(spans) if x):
                    raw = texts[i].encode()
                    _, begin, _, _ = hash_words(pa.array([texts[i]]))
                    edges, gone = np.append(begin, len(raw)), np.zeros(len(begin), bool)
                    for span in spans[i]:
                        gone[span["begin"]:span["end"]] = True
                    kept = np.flatnonzero(~gone)
                    texts[i] = (raw[:edges[0]] + b"".join(raw[edges[k]:edges[k + 1]] for k in kept)).decode()
                    stays[i] = len(kept) > 0
                columns = [pa.array(texts, b.column(column).type) if c == column else b.column(c) for c in range(len(names))]
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(stays))

    return joined.mapInArrow(cut, docs.schema)
