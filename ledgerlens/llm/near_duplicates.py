"""Near-duplicate documents by ProbMinHash.

A text is a bag of shingles of five words.  Each shingle arrives at random registers at
the times of a Poisson process whose rate is the shingle's count; a register keeps its
first arrival.  A shingle is dropped as soon as its next arrival is later than all
registers of its text.  Two registers agree with the probability-Jaccard similarity of
the texts.  Bands of registers give buckets; pairs from buckets are verified on their
full shingle sets.  Texts in which shingles recur therefore have further bands in which
every count is 1; for other texts these are the same.

In a bucket every text is compared with one leader, not with all others.  While a bucket
holds several groups, further rounds compare its texts with another leader, until a
round finds no link.  Groups are the connected components of all links.

Equal texts are one group whatever they hold; other texts without words have no
near-duplicates, and texts of one to four words are one shingle.  Null texts count as
empty.  The class of a group is its smallest identifier, null if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.graph import components
from ledgerlens.llm.scratch import Scratch, scratch, unused_name
from ledgerlens.llm.words import hash_words, mixed, text_slices
from ledgerlens.runtime import written

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4  # finds a pair of similarity 0.8 with a probability of 0.9998


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and count for every different shingle of every text."""
    words, _, _, first = hash_words(texts)
    sizes = np.diff(first)
    of = np.repeat(np.arange(len(sizes)), sizes)
    left = first[1:][of] - np.arange(len(words))  # words from here to the end of the text
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(WIDTH, np.uint64)])
    for i in range(WIDTH):
        total = mixed(total + np.where(left > i, padded[i:i + len(words)], np.uint64(0)))
    begins = (left >= WIDTH) | ((sizes[of] < WIDTH) & (left == sizes[of]))
    of, shingles = of[begins], total[begins]
    _, at, counts = np.unique(mixed(shingles + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                              return_index=True, return_counts=True)
    return of[at], shingles[at], counts


def signatures(n_texts: int, of: np.ndarray, shingles: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """The ProbMinHash registers of each text: the shingle that arrived first."""
    first = np.full(n_texts * registers, np.inf)
    holder = np.zeros(n_texts * registers, np.uint64)
    time, k = np.zeros(len(of)), 0
    while len(of):
        draw = mixed(shingles, 1 + k)
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52) / counts
        at = of * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        holder[at[won]] = shingles[won]
        goes_on = time < first.reshape(n_texts, registers).max(1)[of]
        of, shingles, counts, time = (x[goes_on] for x in (of, shingles, counts, time))
        k += 1
    return holder.reshape(n_texts, registers)


def band_keys(n_texts: int, of: np.ndarray, shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every band, in the order of texts; those without shingles have none."""
    recurring = np.isin(of, of[counts > 1])
    texts, keys = [], []
    for some, weights in ((slice(None), counts), (recurring, np.ones(int(recurring.sum()), counts.dtype))):
        held = signatures(n_texts, of[some], shingles[some], weights, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        key = np.tile(np.arange(BANDS, dtype=np.uint64), (n_texts, 1))
        for i in range(ROWS):
            key = mixed(key + held[:, :, i])
        has = np.unique(of[some])
        texts.append(np.repeat(has, BANDS))
        keys.append(key[has].ravel())
    text, key = np.concatenate(texts), np.concatenate(keys)
    order = np.argsort(text, kind="stable")
    return text[order], key[order]


def _signed(rows: DataFrame) -> DataFrame:
    """``buckets`` for rows of identifier, text key and text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_slices(batch, 2):
                of, keys = band_keys(b.num_rows, *bags(b.column(2)))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(b.num_rows + 1)), pa.int32()),
                                                 pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), lists], ["id", "t", "buckets"])

    return rows.mapInArrow(sign, "id long, t binary, buckets array<bigint>")


def _shingle_sets(rows: DataFrame) -> DataFrame:
    """``v`` and the sorted 32-bit shingle hashes ``s`` for rows of ``v`` and text."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in text_slices(batch, 1):
                of, shingles, _ = bags(b.column(1))
                order = np.argsort(of, kind="stable")
                ends = np.searchsorted(of[order], np.arange(b.num_rows + 1))
                values = (shingles[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(values))], ["v", "s"])

    return rows.mapInArrow(collect, "v long, s array<int>")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    side = lambda x: sets.select(F.col("v").alias(x), F.col("s").alias(f"s_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return joined.where(shared >= SIMILARITY * (F.size("s_a") + F.size("s_b") - shared)).select("a", "b")


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.md5(text)).alias("t"), text.alias("text"))


def _groups(rows: DataFrame, s: Scratch) -> DataFrame:
    """Every row's identifier and text key with its group ``g``."""
    signed = s.keep(_signed(rows).withColumn("row", F.monotonically_increasing_id()))
    texts = s.keep(signed.groupBy("t").agg(F.min("row").alias("v")))  # a text is known by its first row
    spread = signed.join(texts.select(F.col("v").alias("row")), "row").select(
        F.col("row").alias("v"), F.explode(F.array_distinct("buckets")).alias("bucket"))
    crowded = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = s.keep(spread.join(crowded, "bucket"))
    wanted = signed.join(members.select(F.col("v").alias("row")).distinct(), "row").select(F.col("row").alias("v"), "id", "t")
    found = rows.join(wanted, rows["t"].eqNullSafe(wanted["t"]) & rows["id"].eqNullSafe(wanted["id"])).select("v", "text")
    sets = s.keep(_shingle_sets(found).dropDuplicates(["v"]))

    links, labels, k = None, None, 0
    while True:
        grouped = members.withColumn("g", F.col("v")) if labels is None else members.join(labels, "v", "left").select(
            "bucket", "v", F.coalesce("c", "v").alias("g"))
        turn = F.col("v") if k == 0 else F.xxhash64("v", F.lit(k))
        leaders = grouped.groupBy("bucket").agg(
            F.min(F.struct(turn.alias("turn"), "v", "g")).alias("leader"), F.min("g").alias("low"), F.max("g").alias("high"))
        pairs = grouped.join(leaders.where("low <> high").select("bucket", "leader"), "bucket").where(
            F.col("g") != F.col("leader.g")).select(F.col("leader.v").alias("a"), F.col("v").alias("b")).distinct()
        new = s.keep(_similar(pairs, sets))
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        labels, k = components(links, s), k + 1
    grouped = texts.withColumn("g", F.col("v")) if labels is None else texts.join(labels, "v", "left").withColumn("g", F.coalesce("c", "v"))
    return signed.select("id", "t").join(grouped.select("t", "g"), "t")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's identifier with ``class_id``, the smallest identifier of its group."""
    with scratch(docs.sparkSession, "near-duplicates") as s:
        rows = _groups(_rows(docs, id_col, text_col), s)
        names = rows.groupBy("g").agg(F.min("id").alias("class_id"))
        return written(rows.join(names, "g").select(F.col("id").alias(id_col), "class_id"), "classes")


def _row_key(row_id: Column, text_key: Column) -> Column:
    return F.md5(F.concat(F.hex(text_key), F.coalesce(row_id.cast("string"), F.lit(""))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group, that with the smallest identifier, with its columns as they were."""
    key = unused_name(docs, "_key")
    with scratch(docs.sparkSession, "near-duplicates") as s:
        rows = _groups(_rows(docs, id_col, text_col), s)
        first = rows.groupBy("g").agg(F.min(F.struct(F.col("id").isNull(), "id", "t")).alias("first"))
        keys = written(first.select(_row_key(F.col("first.id"), F.col("first.t")).alias(key)), "kept")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.withColumn(key, _row_key(F.col(id_col).cast("long"), F.unhex(F.md5(text))))
    return keyed.join(keys, key, "left_semi").dropDuplicates([key]).drop(key)
