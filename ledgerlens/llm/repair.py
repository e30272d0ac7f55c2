"""Token-id files compressed by Re-Pair, with access to any document without reading the rest.

Documents are put in ascending order of their identifier, each is encoded and closed by
an end id, and every block of ids is compressed on its own: the most frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, while pairs recur.

A block in a file holds, little-endian and in this order:

* five unsigned 64-bit numbers: documents, rules, symbols, first new symbol, ids;
* the ends of the documents, in ids from the block's start (uint64 each);
* the rules: two symbols each, and how many ids each rule expands to (uint32);
* the symbols.

Symbols take 16 bits if the first new one is at most 61,440, else 32.  The returned catalog
of blocks names the files that count; a file left by a lost task is in no catalog.

Null and empty texts are stored as the end id alone.  Documents with the same identifier
follow each other in the order of a hash of their text; null identifiers come first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.files import open_folder
from ledgerlens.llm.tokens import encoder
from ledgerlens.runtime import written

BLOCK_IDS = 1 << 21
PAIRS_AT_ONCE = 8192
LEAST_COUNT = 16   # a pair must recur so often to be worth a rule
NARROW_IDS = 61_440  # a vocabulary up to this size leaves room for rules in 16 bits


def _coded(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """One number for each pair of symbols, twice as wide as they are."""
    wide = np.dtype(f"u{2 * lefts.itemsize}")
    return lefts.astype(wide) << wide.type(8 * lefts.itemsize) | rights


def _frequent_pairs(symbols: np.ndarray, most: int) -> np.ndarray:
    codes = np.sort(_coded(symbols[:-1], symbols[1:]))
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    counts = np.diff(np.append(starts, len(codes)))
    often = np.flatnonzero(counts >= LEAST_COUNT)
    if len(often) > most:
        often = often[np.argpartition(-counts[often], most - 1)[:most]]
    return codes[starts[np.sort(often)]]


def _slot(codes: np.ndarray) -> np.ndarray:
    """A place among 2**20 for each pair."""
    bits = 8 * codes.itemsize
    return codes * codes.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits) >> codes.dtype.type(bits - 20)


def symbol_type(first_new: int) -> np.dtype:
    """16 bits where they leave room for rules, else 32."""
    return np.dtype("<u2" if first_new <= NARROW_IDS else "<u4")


def compress(ids: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs of symbols) and expansion lengths for an array of ids below ``first_new``."""
    kind = symbol_type(first_new)
    limit = 1 << 16 if kind.itemsize == 2 else first_new + (1 << 16)
    symbols = ids.astype(kind)
    rules, sizes = np.zeros((0, 2), kind), np.ones(first_new, np.uint32)
    while len(sizes) < limit and len(symbols) > 1:
        pairs = _frequent_pairs(symbols, min(PAIRS_AT_ONCE, limit - len(sizes)))
        if not len(pairs):
            break
        codes = _coded(symbols[:-1], symbols[1:])
        maybe = np.zeros(1 << 20, bool)
        maybe[_slot(pairs)] = True
        at = np.flatnonzero(maybe[_slot(codes)])
        which = np.minimum(np.searchsorted(pairs, codes[at]), len(pairs) - 1)
        hit = pairs[which] == codes[at]
        at, which = at[hit], which[hit]
        # Of matches that overlap in a row, every second one is replaced, from the left.
        new_run = np.concatenate(([True], np.diff(at) > 1))
        run_start = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
        taken = (np.arange(len(at)) - run_start) % 2 == 0
        at, which = at[taken], which[taken]
        symbols[at] = (which + len(sizes)).astype(kind)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        half = pairs.dtype.type(8 * kind.itemsize)
        new = np.stack([pairs >> half, pairs & pairs.dtype.type((1 << int(half)) - 1)], 1).astype(kind)
        rules = np.concatenate([rules, new])
        sizes = np.concatenate([sizes, sizes[new[:, 0]] + sizes[new[:, 1]]])
    return symbols, rules, sizes[first_new:]


def _opened(symbols: np.ndarray, rules: np.ndarray, first_new: int) -> np.ndarray:
    """The ids that symbols stand for; new symbols are opened level by level."""
    symbols = symbols.astype(np.uint32)
    while len(at := np.flatnonzero(symbols >= first_new)):
        pair = rules[symbols[at] - first_new]
        width = np.ones(len(symbols), np.int64)
        width[at] = 2
        place = np.cumsum(width) - width
        out = np.repeat(symbols, width)
        out[place[at]], out[place[at] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expand(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray, first_new: int) -> np.ndarray:
    """The ids that symbols stand for.  Each rule in use is opened once and copied to its places."""
    width = np.zeros(first_new + len(rules), np.int32)
    width[symbols] = 1
    used = np.flatnonzero(width)
    width[first_new:] *= sizes.astype(np.int32)
    begin = np.cumsum(width) - width
    ids, widths = _opened(used, rules, first_new), width[symbols]
    return ids[np.repeat(begin[symbols] - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())]


class Block:
    """One block of a file; ``ids(a, b)`` reads a stretch of ids without expanding the others."""

    def __init__(self, data: bytes):
        n_docs, n_rules, n_symbols, self.first_new, self.n_ids = (int(x) for x in np.frombuffer(data, "<u8", 5))
        at = 40
        self.ends = np.frombuffer(data, "<u8", n_docs, at).astype(np.int64)
        kind = symbol_type(self.first_new)
        self._rules = np.frombuffer(data, kind, 2 * n_rules, at := at + 8 * n_docs).reshape(-1, 2)
        self._sizes = np.frombuffer(data, "<u4", n_rules, at := at + 2 * kind.itemsize * n_rules)
        self._symbols = np.frombuffer(data, kind, n_symbols, at + 4 * n_rules)
        widths = np.concatenate([np.ones(self.first_new, np.int64), self._sizes])[self._symbols]
        self._until = np.cumsum(widths)

    @staticmethod
    def pack(ids: np.ndarray, ends: list[int], first_new: int) -> bytes:
        symbols, rules, sizes = compress(ids, first_new)
        head = np.array([len(ends), len(rules), len(symbols), first_new, len(ids)], "<u8")
        return b"".join(x.tobytes() for x in (head, np.array(ends, "<u8"), rules, sizes.astype("<u4"), symbols))

    def ids(self, start: int, stop: int) -> np.ndarray:
        lo, hi = np.searchsorted(self._until, [start, stop - 1], "right")
        before = int(self._until[lo - 1]) if lo else 0
        return expand(self._symbols[lo:hi + 1], self._rules, self._sizes, self.first_new)[start - before:stop - before]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None) -> DataFrame:
    """Write all documents' ids below ``folder``; return the written catalog of blocks.

    ``folder`` must be storage that all executors reach.  There are as many files as
    shuffle partitions, or ``files``.
    """
    spark = docs.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    order = [F.col("_id").asc_nulls_first(), F.xxhash64("_text")]
    schema = "file_no long, file string, position long, size long, first_id long, ids long, documents array<bigint>"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e, part = encoder(tokenizer), TaskContext.get().partitionId()
        first_new = e.tokenizer.get_vocab_size(with_added_tokens=True)
        store, root = open_folder(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.ids"
        store.create_dir(root)
        catalog, keys, parts, ends, total, before = [], [], [], [], 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            def flush() -> None:
                data = Block.pack(np.frombuffer(b"".join(parts), "<u4"), ends, first_new)
                catalog.append((part, name, out.tell(), len(data), before, total, list(keys)))
                out.write(data)
                for x in (keys, parts, ends):
                    x.clear()

            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = e.encode(text.as_py()) + np.array([end_id], "<u4").tobytes()
                    parts.append(ids)
                    total += len(ids) // 4
                    ends.append(total)
                    keys.append(key)
                    if total >= BLOCK_IDS:
                        flush()
                        before, total = before + total, 0
            if keys:
                flush()
        if catalog:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i < 6 else pa.array(c, pa.list_(pa.int64()))
                                              for i, c in enumerate(zip(*catalog))],
                                             [f.split()[0] for f in schema.split(", ")])

    return written(rows.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(write, schema), "token-blocks")


def read_token_files(catalog: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every stored document: identifier, ``start`` (ids before it in all files), ``n_tokens``, ``ids``."""
    # One row per file, and as many files as a shuffle has partitions: one window numbers them.
    files = catalog.groupBy("file_no").agg(F.sum("ids").alias("_ids"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_no", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_start"))
    blocks = catalog.join(F.broadcast(starts), "file_no").select(
        "file", "position", "size", (F.col("_start") + F.col("first_id")).alias("start"), "documents")
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for b in batch.to_pylist():
                with store.open_input_file(f"{root}/{b['file']}") as f:
                    f.seek(b["position"])
                    block = Block(f.read(b["size"]))
                ids = block.ids(0, block.n_ids).astype("<u4")
                begins = np.concatenate(([0], block.ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["documents"], pa.int64()), pa.array(begins + b["start"]), pa.array(block.ends - begins),
                     pa.array([ids[i:j].tobytes() for i, j in zip(begins, block.ends)], pa.binary())], schema.names)

    return blocks.repartition(int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(read, schema)
