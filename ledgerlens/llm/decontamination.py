"""Documents that hold passages of a benchmark, also with a few words changed.

Texts are sequences of words.  The CGK embedding walks along a sequence: it writes down
the current word at each step and moves on if a random bit of word and step says so.
After an edit two walks soon fall into step again, so few places of the outputs differ.
Each band samples some places of the outputs for stretches of items, which begin at every
third word, and for the windows that begin at every word of every text.  A long item has
many stretches, and one with no more than its share of edits is enough to find it.
Windows that agree with a stretch on a whole band are verified by the edit distance of
the whole item in words, if enough of the words around are the item's at all.

Items of fewer than ``LEAST_WORDS`` words may have no edited ones: they match only where all
their words follow each other.  Null items, those without words, and null and empty texts
match nothing.  Repeated rows match alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import hash_words, mixed, text_slices

LEAST_WORDS = 8
EDITS = 0.2           # edited words, as a share of the item's
BANDS, SAMPLES = 32, 4  # find 99 % of 10-word items with a fifth of the words edited, and more of longer ones
STEPS = 16            # of a walk, about two for each word
APART = 3             # words between the beginnings of an item's stretches
_LOW = np.uint64((1 << 18) - 1)
ITEMS_AT_ONCE = 10_000  # a larger benchmark is searched in blocks of about this size


class Band(NamedTuple):
    """Places sampled from one random walk and the items' values there."""

    seed: int
    places: list[int]
    known: list[np.ndarray]     # for each place, which low bits stretches have there
    values: np.ndarray          # of whole bands, sorted
    stretches: np.ndarray


def _sampled(words: np.ndarray, at: np.ndarray, seed: int, places: list[int], last: np.ndarray | None = None,
             known: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Walk from each start; the starts that can still match an item, and their values.

    ``words`` goes on for as many words as a walk has steps.  Items end at ``last``; a
    walk that leaves its text finds nothing there that survives verification.
    """
    bits = words * np.uint64(2 * seed + 0x9E3779B97F4A7C15)  # read from the top, where every bit of a word counts
    starts, at, value, step = at, at.copy(), np.zeros(len(at), np.uint64), 0
    for k, place in enumerate(places):
        for step in range(step, place):
            at += (bits[at] >> np.uint64(63 - step % 64)).view(np.int64) & 1
            if last is not None:
                np.minimum(at, last, out=at)
        step = place
        value = value + words[at]
        if known:
            stays = np.flatnonzero(known[k][value & _LOW])
            at, value, starts = at[stays], value[stays], starts[stays]
        elif k == len(places) - 1:
            break
        value = mixed(value)
    return starts, value


class Index:
    """Benchmark items as word hashes, with their bands."""

    def __init__(self, items: list[tuple[int, str]]):
        words, _, _, first = hash_words(pa.array([t for _, t in items], pa.string()))
        split = [words[a:b] for a, b in zip(first, first[1:])]
        keep = [i for i, w in enumerate(split) if len(w) >= LEAST_WORDS]
        self.ids = [items[i][0] for i in keep]
        self.items = [split[i] for i in keep]
        self.short: list[tuple[int, np.ndarray, np.ndarray]] = []  # words, their sorted hashes, item numbers
        for n in range(1, LEAST_WORDS):
            some = np.array([i for i, w in enumerate(split) if len(w) == n], int)
            if len(some):
                value = _run_hashes(words, first[some], n)
                order = np.argsort(value, kind="stable")
                self.short.append((n, value[order], len(self.ids) + order))
                self.ids += [items[i][0] for i in some]
        self.bands: list[Band] = []
        sizes = np.array([len(w) for w in self.items], int)
        flat = np.concatenate(self.items) if self.items else np.zeros(0, np.uint64)
        begins = np.cumsum(sizes) - sizes
        counts = np.maximum(sizes - STEPS // 2, 0) // APART + 1
        self.item = np.repeat(np.arange(len(sizes)), counts)  # of each stretch, and the words before it
        self.before = APART * (np.arange(len(self.item)) - np.repeat(np.cumsum(counts) - counts, counts))
        self.sizes, self.flat, self.begins = sizes, flat, begins
        self.held = np.zeros(1 << 24, bool)  # low bits of every item with each of its words
        self.held[_pair(np.repeat(np.arange(len(sizes)), sizes), flat)] = True
        at, last = begins[self.item] + self.before, (begins + sizes - 1)[self.item]
        for band in range(BANDS if len(sizes) else 0):
            rng = np.random.default_rng(band)
            part = STEPS // SAMPLES
            places = [k * part + int(rng.integers(part)) for k in range(SAMPLES)]
            known = []
            for k in range(SAMPLES):
                _, value = _sampled(flat, at, 1000 * band, places[:k + 1], last)
                known.append(np.zeros(int(_LOW) + 1, bool))
                known[-1][value & _LOW] = True
            value = mixed(value)
            order = np.argsort(value)
            self.bands.append(Band(1000 * band, places, known, value[order], order))

    def _likely(self, at: np.ndarray, stretch: np.ndarray, words: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Whether enough words around are the item's; a match within the allowed edits always has them."""
        item, likely = self.item[stretch], np.zeros(len(at), bool)
        allowed = (EDITS * self.sizes[item]).astype(int)
        begin = np.maximum(at - self.before[stretch] - allowed, lo[at])
        end = np.minimum(at - self.before[stretch] + self.sizes[item] + allowed, hi[at] + 1)
        order = np.argsort(end - begin, kind="stable")
        k = 0
        while k < len(order):
            n = max(1, (1 << 20) // int((end - begin)[order[min(k + 4095, len(order) - 1)]]))
            some = order[k:k + min(n, 4096)]
            x = begin[some, None] + np.arange(int((end - begin)[some].max()))
            inside = x < end[some, None]
            hits = self.held[_pair(item[some, None], words[np.minimum(x, len(words) - 1)])] & inside
            likely[some] = hits.sum(1) >= (self.sizes[item] - allowed)[some]
            k += len(some)
        return likely

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Text number, item number, first byte, byte after the last, edits of each match."""
        words, begin, end, first = hash_words(texts)
        of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        starts, ends = np.arange(len(words)), first[1:][of] - 1
        longer = np.append(words, np.zeros(max((b.places[-1] for b in self.bands), default=0), np.uint64))
        found = [np.zeros(0, np.int64)]
        for band in self.bands:
            at, value = _sampled(longer, starts, band.seed, band.places, known=band.known)
            lo, hi = np.searchsorted(band.values, value, "left"), np.searchsorted(band.values, value, "right")
            counts = hi - lo
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found.append(np.unique(np.repeat(at, counts) * len(self.item) + band.stretches[np.repeat(lo, counts) + nth]))
        pairs = np.unique(np.concatenate(found))
        at, stretch = pairs // max(len(self.item), 1), pairs % max(len(self.item), 1)
        likely = self._likely(at, stretch, words, first[:-1][of], ends)
        at, stretch = at[likely], stretch[likely]
        item, before = self.item[stretch], self.before[stretch]
        allowed = (EDITS * self.sizes[item]).astype(int)
        rest = self.sizes[item] - before
        edits, size = edit_distances(self.flat, self.begins[item] + before, rest, words, at, np.minimum(ends[at] + 1 - at, rest + allowed))
        close = edits <= allowed
        at, item, before, allowed, edits, size = (x[close] for x in (at, item, before, allowed, edits, size))
        # What lies before the stretch is compared backwards.
        more, ahead = edit_distances(self.flat, self.begins[item] + before - 1, before, words, at - 1,
                                     np.minimum(at - first[:-1][of[at]], before + allowed), -1)
        close = edits + more <= allowed
        best: dict[tuple[int, int], tuple[int, int, int, int, int]] = {}
        for i, s, e, n in zip(*(x[close].tolist() for x in (item, at - ahead, at + size - 1, edits + more))):
            row = int(of[s])
            if (row, i) not in best or n < best[row, i][-1]:
                best[row, i] = row, i, int(begin[s]), int(end[e]), n
        for n, known, numbers in self.short:
            at = starts[starts + n - 1 <= ends]
            value = _run_hashes(words, at, n)
            lo, hi = np.searchsorted(known, value, "left"), np.searchsorted(known, value, "right")
            for k in np.flatnonzero(lo < hi).tolist():
                for i in numbers[lo[k]:hi[k]].tolist():
                    s = int(at[k])
                    best.setdefault((int(of[s]), i), (int(of[s]), i, int(begin[s]), int(end[s + n - 1]), 0))
        return list(best.values())


def _run_hashes(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """One hash for the ``n`` words from each place on."""
    value = np.zeros(len(at), np.uint64)
    for i in range(n):
        value = mixed(value + words[at + i])
    return value


def _pair(item: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A place among 2**24 for an item and a word."""
    return (word + item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)


def edit_distances(items: np.ndarray, item_at: np.ndarray, item_size: np.ndarray, words: np.ndarray, text_at: np.ndarray,
                   text_size: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For each pair the least edits that turn the item's words into a beginning of the text's, and that beginning's length.

    Words are read from the given places on, backwards for a ``step`` of -1.
    """
    edits, sizes = np.zeros(len(item_at), np.int64), np.zeros(len(item_at), np.int64)
    order = np.argsort(-item_size, kind="stable")
    k = 0
    while k < len(order):
        some = order[k:k + max(1, (1 << 17) // (2 * int(item_size[order[k]]) + 1))]
        k += len(some)
        along = np.arange(int(text_size[some].max()) + 1, dtype=np.int32)
        text = words[np.clip(text_at[some, None] + step * along[:-1], 0, len(words) - 1)]
        row = np.tile(along, (len(some), 1))
        for i in range(int(item_size[some[0]])):
            n = int(np.searchsorted(-item_size[some], -i, "left"))  # items with a word here
            word = items[item_at[some[:n]] + step * i]
            new = np.empty_like(row[:n])
            new[:, 0] = i + 1
            new[:, 1:] = np.minimum(row[:n, 1:] + 1, row[:n, :-1] + (text[:n] != word[:, None]))
            row[:n] = np.minimum.accumulate(new - along, 1) + along
        row[along > text_size[some, None]] = np.iinfo(np.int32).max
        sizes[some] = row.argmin(1)
        edits[some] = row.min(1)
    return edits, sizes


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """``edit_distances`` of one pair."""
    zero = np.zeros(1, np.int64)
    edits, size = edit_distances(item, zero, zero + len(item), text, zero, zero + len(text))
    return int(edits[0]), int(size[0])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Index]:
    items = benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).dropna(subset=[text_col])
    blocks = 1 + items.count() // ITEMS_AT_ONCE
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == k)
        yield Index([tuple(r) for r in part.collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item found in it: its bytes in the text (``begin``, ``end``) and ``edits``."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    names = [id_col, "item_id", "begin", "end", "edits"]
    schema = T.StructType([T.StructField(id_col, rows.schema[0].dataType), *[T.StructField(n, T.LongType()) for n in names[1:]]])

    def search(index: Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for b in text_slices(batch, 1):
                    if found := index.find(b.column(1)):
                        of, item, begin, end, edits = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [b.column(0).take(pa.array(of)), *[pa.array(c, pa.int64()) for c in (
                                [index.ids[i] for i in item], begin, end, edits)]], names)
        return rows.mapInArrow(run, schema)

    first, *more = [search(index) for index in _blocks(benchmark, item_id_col, item_text_col)]
    for part in more:
        first = first.union(part)
    return first


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """The rows that hold no item, with their columns as they were."""
    column = docs.columns.index(text_col)

    def without(rows: DataFrame, index: Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for b in text_slices(batch, column):
                    clean = np.ones(b.num_rows, bool)
                    clean[[m[0] for m in index.find(b.column(column))]] = False
                    yield b.filter(pa.array(clean))
        return rows.mapInArrow(run, docs.schema)

    for index in _blocks(benchmark, item_id_col, item_text_col):
        docs = without(docs, index)
    return docs
