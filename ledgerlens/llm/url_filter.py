"""Judging urls by a few rules and a long list of domains.

A rule allows or blocks the urls of a host and its subdomains whose path begins like the
rule's; the longest fitting rule wins.  All other urls are blocked if the list holds
their host or a domain above it.

The list is kept as a cascade of Bloom filters.  The first holds the listed names, the
second those unlisted names of the corpus that the first takes for listed, the third the
listed names that the second takes for unlisted, and so on until none is left.  Every
name that occurs in the corpus is then told apart exactly, though a listed name costs
only a few bits, so urls are judged where they lie: no join and no shuffle of pages.

Null urls and those without ``://`` have an empty host and path, which no rule and no
list entry fits.  Repeated rows are judged alike; an empty list blocks nothing; null and
empty list entries are ignored.  Only the identifier and the url are read.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import Scratch, scratch
from ledgerlens.llm.words import mixed
from ledgerlens.runtime import written

LISTED_AT_ONCE = 20_000_000  # list entries in one cascade, some 50 MB; a longer list is checked in passes
LONGEST_NAME = 253  # characters of a domain name

_HASHES = "h1 long, h2 long"


class Rule(NamedTuple):
    """``Rule("block", "example.org", "/es/")``: the path begins with a slash."""

    verdict: str
    host: str
    path: str


class Level(NamedTuple):
    """One Bloom filter: its size in bits, hashes per name, and the bits in 64-bit words."""

    bits: int
    hashes: int
    words: np.ndarray


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path without query and fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def domains(host: str) -> list[str]:
    """The host and every domain above it; longer texts than a domain name may have are none."""
    tail = host[-LONGEST_NAME - 1:]
    starts = [0] if len(host) <= LONGEST_NAME else []
    starts += [i + 1 for i, c in enumerate(tail) if c == "."]
    return [tail[i:] for i in starts if i < len(tail)]


def _hashed(names: list[str]) -> np.ndarray:
    """Two 64-bit hashes of each name."""
    raw = b"".join(blake2b(n.encode(), digest_size=16).digest() for n in names)
    return np.frombuffer(raw, np.uint64).reshape(-1, 2)


def _places(keys: np.ndarray, depth: int, bits: int, hashes: int) -> np.ndarray:
    """The bits that each key sets in the filter at ``depth``."""
    first, step = mixed(keys[:, 0], depth), mixed(keys[:, 1], depth) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(hashes, dtype=np.uint64)) % np.uint64(bits)


def _holds(level: Level, depth: int, keys: np.ndarray) -> np.ndarray:
    at = _places(keys, depth, level.bits, level.hashes)
    return ((level.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).all(1)


def _listed(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: an odd number of filters hold it before the first that doesn't."""
    listed, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(levels):
        left = left[_holds(level, depth, keys[left])]
        listed[left] = depth % 2 == 0
    return listed


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([c.to_numpy() for c in batch.columns]).view(np.uint64)


def _hash_rows(names: DataFrame, above: bool) -> DataFrame:
    """Distinct hashes of a column of names; with ``above`` also of the domains above each."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.column(0).to_pylist()
            keys = _hashed(sorted({d for n in rows for d in domains(n)} if above else set(rows))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["h1", "h2"])

    return names.mapInArrow(hashed, _HASHES).distinct()


def _filter(keys: DataFrame, number: int, others: int, depth: int) -> Level:
    """A Bloom filter of ``number`` keys that few of the ``others`` pass by chance."""
    share = min(0.5, number / max(1, others))
    hashes = ceil(log2(1 / share))
    bits = 64 * ceil(1.45 * hashes * number / 64)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = np.unique(_places(_keys(b), depth, bits, hashes))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            mask = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(mask.view(np.int64))], ["word", "mask"])

    # The filter itself: its size is bounded by LISTED_AT_ONCE.
    rows = keys.mapInArrow(marked, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return Level(bits, hashes, words)


def _passing(keys: DataFrame, level: Level, depth: int) -> DataFrame:
    """The keys that a filter holds, rightly or not."""
    held = keys.sparkSession.sparkContext.broadcast(level)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(_holds(held.value, depth, _keys(b))))

    return keys.mapInArrow(passed, _HASHES)


def build_cascade(listed: DataFrame, universe: DataFrame, s: Scratch) -> list[Level]:
    """Filters that tell listed keys from all others of the universe, without error."""
    inside, number = listed, listed.count()
    others = universe.count()
    levels: list[Level] = []
    outside = None
    while number:
        depth = len(levels)
        levels.append(_filter(inside, number, others, depth))
        if outside is None:  # of the universe, only names that pass the first filter are looked up in the list
            outside = _passing(universe, levels[0], 0).join(listed, ["h1", "h2"], "left_anti")
        else:
            outside = _passing(outside, levels[-1], depth)
        outside = s.keep(outside)
        inside, outside = outside, inside
        number, others = inside.count(), number
    return levels


def _with_listed(pages: DataFrame, levels: list[Level], part: int, parts: int) -> DataFrame:
    """Set ``_listed`` where the cascade holds the host or a domain above it.

    The cascade of one part of the names is exact for names of that part only.
    """
    held = pages.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def is_listed(hosts: pd.Series) -> pd.Series:
        of, names = pd.factorize(hosts)  # a host that recurs is looked up once a batch
        above = [domains(n) for n in names]
        keys = _hashed([d for ds in above for d in ds])
        found = _listed(held.value, keys) & (keys[:, 0].view(np.int64) % parts == part)
        owner = np.repeat(np.arange(len(names)), [len(ds) for ds in above])
        return pd.Series(np.bincount(owner[found], minlength=len(names))[of] > 0)

    return pages.withColumn("_listed", F.col("_listed") | is_listed("host"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               at_once: int = LISTED_AT_ONCE) -> DataFrame:
    """Allow or block each page.

    ``listed`` holds domain names in its first column.  Columns: the identifier, ``host``,
    ``path``, ``rule`` (host and path of the rule that decided, else null) and ``verdict``.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), F.lit(False).alias("_listed"))
    names = listed.select(lower_ascii(F.col(listed.columns[0])).alias("name")).where("name <> ''")
    with scratch(pages.sparkSession, "url-filter") as s:
        keys = s.keep(_hash_rows(names, above=False))
        universe = s.keep(_hash_rows(judged.select("host").distinct(), above=True))
        passes = ceil(keys.count() / at_once)
        part = F.pmod(F.col("h1"), F.lit(passes))
        for i in range(passes):
            if i:  # each pass needs the memory of its own filters only
                judged = written(judged, "judged-urls")
            judged = _with_listed(judged, build_cascade(keys.where(part == i), universe.where(part == i), s), i, passes)
    fits = [(F.col("host").isin(r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path) for r in rules]
    by_length = sorted(range(len(rules)), key=lambda i: -len(rules[i].host + rules[i].path))
    rule = F.coalesce(*[F.when(fits[i], F.lit(i)) for i in by_length], F.lit(None).cast("int"))
    chosen = judged.withColumn("_rule", rule)
    return chosen.select(
        id_col, "host", "path", F.get(F.lit([r.host + r.path for r in rules]).cast("array<string>"), F.col("_rule")).alias("rule"),
        F.coalesce(F.get(F.lit([r.verdict for r in rules]).cast("array<string>"), F.col("_rule")),
                   F.when(F.col("_listed"), "block").otherwise("allow")).alias("verdict"))
