"""Grouping the spelling variants of a corpus's words.

Two words are near if one letter was added, dropped or replaced.  A rare word with a near
word that is much more frequent counts as a variant of that one, its form; following the
forms leads to the root.

Near words are found in an index of bits over the vocabulary: for each position and
letter, which words have it there.  A word is looked up letter by letter.  Three sets,
each a row of bits, follow the words that agree so far, those with one letter replaced,
and those with one letter more, whose next letters are read one position further on.
One machine word thus carries 64 candidates at once, and all words of a block are looked
up together.

To keep each index small, the vocabulary is divided first: an edit touches one third of
a word, so near words agree in the other two thirds and meet in a block that was formed
by these.  The number of blocks grows with the vocabulary.

Words are runs of Latin letters; only A to Z are lower-cased.  Null and empty texts have
none, repeated rows count each time, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import scratch
from ledgerlens.runtime import spread, written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
TEXT_AT_ONCE = 1 << 20  # characters of one text that are searched for words at once
COUNTED_AT_ONCE = 200_000  # different words that a task counts before it passes them on
BLOCK = 2048  # words of an index, on average

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def text_parts(text: str, size: int = TEXT_AT_ONCE) -> Iterator[str]:
    """The text in parts of about ``size`` characters that end where no word goes on."""
    at = 0
    while at < len(text):
        end = at + size
        while end < len(text) and RUN.match(text, end, end + 1) and RUN.match(text, end - 1, end):
            end += 1
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in n], pa.string()), pa.array(n.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for part in text_parts(text.as_py() or ""):
                    n.update(RUN.findall(part))
                if len(n) > COUNTED_AT_ONCE:
                    yield rows()
                    n.clear()
        yield rows()

    texts = spread(docs.select(F.col(text_col).cast("string")))
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame, shortest: int) -> DataFrame:
    """Each word once for every block in which near words may meet it.

    A block serves words of ``base`` letters and those with one more.  Its words agree in
    all but one third of the letters, or share the block by chance.
    """
    base = F.explode(F.array("size", F.col("size") - 1)).alias("base")
    sized = words.withColumn("size", F.length("word")).select("word", "n", "size", base).where(F.col("base") >= shortest)
    third = sized.select("*", F.explode(F.lit([0, 1, 2])).alias("third"))
    begin, end = (F.floor((F.col("third") + i) * F.col("base") / 3).cast("int") for i in (0, 1))
    before, after = F.substr("word", F.lit(1), begin), F.substr("word", F.col("size") - F.col("base") + end + 1)
    # One row for each length of word; joined by a shuffle, all blocks of one length would share a task.
    lengths = sized.groupBy("base").agg(F.ceil(3 * F.count(F.lit(1)) / BLOCK).alias("blocks"))
    return third.withColumn("key", F.xxhash64("third", before, after)).join(F.broadcast(lengths), "base").select(
        "word", "n", "size", "base", F.pmod("key", "blocks").alias("block"))


def _letter_codes(words: list[str], width: int) -> np.ndarray:
    codes = np.zeros((len(words), width), np.int32)
    for i, w in enumerate(words):
        codes[i, :len(w)] = np.frombuffer(w.encode("utf-32-le"), np.int32)
    return codes


def near_pairs(words: list[str], base: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words: ``words`` have ``base`` letters or one more, the first of a pair ``base``."""
    codes = _letter_codes(words, base + 2)
    size = np.array([len(w) for w in words])
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), base + 2)
    padded = -(-len(words) // 64) * 64

    def bits(rows: np.ndarray) -> np.ndarray:
        """Rows of truth values over the words, as rows of bits in 64-bit words."""
        full = np.zeros((len(rows), padded), bool)
        full[:, :len(words)] = rows
        return np.packbits(full, axis=1, bitorder="little").view(np.uint64)

    def having(position: int) -> np.ndarray:
        return bits(codes[:, position] == np.arange(len(letters))[:, None])

    same_length, longer = bits(np.stack([size == base, size == base + 1]))
    firsts, seconds = [], []
    queries = np.flatnonzero(size == base)
    for at in range(0, len(queries), BLOCK):
        looked_up = queries[at:at + BLOCK]
        agree = np.full((len(looked_up), padded // 64), ~np.uint64(0))
        replaced, added = np.zeros_like(agree), np.zeros_like(agree)
        here = having(0)
        for i in range(base):
            ahead = having(i + 1)
            letter = codes[looked_up, i]
            same = here[letter]
            replaced = (replaced & same) | (agree & ~same)
            added = (added | agree) & ahead[letter]
            agree &= same
            here = ahead
        near = (replaced & same_length) | ((added | agree) & longer)
        row, word = np.nonzero(near)
        found, bit = np.nonzero(np.unpackbits(near[row, word][:, None].view(np.uint8), axis=1, bitorder="little"))
        firsts.append(looked_up[row[found]])
        seconds.append(word[found] * 64 + bit)
    return np.concatenate(firsts or [queries]), np.concatenate(seconds or [queries])


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """Links ``word``, ``near``, ``near_n`` in both directions; one found in several blocks recurs."""
    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("word", ignore_index=True)
        a, b = near_pairs(rows["word"].tolist(), int(key[0]))
        grown = rows["size"].to_numpy()[b] > key[0]  # pairs of equal length are found from both sides
        a, b = np.concatenate([a, b[grown]]), np.concatenate([b, a[grown]])
        return pd.DataFrame({"word": rows["word"].to_numpy()[a], "near": rows["word"].to_numpy()[b], "near_n": rows["n"].to_numpy()[b]})

    return _blocks(words, shortest).groupBy("base", "block").applyInPandas(linked, "word string, near string, near_n long")


def spelling_forms(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """The words of a corpus with their forms and roots.

    Words of at least ``shortest`` letters and ``least`` occurrences count.  A word's form is
    its most frequent near word (ties: the first in code-point order), if that occurs at
    least ``ratio`` times as often.  Columns: ``word``, ``form`` and ``root`` (the word itself
    without a form), ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    with scratch(docs.sparkSession, "spelling") as s:
        words = s.keep(word_counts(docs, text_col).where((F.length("word") >= shortest) & (F.col("n") >= least)))
        # The words themselves join their links as rows, so one shuffle by word serves all steps.
        rows = near_words(words, shortest).select("*", F.lit(None).cast("long").alias("n")).unionByName(
            words.select("word", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"), "n"))
        best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near"))).alias("best")
        judged = (rows.repartition("word").groupBy("word", "near").agg(F.max("near_n").alias("near_n"), F.max("n").alias("n"))
                  .groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best))
        has_form = -F.col("best.rank") >= ratio * F.col("n")
        formed = s.keep(judged.select("word", "n", "n_near", F.when(has_form, F.col("best.near")).alias("form"),
                                      F.when(has_form, -F.col("best.rank")).alias("form_n")))
        roots = s.keep(formed.where("form is not null").select("word", F.col("form").alias("root")))
        while True:  # each step doubles the way; counts grow tenfold a form, so it ends soon
            onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            stepped = s.keep(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
            if stepped.where("next is not null").isEmpty():
                break
            roots = stepped.select("word", "root")
        return written(formed.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "spelling-forms")
