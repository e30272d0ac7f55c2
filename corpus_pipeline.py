"""A raw corpus made ready for training.

``run(spark, data_dir)`` reads ``documents`` and ``benchmark`` from a folder and applies
the stages in order.  Each stage works on all that the one before it kept, and its result
is written before the next one starts, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, near_duplicates, packing, passages, quality
from ledgerlens.llm.tokens import tokenizer_path
from ledgerlens.runtime import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return quality.filter_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that another document keeps."""
    return passages.cut_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048: one row per piece of a document with its ids and its place."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("shared passages", cut_shared_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
