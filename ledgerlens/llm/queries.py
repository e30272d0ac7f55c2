"""Jobs over the tables of a folder; each returns one row per input row unless it says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import centroids, decontamination, near_duplicates, packing, passages, quality, repair, sharding, token_counts, warc
from ledgerlens.llm.tokens import tokenizer_path
from ledgerlens.runtime import read_table, shared_folder, written


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece with its place."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), 1024)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as compressed token files and read back, with a checksum of the ids."""
    folder = shared_folder(spark, "token-files")
    catalog = repair.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), 2, folder)
    return repair.read_token_files(catalog, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with a checksum of each text."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = written(quality.measure(docs).select("doc_id", "measures"), "measures")
    m, model = F.col("measures"), quality.fit_rules(measured)
    return measured.select("doc_id", *[m[c].alias(c) for c in quality.MEASURES[:5]],
                           quality.base_failed(m).alias("base_failed"), quality.kept(m, model).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: type, size and digest of each."""
    folder = shared_folder(spark, "archives")
    catalog = warc.write_archives(warc.record_chunks(read_table(spark, data_dir, "pages")), folder)
    return warc.read_archives(catalog, folder).where("is_last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near-duplicates (80 % of five-word shingles shared)."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share: one row per repeat, with the document that leads."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or with up to a fifth of its words edited."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of 64 components with the nearest of 16 centroids after three rounds of k-means."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), k=16, rounds=3, size=64)
