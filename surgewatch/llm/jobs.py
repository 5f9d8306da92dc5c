"""Jobs that apply the operators to stored tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per
name, and reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import table_path
from surgewatch.llm import (
    collocations, exact_copies, licenses, mixing, neighbours, packing, quality, repeated_bytes, repeated_words, secrets, simhash,
    toxicity,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _total(column: str) -> Column:
    return F.aggregate(column, F.lit(0).cast("bigint"), lambda a, b: a + b)


def later_copies_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier ones."""
    rows = repeated_bytes.remove_later_copies(_documents(spark, data_dir))
    return rows.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_bytes"), _total("count").alias("n_removed"),
                       F.size("first").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 35-word windows found elsewhere."""
    rows = repeated_words.remove_repeated_words(_documents(spark, data_dir))
    return rows.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_words"), _total("count").alias("n_removed"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is linked to."""
    rows = simhash.near_duplicate_groups(_documents(spark, data_dir))
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                       F.col("group").alias("component_id"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    rows = quality.clean_documents(_documents(spark, data_dir))
    return rows.select(F.col("id").alias("doc_id"), *quality.COUNTS, "base_failed", "kept", "kept_share")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of every document."""
    docs = _documents(spark, data_dir)
    model = toxicity.fit_severity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.score_severity(docs, model).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences next to similar ones."""
    rows = packing.pack_documents(_documents(spark, data_dir), part=packing.file_part())
    return rows.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                       F.col("sequence").alias("sequence_id"), "offset")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = neighbours.nearest(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
    return rows.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that documents hold."""
    return licenses.find_notices(_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a corpus mixed from all sources."""
    return mixing.mix_sources(_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def many(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda f: f["kind"] != "model")
    return secrets.scan_secrets(_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), many("assign"), many("access"), many("hex"), F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the one that stays of each."""
    return exact_copies.group_equal_texts(_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.find_phrases(_documents(spark, data_dir))
