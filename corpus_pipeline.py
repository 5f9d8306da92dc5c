"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with all their columns; the last returns packed training sequences. ``run``
writes every stage's result to the shared work folder and hands it on.

Rows without a text pass all filters as empty documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgewatch.config import new_work_dir, table_path
from surgewatch.llm import mixing, packing, secrets, simhash, toxicity


def _unfold(columns: list[str]) -> list:
    return [F.col("payload").getField(c).alias(c) for c in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model does not find toxic."""
    model = toxicity.fit_severity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = toxicity.score_severity(docs, model, payload=docs.columns)
    return scored.where(~F.col("toxic")).select(_unfold(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest
    identifier. Rows without an identifier name no group and stay."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where(F.col("id") == F.col("group")).select(F.col("id").alias("_kept_id")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["_kept_id"], "left_semi")
    one = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    kept = kept.select(F.struct(*docs.columns).alias("payload"), one.alias("copy")).where("copy = 1")
    return kept.select(_unfold(docs.columns)).unionByName(docs.where(docs["doc_id"].isNull()))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    others = [c for c in docs.columns if c != "text"]
    rows = secrets.scan_secrets(docs, payload=others)
    changed = F.size("found") > 0
    values = {c: F.col("payload").getField(c) for c in others} | {"text": F.col("redacted")}
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length("redacted")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return rows.select([values[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in the order that interleaves their sources at target weights."""
    placed = mixing.mix_sources(docs, payload=docs.columns)
    return placed.orderBy("slot", "place").select(_unfold(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents' tokens in training sequences, numbered in the order of the stored documents."""
    return packing.pack_documents(docs, part=packing.file_part()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, work = spark.read.parquet(table_path(data_dir, "documents")), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
