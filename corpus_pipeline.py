"""Prepares a training corpus: drops poor, repeated and benchmark text and packs the rest into sequences."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm import decontaminate, jaccard_join, line_dedup, outliers, packing
from refwatch.session import checkpoint_dir, drop_table, store_table

#: Names the column that numbers the rows while near duplicates are looked for.
ROW = "row number"


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return outliers.judge_quality(docs).where("kept").select(docs.columns)


def deduplicated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines out that an earlier document holds too."""
    return with_new_text(docs, line_dedup.drop_shared_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, with the smallest doc_id in the group.

    Rows are compared under numbers of their own, so those without a doc_id or with a repeated one are told apart.
    The numbers are stored, since a repeated task could count differently.
    """
    rows, _ = store_table(docs.withColumn(ROW, F.monotonically_increasing_id()))
    groups = jaccard_join.similar_groups(rows.select(F.col(ROW).alias("doc_id"), "text", F.col("doc_id").alias("given_id")))
    first = F.min(F.struct(F.col("given_id").isNull().alias("unnamed"), "given_id", "doc_id"))
    kept, _ = store_table(groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first.doc_id").alias(ROW)))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark passages."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.benchmark_overlap(docs, benchmark).where("not contaminated").select(docs.columns)


def with_new_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs`, with the length of the new text where `docs` has one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token sequences to train on."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", deduplicated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the documents in `folder`, each to the stored result of the one before.

    A stage's result is deleted once the next one is stored, so only the last one stays.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{at}")
        docs = spark.read.parquet(f"{target}/{at}")
        if at:
            drop_table(spark, f"{target}/{at - 1}")
    return docs
