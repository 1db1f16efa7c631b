"""From raw documents to packed training sequences: the stages of the corpus pipeline, and how to run them.

Every stage works on all documents that the one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm import jobs
from upkeep.llm.common import bounded_broadcast
from upkeep.llm.decontamination import benchmark_hits
from upkeep.llm.ngram_join import near_duplicates
from upkeep.llm.quality_classifier import quality_score
from upkeep.llm.quality_rules import PROSE, ledger, measured, passes
from upkeep.session import fresh_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier, fitted on the stored labels, finds likely good."""
    return docs.where(quality_score(jobs.quality_model(spark, docs, folder), "text") >= jobs.LIKELY)


def rule_abiding_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that fail none of the prose policy's rules."""
    whole = docs.select(F.struct("*").alias("document"), "text")  # documents may have columns with the names of measurements
    return ledger(measured(whole)).where(passes(PROSE)).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(bounded_broadcast(others), "doc_id", "left_anti").select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = benchmark_hits(docs, jobs.table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(bounded_broadcast(leaks), "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into sequences.  No near duplicates are among them."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", rule_abiding_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents.  Each result is written as Parquet to shared storage and read again."""
    rows = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        target = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, rows, folder).write.parquet(target)
        rows = spark.read.parquet(target)
    return rows
