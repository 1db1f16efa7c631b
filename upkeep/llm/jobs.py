"""Corpus jobs over a folder of stored tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.common import checkpointed, example_texts, fold, labelled_sample
from upkeep.llm.decontamination import contamination
from upkeep.llm.language_id import fit_languages, language
from upkeep.llm.ngram_join import near_duplicates
from upkeep.llm.packing import GROUP_ROWS, pack_documents
from upkeep.llm.quality_classifier import fit_quality, quality_score
from upkeep.llm.quality_rules import BASE, PROSE, ledger, measured, passes
from upkeep.llm.ranked_search import ranked_search
from upkeep.llm.sharding import balanced_shards
from upkeep.llm.token_store import read_tokens, token_count, write_tokens
from upkeep.llm.toxicity import fit_toxicity, toxic_passages
from upkeep.llm.vector_search import nearest_vectors
from upkeep.llm.warc import page_id, read_archives, with_revisits, write_archives
from upkeep.session import fresh_folder, workers_can_import

#: Tokens in a packed training sequence.
SEQUENCE_TOKENS = 2048
#: Scores from here up count as label 1.
LIKELY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    workers_can_import(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, repeated payloads as revisits, and list the records that the files hold."""
    pages = table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload")
    )
    archives = checkpointed(write_archives(with_revisits(pages), fresh_folder(spark, "archives")))
    return read_archives(spark, archives, payloads=False).select(
        page_id("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").cast("long").alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 8 shards of nearly equal bytes, with equal texts in one shard."""
    docs = table(spark, folder, "documents")
    sized = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"), F.xxhash64("text").alias("text_key"),
    )
    return balanced_shards(sized, "size", F.col("text_key"), 8, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and toxic passages of every document, learnt from labelled documents outside fold 2 of 4."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 4) == 2
    sample = labelled_sample(table(spark, folder, "labels").where(~held_out), "doc_id", "toxic")
    model = fit_toxicity(example_texts(docs, sample, "doc_id", "text", "toxic"))
    return docs.select("doc_id", held_out.alias("held_out"), toxic_passages(model, "text").alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= LIKELY).cast("int").alias("predicted"), "found.passages"
    )


def quality_model(spark: SparkSession, docs: DataFrame, folder: str):
    """A quality model of labelled documents outside fold 0 of 5."""
    sample = labelled_sample(table(spark, folder, "labels").where(fold("doc_id", 5) != 0), "doc_id", "quality")
    return fit_quality(example_texts(docs, sample, "doc_id", "text", "quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from labelled documents outside fold 0 of 5."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(quality_model(spark, docs, folder), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into ordered token files, and list the documents that the files hold."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("key"), "text")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = checkpointed(write_tokens(docs, fresh_folder(spark, "tokens"), tokenizer_file(), 2, files))
    return read_tokens(spark, written, ids=False).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from documents with a language outside fold 0 of 5."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 5) == 0
    sample = labelled_sample(docs.where(~held_out), "doc_id", "lang", 4_000)
    model = fit_languages(example_texts(docs, sample, "doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language(model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and whether the prose policy keeps it."""
    rows = ledger(measured(table(spark, folder, "documents").select("doc_id", "text")))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(PROSE).alias("kept"), "failures",
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    rows = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed(docs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Pack documents into sequences of SEQUENCE_TOKENS tokens, counted as ``document_tokens`` stores them.

    Exact copies of a text never share a sequence, nor do documents with one component_id in ``groups`` (doc_id, component_id).
    """
    rows = docs.select(
        "doc_id", token_count("text", tokenizer_file()).alias("tokens"), "source", F.xxhash64("text").alias("cluster")
    )
    if groups is not None:
        rows = rows.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("component_id", "cluster"))
    return pack_documents(rows, SEQUENCE_TOKENS, 1 + docs.count() // GROUP_ROWS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, with near duplicates in different ones."""
    docs = table(spark, folder, "documents")
    return packed(docs, near_duplicates(docs).where("n_shingles > 0").select("doc_id", "component_id"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings found for every fiftieth one."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(rows.where("vec_id % 50 = 0"), rows).withColumnRenamed("id", "vec_id")
