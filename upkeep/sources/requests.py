"""Request files: JSON bodies listing hourly-summary (ETL) and forecast (CPR) requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from upkeep import schemas

# Accepted anchor texts: date and time with a space or 'T', or a date alone.
ANCHOR_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"

PARSED_COLUMNS = ["batch_id", "received_at", "kind", "pos", "inst_id", "code", "anchor", "bad_json"]


def parse_anchor(text: Column) -> Column:
    """A request's anchor as ``timestamp_ntz``; null for any other text or an impossible date."""
    return F.when(text.rlike(ANCHOR_PATTERN), text.try_cast(T.TimestampNTZType()))


def parse_request_items(batches: DataFrame) -> DataFrame:
    """Flatten request files into one typed row per request, plus one row per invalid file.

    Valid bodies are objects; each element of their ``ETL`` and ``CPR`` arrays
    becomes ``(batch_id, received_at, kind, pos, inst_id, code, anchor, bad_json=false)``.
    An integer code is kept as its decimal digits and a string code unchanged.
    An invalid body gives one row with ``bad_json`` true and null request fields.
    The raw anchor text is kept in ``anchor_text`` for reporting.
    """
    # As the only element of an array, an object parses just when nothing but white space follows it.
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))).eqNullSafe(1)
    parsed = batches.select(
        "batch_id", "received_at",
        (F.json_object_keys("body").isNull() | ~alone).alias("bad_json"),
        F.from_json("body", schemas.REQUEST_BODY).alias("b"),
    )
    items = []
    for kind in ("ETL", "CPR"):
        items.append(
            parsed.where(~F.col("bad_json"))
            .select("batch_id", "received_at", F.lit(kind).alias("kind"),
                    F.posexplode(F.col(f"b.{kind}")).alias("pos", "item"))
        )
    rows = items[0].unionByName(items[1])
    anchor_text = F.col("item.parameter.time_stamp")
    rows = rows.select(
        "batch_id", "received_at", "kind", F.col("pos").cast("int").alias("pos"),
        F.col("item.inst_id").alias("inst_id"),
        F.col("item.parameter.code").alias("code"),
        F.when(F.col("kind") == "CPR", parse_anchor(anchor_text)).alias("anchor"),
        F.lit(False).alias("bad_json"),
        F.when(F.col("kind") == "CPR", anchor_text).alias("anchor_text"),
    )
    bad = parsed.where(F.col("bad_json")).select(
        "batch_id", "received_at", F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("inst_id"),
        F.lit(None).cast("string").alias("code"), F.lit(None).cast(T.TimestampNTZType()).alias("anchor"),
        F.lit(True).alias("bad_json"), F.lit(None).cast("string").alias("anchor_text"),
    )
    return rows.unionByName(bad)


def parse_request_batches(batches: DataFrame) -> DataFrame:
    """Typed request rows with the columns of a parsed request table."""
    return parse_request_items(batches).select(*PARSED_COLUMNS)


def forecast_requests(parsed: DataFrame) -> DataFrame:
    """CPR requests of valid files, with or without an anchor."""
    return parsed.where((F.col("kind") == "CPR") & ~F.col("bad_json"))


def summary_requests(parsed: DataFrame) -> DataFrame:
    """ETL requests of valid files."""
    return parsed.where((F.col("kind") == "ETL") & ~F.col("bad_json"))


def missing_anchor_requests(parsed_items: DataFrame) -> DataFrame:
    """CPR requests whose anchor is missing, null or unreadable, with the raw anchor text."""
    return (forecast_requests(parsed_items).where(F.col("anchor").isNull())
            .select("batch_id", "pos", "inst_id", "code", "anchor_text"))


def duplicate_request_files(batches: DataFrame) -> DataFrame:
    """Bodies that arrived two or more times, compared as exact text."""
    return (
        batches.groupBy("body")
        .agg(F.min(F.struct("received_at", "batch_id")).alias("first"),
             F.count(F.lit(1)).alias("copies"),
             F.sort_array(F.collect_list("batch_id")).alias("batch_ids"),
             F.max("received_at").alias("last_received"))
        .where(F.col("copies") >= 2)
        .select(F.col("first.batch_id").alias("first_batch_id"), "copies", "batch_ids", "last_received")
    )


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Request files on disk (one JSON document per file) as a request-batch table.

    Each file is read whole, so pretty-printed bodies are kept intact;
    ``batch_id`` is a stable hash of the file path and ``received_at`` its
    modification time.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select("path", "modificationTime", F.col("content").cast("string").alias("body")))
    return files.select(F.xxhash64("path").alias("batch_id"),
                        F.col("modificationTime").cast(T.TimestampNTZType()).alias("received_at"), "body")
