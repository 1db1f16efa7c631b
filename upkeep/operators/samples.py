"""Raw sample hygiene: one value per tag and time stamp, and reports on what was set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from upkeep.functions.roles import OPEN


def clean_samples(samples: DataFrame) -> DataFrame:
    """One row per ``(tag_id, time_stamp)``: the greatest ``seq`` wins.

    Rows without a time stamp are dropped.  Rows sharing a ``seq`` are copies,
    so the maximum of ``(seq, tag_val)`` picks the last arrival exactly; a
    kept null value stays null.  The aggregate combines map-side, and its key
    includes the time stamp, so a tag holding a large share of all rows is
    still spread over many tasks.
    """
    return (samples.where(F.col("time_stamp").isNotNull())
            .groupBy("tag_id", "time_stamp")
            .agg(F.max_by("tag_val", "seq").alias("tag_val"), F.max("seq").alias("seq")))


def sample_quarantine(analog: DataFrame, digital: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct ``(source, seq)`` samples the summary cannot use, with the first reason that applies.

    Reasons, in order: ``null_time``, ``unknown_tag``, ``superseded`` (a later
    ``seq`` exists for the same source, tag and time stamp).
    """
    def one(src: DataFrame, name: str) -> DataFrame:
        return src.select(F.lit(name).alias("source"), "tag_id", "time_stamp", "seq")

    raw = one(analog, "analog").unionByName(one(digital, "digital"))
    per_seq = (raw.groupBy("source", "seq")
               .agg(F.first("tag_id").alias("tag_id"), F.first("time_stamp").alias("time_stamp"),
                    F.count(F.lit(1)).alias("copies")))
    latest = (per_seq.where(F.col("time_stamp").isNotNull())
              .groupBy("source", "tag_id", "time_stamp").agg(F.max("seq").alias("max_seq")))
    known = tags.select("tag_id").distinct().withColumn("known", F.lit(True))
    out = (per_seq.join(latest, ["source", "tag_id", "time_stamp"], "left")
           .join(known, "tag_id", "left")
           .withColumn("reason",
                       F.when(F.col("time_stamp").isNull(), "null_time")
                       .when(F.col("known").isNull(), "unknown_tag")
                       .when(F.col("seq") < F.col("max_seq"), "superseded")))
    return (out.where(F.col("reason").isNotNull())
            .select("source", "seq", "tag_id", "time_stamp", "reason", "copies"))


def duplicate_sample_report(analog: DataFrame, digital: DataFrame) -> DataFrame:
    """Per source and tag: raw rows, distinct arrivals, exact repeats, corrected stamps, late arrivals.

    A late arrival is a ``seq`` whose time stamp is earlier than the greatest
    time stamp among the tag's rows with a smaller ``seq``.  That running
    maximum is computed per ``(tag, seq block)`` first and carried across
    blocks by a small window over block maxima, so one very busy tag is not
    one window partition.
    """
    def one(src: DataFrame, name: str) -> DataFrame:
        return (src.where(F.col("time_stamp").isNotNull())
                .select(F.lit(name).alias("source"), "tag_id", "time_stamp", "seq"))

    raw = one(analog, "analog").unionByName(one(digital, "digital"))
    per_seq = (raw.groupBy("source", "tag_id", "seq")
               .agg(F.count(F.lit(1)).alias("n"), F.max("time_stamp").alias("time_stamp")))
    block_size = 1 << 20
    blocks = per_seq.withColumn("blk", F.floor(F.col("seq") / F.lit(block_size)))
    block_max = (blocks.groupBy("source", "tag_id", "blk").agg(F.max("time_stamp").alias("bmax"))
                 .withColumn("before_blk", F.max("bmax").over(
                     Window.partitionBy("source", "tag_id").orderBy("blk")
                     .rowsBetween(Window.unboundedPreceding, -1)))
                 .select("source", "tag_id", "blk", "before_blk"))
    in_block = Window.partitionBy("source", "tag_id", "blk").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, -1)
    flagged = (blocks.withColumn("prev_in_blk", F.max("time_stamp").over(in_block))
               .join(block_max, ["source", "tag_id", "blk"], "left")
               .withColumn("prev_max", F.greatest("prev_in_blk", "before_blk"))
               .withColumn("late", F.coalesce(F.col("time_stamp") < F.col("prev_max"), F.lit(False))))
    per_tag = flagged.groupBy("source", "tag_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_seq"),
        F.sum(F.col("late").cast("long")).alias("late_rows"))
    corrected = (per_seq.groupBy("source", "tag_id", "time_stamp").agg(F.count(F.lit(1)).alias("k"))
                 .groupBy("source", "tag_id")
                 .agg(F.sum(F.when(F.col("k") >= 2, 1).otherwise(0)).cast("long").alias("corrected_stamps")))
    return (per_tag.join(corrected, ["source", "tag_id"], "left")
            .select("source", "tag_id", F.col("rows").cast("long").alias("rows"), "distinct_seq",
                    (F.col("rows") - F.col("distinct_seq")).cast("long").alias("exact_repeats"),
                    F.coalesce("corrected_stamps", F.lit(0)).cast("long").alias("corrected_stamps"),
                    F.col("late_rows").cast("long").alias("late_rows")))


def valve_state_anomalies(clean_digital: DataFrame) -> DataFrame:
    """Cleaned valve readings that are neither exactly ``OPEN`` nor exactly ``CLOSE``, per tag and text."""
    odd = clean_digital.where(F.col("tag_val").isNull() | ~F.col("tag_val").isin(OPEN, "CLOSE"))
    return odd.groupBy("tag_id", "tag_val").agg(
        F.count(F.lit(1)).alias("samples"), F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"))
