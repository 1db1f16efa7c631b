"""Helpers that several corpus operators share."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.session import checkpoint_root, fresh_folder

SAMPLE_PER_CLASS = 20_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into Spark's reliable checkpoint folder, which all executors share."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def labelled_sample(rows: DataFrame, key: str, label: str, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """At most ``per_class`` rows of each label: (key, label), the smallest by a hash of the key.

    The sample is the same on every run.  A table with fewer labelled rows is used whole.
    Rows whose key or label is null are no examples.
    """
    hashed = rows.select(key, label).dropna().dropDuplicates([key]).withColumn("_hash", F.xxhash64(key))
    # Most rows of a large label lie in ranges of the hash beyond the sample, and are never sorted.
    span = F.shiftright("_hash", 52)
    counts = hashed.groupBy(label, span.alias("_range")).count()
    before = F.sum("count").over(Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    wanted = counts.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < per_class).select(label, "_range")
    order = Window.partitionBy(label).orderBy("_hash", key)
    return (
        hashed.withColumn("_range", span).join(F.broadcast(wanted), [label, "_range"], "left_semi")  # 4096 rows a label at most
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= per_class)
        .select(key, label)
    )


def example_texts(docs: DataFrame, sample: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """(text, label) of the sampled documents.  The sample is bounded, so it can be broadcast."""
    return docs.select(key, text).join(F.broadcast(sample), key).select(F.col(text).alias("text"), F.col(label).alias("label"))


def fold(key: Column | str, folds: int) -> Column:
    """The fold of a row: crc32 of its key written as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds if isinstance(key, str) else F.crc32(key.cast("string").cast("binary")) % folds


def chunks(frames: Iterator[pd.DataFrame], text: str, rows: int = 512, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Slices of the incoming frames with a bounded number of rows and, but for single texts, of characters."""
    for frame in frames:
        sizes = frame[text].str.len().fillna(0).to_numpy()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and (i - start >= rows or held + size > chars):
                yield frame.iloc[start:i]
                start, held = i, 0
            held += size
        if start < len(frame):
            yield frame.iloc[start:]


def bounded_broadcast(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows``, computed once, with a broadcast hint only if there are at most ``most`` of them.

    For tables of a few numbers or short strings a row.  Beyond the bound Spark joins them by a shuffle.
    """
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a frame to a new shared folder and reads it back; the folder goes at the end.

    Parquet takes far less room than a checkpoint, which matters for tables of keys.  What leaves the block must be checkpointed.
    """
    folder, number = fresh_folder(spark, "scratch"), itertools.count()

    def keep(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
