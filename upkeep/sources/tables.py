"""Fixed-schema readers for the stored tables.

Every reader takes the folder that holds the tables (or a full path) and reads
Parquet with the schema from :mod:`upkeep.schemas`, so column pruning and
filter push-down reach the scan and no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from upkeep import schemas


def table_path(folder: str, name: str, ending: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{ending}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_analog(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric samples; NaN readings are turned into nulls on read."""
    df = read_table(spark, folder, "analog_samples")
    return df.withColumn("tag_val", F.nanvl(F.col("tag_val"), F.lit(None).cast("double")))


def read_digital(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digital_samples")


def read_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tag_master")


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_summary")


def read_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "equipment_capacity")


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holiday_calendar")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_batches")


def read_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_forecast")


def read_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "work_order_log")


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None,
              partition_column: str | None = None, lower=None, upper=None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a stored table over JDBC and give it the same fixed schema.

    With ``partition_column`` the read is split into ``num_partitions`` range
    queries, so a large sample table is fetched in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    schema = schemas.TABLES[name]
    lowered = {c.lower(): c for c in df.columns}
    cols = [F.col(lowered[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
    out = df.select(*cols)
    if name == "analog_samples":
        out = out.withColumn("tag_val", F.nanvl(F.col("tag_val"), F.lit(None).cast("double")))
    return out
