"""Fixed schemas of the stored tables.  Reads never infer a schema."""

from pyspark.sql import types as T

TAG_MASTER = T.StructType([
    T.StructField("tag_id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit", T.StringType()),
])

ANALOG_SAMPLES = T.StructType([
    T.StructField("tag_id", T.StringType()),
    T.StructField("time_stamp", T.TimestampNTZType()),
    T.StructField("tag_val", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

DIGITAL_SAMPLES = T.StructType([
    T.StructField("tag_id", T.StringType()),
    T.StructField("time_stamp", T.TimestampNTZType()),
    T.StructField("tag_val", T.StringType()),
    T.StructField("seq", T.LongType()),
])

HOURLY_MEASURES = ["amp_max", "amp_min", "amp_avg", "pamp_max", "pamp_min", "pamp_avg",
                   "amp_sum", "non_process"]

HOURLY_SUMMARY = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("time_stamp", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in HOURLY_MEASURES[:-1]]
    + [T.StructField("non_process", T.LongType()), T.StructField("txn_time", T.TimestampNTZType())]
)

EQUIPMENT_CAPACITY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("plant", T.StringType()),
    T.StructField("design_op_days", T.IntegerType()),
    T.StructField("capa_value", T.DoubleType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("holiday", T.DateType()),
    T.StructField("name", T.StringType()),
])

REQUEST_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

LOAD_FORECAST = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("time_stamp", T.TimestampNTZType()),
    T.StructField("pred_amp_sum", T.DoubleType()),
    T.StructField("txn_time", T.TimestampNTZType()),
])

WORK_ORDER_LOG = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("pred_date", T.DateType()),
    T.StructField("work_type", T.StringType()),
    T.StructField("remark", T.StringType()),
    T.StructField("txn_time", T.TimestampNTZType()),
])

TABLES = {
    "tag_master": TAG_MASTER,
    "analog_samples": ANALOG_SAMPLES,
    "digital_samples": DIGITAL_SAMPLES,
    "hourly_summary": HOURLY_SUMMARY,
    "equipment_capacity": EQUIPMENT_CAPACITY,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "request_batches": REQUEST_BATCHES,
    "load_forecast": LOAD_FORECAST,
    "work_order_log": WORK_ORDER_LOG,
}

# A parsed request: one row per ETL or CPR element of a request file.
REQUEST_PARAMETER = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("time_stamp", T.StringType()),
])
REQUEST_ITEM = T.StructType([
    T.StructField("inst_id", T.StringType()),
    T.StructField("parameter", REQUEST_PARAMETER),
])
REQUEST_BODY = T.StructType([
    T.StructField("ETL", T.ArrayType(REQUEST_ITEM)),
    T.StructField("CPR", T.ArrayType(REQUEST_ITEM)),
])
