"""Spark jobs that fit one model per series with ``applyInPandas``.

Each group is one training window (at most 1,440 rows) plus its future
midnights, so a group is bounded whatever the size of the fleet.  A fit that
raises yields a ``fit_failed`` status row for its series only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from upkeep.models import ets, trend_seasonal
from upkeep.session import workers_can_import

OK, FIT_FAILED = "success", "fit_failed"
FLEXIBILITIES = (0.001, 0.01, 0.05, 0.1, 0.5)
TASKS_PER_CORE = 4


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    names = list(keys) + ([] if "code" in keys else ["code"])
    return [df.schema[n] for n in names]


def _dealt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` grouped by series over a fixed number of tasks, since a fit takes long for the few rows it has.

    Adaptive execution judges partitions by their bytes and would merge many series into one task.  It leaves this shuffle alone,
    but Spark drops it when the rows already are in as many partitions by the same keys, hence one task more than other shuffles have.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks + 1, *keys)


def _stack(training: DataFrame, future: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Training rows and the hours to predict of each series in one frame, on one ``idx`` axis.

    ``future`` holds ``keys, idx, ds`` of every hour to predict.
    """
    keys = list(keys)
    carry = [] if "code" in keys else ["code"]
    tr = training.select(*keys, *carry, "idx", "ds", "y", F.lit(False).alias("is_future"))
    fu = future.select(*keys, *carry, F.col("idx").cast("int").alias("idx"), "ds",
                       F.lit(None).cast("double").alias("y"), F.lit(True).alias("is_future"))
    return tr.unionByName(fu)


def _forecaster(kind: str, key_names: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # Plain arrays: for so few rows, steps on data frames take as long as the fit.
        head = {k: pdf[k].iloc[0] for k in key_names}
        idx, ds, y, future = (pdf[c].to_numpy() for c in ("idx", "ds", "y", "is_future"))
        order = np.argsort(idx, kind="stable")
        ahead, known = order[future[order]], order[~future[order] & ~np.isnan(y[order])]
        try:
            if kind == "trend_seasonal":
                days = trend_seasonal.epoch_days(ds)
                model = trend_seasonal.fit(idx[known].astype(float), y[known], days[known])
                pred = trend_seasonal.predict(model, idx[ahead].astype(float), days[ahead])
            else:
                model = ets.fit(y[known], seasonal=(kind == "ets_seasonal"))
                pred = ets.predict(model, idx[ahead] - idx[known].max())
            if not np.all(np.isfinite(pred)):
                raise ValueError("non-finite forecast")
            out = {"time_stamp": ds[ahead], "pred_amp_sum": pred.astype(float), "status": OK}
        except Exception:
            out = {"time_stamp": [pd.NaT], "pred_amp_sum": [np.nan], "status": FIT_FAILED}
        return pd.DataFrame({**head, **out})
    return run


def forecast_with_status(training: DataFrame, future: DataFrame, keys: Sequence[str],
                         kind: str = "trend_seasonal") -> DataFrame:
    """Per series: predictions at every ``future`` row with ``status`` ``success``, or one ``fit_failed`` row."""
    keys = list(keys)
    fields = _key_fields(training, keys)
    names = [f.name for f in fields]
    schema = T.StructType(fields + [
        T.StructField("time_stamp", T.TimestampNTZType()),
        T.StructField("pred_amp_sum", T.DoubleType()),
        T.StructField("status", T.StringType())])
    stacked = _stack(training, future, keys)
    workers_can_import(training.sparkSession)
    return _dealt(stacked, keys).groupBy(*keys).applyInPandas(_forecaster(kind, names), schema)


def forecast(training: DataFrame, future: DataFrame, keys: Sequence[str], kind: str = "trend_seasonal") -> DataFrame:
    """Successful midnight predictions only: ``keys, code, time_stamp, pred_amp_sum``."""
    res = forecast_with_status(training, future, keys, kind)
    cols = list(keys) + ([] if "code" in keys else ["code"])
    return res.where(F.col("status") == OK).select(*cols, "time_stamp", "pred_amp_sum")


def fit_trend_seasonal(training: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fitted parameters per series: scales, changepoints, trend and seasonal coefficients.

    The model's time starts at ``origin_ds``, the first hour with a value.
    """
    keys = list(keys)
    fields = _key_fields(training, keys)
    names = [f.name for f in fields]
    arr = T.ArrayType(T.DoubleType())
    schema = T.StructType(fields + [
        T.StructField("n", T.IntegerType()), T.StructField("y_scale", T.DoubleType()),
        T.StructField("first_ds", T.TimestampNTZType()), T.StructField("origin_ds", T.TimestampNTZType()),
        T.StructField("last_ds", T.TimestampNTZType()), T.StructField("span_hours", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()), T.StructField("slope", T.DoubleType()),
        T.StructField("changepoint_hours", arr), T.StructField("deltas", arr),
        T.StructField("betas", arr), T.StructField("sigma", T.DoubleType()),
        T.StructField("status", T.StringType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        head = {k: pdf[k].iloc[0] for k in names}
        pdf = pdf.sort_values("idx")
        known = pdf["ds"][pdf["y"].notna()]
        row = dict(head, first_ds=pdf["ds"].iloc[0], last_ds=pdf["ds"].iloc[-1], origin_ds=known.iloc[0] if len(known) else pd.NaT)
        try:
            m = trend_seasonal.fit_frame(pdf)
            row.update(n=m["n"], y_scale=m["scale"], span_hours=m["span"],
                       intercept=m["intercept"], slope=m["slope"], changepoint_hours=m["changepoints"],
                       deltas=m["deltas"], betas=m["betas"], sigma=m["sigma"], status=OK)
        except Exception:
            row.update(n=int(pdf["y"].notna().sum()), y_scale=None, span_hours=None,
                       intercept=None, slope=None, changepoint_hours=None, deltas=None, betas=None,
                       sigma=None, status=FIT_FAILED)
        return pd.DataFrame([row])[[f.name for f in schema.fields]]

    carry = [] if "code" in keys else ["code"]
    workers_can_import(training.sparkSession)
    rows = training.select(*keys, *carry, "idx", "ds", "y")
    return _dealt(rows, keys).groupBy(*keys).applyInPandas(run, schema)


def flexibility_errors(training: DataFrame, test: DataFrame, keys: Sequence[str],
                       flexibilities: Sequence[float] = FLEXIBILITIES) -> DataFrame:
    """Errors of one fit per series and trend flexibility on the ``actual`` values of ``test``.

    Output: ``keys, flexibility, n, absolute, squared, failed`` with sums over the ``n`` test hours that have a value.
    """
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[~pdf["is_test"]].sort_values("idx")
        held = pdf[pdf["is_test"] & pdf["y"].notna()].sort_values("idx")
        rows, fit = [], None
        for flexibility in flexibilities:
            try:
                fit = fit or trend_seasonal.frame_fitter(train)
                errors = trend_seasonal.predict_frame(fit(flexibility), held) - held["y"].to_numpy()
                failed = not np.all(np.isfinite(errors))
            except (ValueError, IndexError, np.linalg.LinAlgError):  # no value to learn from, or not settled
                errors, failed = np.zeros(0), True
            rows.append((flexibility, len(held), float(np.abs(errors).sum()), float((errors ** 2).sum()), failed))
        out = pd.DataFrame(rows, columns=["flexibility", "n", "absolute", "squared", "failed"])
        return out.assign(**{k: pdf[k].iloc[0] for k in keys})[keys + list(out.columns)]

    schema = T.StructType([training.schema[k] for k in keys] + [
        T.StructField("flexibility", T.DoubleType()), T.StructField("n", T.IntegerType()),
        T.StructField("absolute", T.DoubleType()), T.StructField("squared", T.DoubleType()),
        T.StructField("failed", T.BooleanType())])
    workers_can_import(training.sparkSession)
    rows = training.select(*keys, "idx", "ds", "y", F.lit(False).alias("is_test")).unionByName(
        test.select(*keys, "idx", "ds", F.col("actual").alias("y"), F.lit(True).alias("is_test")))
    return _dealt(rows, keys).groupBy(*keys).applyInPandas(run, schema)


def best_flexibility(errors: DataFrame) -> DataFrame:
    """Mean errors per ``code`` and flexibility; the lowest mean absolute error is chosen, ties to the stiffer trend.

    Errors are null when a fit failed or no test hour has a value.
    """
    usable = ~F.max("failed") & (F.sum("n") > 0)
    scored = errors.groupBy("code", "flexibility").agg(
        F.sum("n").cast("int").alias("n"), F.when(usable, F.sum("absolute") / F.sum("n")).alias("mae"),
        F.when(usable, F.sqrt(F.sum("squared") / F.sum("n"))).alias("rmse"))
    order = Window.partitionBy("code").orderBy(F.col("mae").asc_nulls_last(), "flexibility")
    return scored.withColumn("chosen", F.col("mae").isNotNull() & (F.row_number().over(order) == 1))
