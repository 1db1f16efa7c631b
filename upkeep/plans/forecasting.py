"""Forecast jobs: baseline and fitted models per request, fleet nightly runs and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from upkeep.models import grouped, holt, linear
from upkeep.models.components import components
from upkeep.operators import orders as od, series as sr
from upkeep.plans import orders as po
from upkeep.plans.series import CODE_KEYS, REQUEST_KEYS, SeriesPlan, fleet_plan, request_plan, whole_history
from upkeep.session import fresh_folder, materialize
from upkeep.sinks import tables as sk
from upkeep.sources import tables as tb

HOLDOUT_HOURS = 240
TEST_WEEKS = 3
TREND_SEASONAL, EXP_SMOOTHING = "trend_seasonal", "exp_smoothing"


def later_request_wins(preds: DataFrame, requests: DataFrame) -> DataFrame:
    """One prediction per ``(code, time_stamp)``: the later file (received_at, batch_id), then the later pos."""
    order = requests.select("batch_id", "pos", "received_at")
    j = preds.join(order, REQUEST_KEYS)
    rank = F.struct("received_at", "batch_id", "pos")
    return j.groupBy("code", "time_stamp").agg(F.max_by("pred_amp_sum", rank).alias("pred_amp_sum"))


def linear_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line through each request's training window, at its 60 future midnights."""
    p = request_plan(spark, folder)
    return linear.linear_trend_forecast(p.training, p.midnights, REQUEST_KEYS)


def holt_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-weight Holt smoothing of each training window, at its 60 future midnights."""
    p = request_plan(spark, folder)
    return holt.holt_smoothing(p.training, p.midnights, REQUEST_KEYS)


def fit_trend_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted trend-and-seasonality parameters per accepted request."""
    return grouped.fit_trend_seasonal(request_plan(spark, folder).training, REQUEST_KEYS)


def forecast_components(spark: SparkSession, folder: str, horizon_hours: int = sr.HORIZON_HOURS) -> DataFrame:
    """The hourly outlook of each accepted request as trend, daily and weekly parts, computed from a table of stored models."""
    models = sk.write_new_table(fit_trend_seasonal(spark, folder), fresh_folder(spark, "models"))
    rows = components(spark.read.parquet(models), horizon_hours)
    return rows.select(*REQUEST_KEYS, "code", "h", "ds", "trend", "daily", "weekly", "predicted")


def request_forecasts(plan: SeriesPlan, kind: str = TREND_SEASONAL) -> DataFrame:
    """Per accepted request, midnight predictions with a status (``success`` or ``fit_failed``)."""
    return grouped.forecast_with_status(plan.training, plan.midnights, plan.keys, kind)


def cumulative_current_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """60 daily predictions per code from the trend-seasonal model, the later request winning."""
    p = request_plan(spark, folder)
    preds = request_forecasts(p).where(F.col("status") == grouped.OK)
    return later_request_wins(preds, p.anchored)


def ets_forecast(spark: SparkSession, folder: str, seasonal: bool = False) -> DataFrame:
    """Exponential-smoothing predictions per accepted request at its 60 future midnights.

    With ``seasonal`` an additive 24-hour season is smoothed along with level and trend.
    """
    p = request_plan(spark, folder)
    return grouped.forecast(p.training, p.midnights, REQUEST_KEYS, kind="ets_seasonal" if seasonal else "ets")


def forecast_merge(spark: SparkSession, folder: str, new_rows: DataFrame | None = None, clock=None) -> DataFrame:
    """The stored forecast table with new predictions upserted on (code, time_stamp).

    By default the new rows are the baseline line forecasts, one per key by the later-request rule.
    """
    if new_rows is None:
        p = request_plan(spark, folder)
        new_rows = later_request_wins(linear.linear_trend_forecast(p.training, p.midnights, REQUEST_KEYS),
                                      p.anchored)
    return sk.upsert(tb.read_forecast(spark, folder), new_rows, ["code", "time_stamp"],
                     clock if clock is not None else sk.run_clock())


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out MAE and RMSE of the trend-seasonal and smoothing models per request.

    Cumulative current is recomputed from grid rows up to the anchor only; each
    model trains on the 1,440 hours ending 240 hours before the anchor and is
    scored on the following 240 hours.
    """
    p = request_plan(spark, folder)
    keys = REQUEST_KEYS
    known = sr.with_anchor_hour(p.grid, keys).where((F.col("anchor_idx") >= sr.TRAINING_HOURS + HOLDOUT_HOURS)
                                                    & (F.col("idx") <= F.col("anchor_idx")))
    cum = sr.cumulative_current(sr.fill_linear(known, keys), keys).where(F.col("idx") > F.col("anchor_idx") - sr.TRAINING_HOURS - HOLDOUT_HOURS)
    cum = materialize(cum, "holdout-cumulative")
    train = sr.window_before_anchor(cum, sr.TRAINING_HOURS, HOLDOUT_HOURS)
    hold = (cum.where(F.col("idx") > F.col("anchor_idx") - HOLDOUT_HOURS)
            .select(*keys, "code", "idx", "ds", F.col("y").alias("actual")))
    scored = []
    for name, kind in ((TREND_SEASONAL, "trend_seasonal"), (EXP_SMOOTHING, "ets")):
        preds = grouped.forecast(train, hold.select(*keys, "code", "idx", "ds"), keys, kind)
        s = (preds.join(hold.select(*keys, F.col("ds").alias("time_stamp"), "actual"), keys + ["time_stamp"])
             .where(F.col("actual").isNotNull())
             .withColumn("err", F.col("pred_amp_sum") - F.col("actual"))
             .groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n"), F.avg(F.abs("err")).alias("mae"),
                                 F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"))
             .withColumn("model", F.lit(name)))
        scored.append(s)
    both = scored[0].unionByName(scored[1])
    best = both.groupBy(*keys).agg(F.min(F.struct("mae", F.when(F.col("model") == TREND_SEASONAL, 0)
                                                  .otherwise(1).alias("o"), "model")).alias("b"))
    return (both.join(best, keys)
            .select(*keys, "model", "n", "mae", "rmse", (F.col("model") == F.col("b.model")).alias("winner")))


def fleet_nightly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every machine forecast from its latest stored hour: 60 midnight predictions per code."""
    p = fleet_plan(spark, folder)
    return grouped.forecast(p.training, p.midnights, CODE_KEYS)


def fleet_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Business-day inspection orders from the fleet nightly forecasts."""
    return po.schedule_from(spark, folder, fleet_nightly_forecast(spark, folder))


def forecast_accuracy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions against the cumulative current that followed."""
    actual = whole_history(tb.read_hourly(spark, folder)).where(F.col("y").isNotNull()) \
        .select("code", F.col("ds").alias("time_stamp"), F.col("y").alias("actual_y"))
    fc = tb.read_forecast(spark, folder).where(F.col("pred_amp_sum").isNotNull())
    return (fc.join(actual, ["code", "time_stamp"])
            .select("code", "time_stamp", "pred_amp_sum", "actual_y",
                    F.abs(F.col("pred_amp_sum") - F.col("actual_y")).alias("abs_error")))


def load_since_shutdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's current load since its last shutdown against its service threshold."""
    cum = whole_history(tb.read_hourly(spark, folder))
    per = cum.groupBy("code").agg(F.max(F.struct("idx", "ds", "y")).alias("last"),
                                  F.max(F.when(F.col("is_reset"), F.col("ds"))).alias("last_reset"))
    th = od.capacity_thresholds(tb.read_capacity(spark, folder)).select("code", "threshold")
    return (per.join(th, "code", "left")
            .select("code", F.col("last.ds").alias("last_hour"), F.col("last.y").alias("y"), "last_reset",
                    "threshold", F.try_divide(F.col("last.y"), F.col("threshold")).alias("share")))


def service_cycle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every operating cycle between shutdowns in the stored history, with its load against the service threshold."""
    thresholds = od.capacity_thresholds(tb.read_capacity(spark, folder))
    return sr.operating_cycles(whole_history(tb.read_hourly(spark, folder)), thresholds)


def forecast_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the trend-seasonal forecast over three held-out weeks per machine, for each trend flexibility.

    Every test week has a series of its own that ends where the week starts, so no later hour takes part in
    filling gaps or in finding shutdowns.  Machines with too little history for all three are left out.
    """
    history = whole_history(tb.read_hourly(spark, folder))
    needed = sr.TRAINING_HOURS + TEST_WEEKS * sr.WEEK_HOURS
    sizes = history.groupBy("code").agg((F.max("idx") + 1).alias("size")).where(F.col("size") >= needed)
    weeks = (sizes.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(TEST_WEEKS))))
             .select("code", "week", (F.col("size") - F.col("week") * sr.WEEK_HOURS).alias("start")))
    keys = ["code", "week"]
    known = history.select("code", "ds", "idx", "pamp_avg", "y").join(weeks, "code")
    before = known.where(F.col("idx") < F.col("start")).drop("y")
    filled = materialize(sr.fill_linear(before, keys), "tuning-filled")
    train = (sr.cumulative_current(filled, keys).where(F.col("idx") >= F.col("start") - sr.TRAINING_HOURS)
             .select(*keys, "idx", "ds", "y"))
    test = (known.where((F.col("idx") >= F.col("start")) & (F.col("idx") < F.col("start") + sr.WEEK_HOURS))
            .select(*keys, "idx", "ds", F.col("y").alias("actual")))
    return grouped.best_flexibility(grouped.flexibility_errors(train, test, keys))


def fleet_forecast_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine of the nightly run: ``success`` or ``fit_failed``; machines too short are not fit."""
    p = fleet_plan(spark, folder)
    return _fit_status(grouped.forecast_with_status(p.training, p.midnights, CODE_KEYS))


def _fit_status(fits: DataFrame) -> DataFrame:
    return fits.groupBy("code").agg(F.max(F.col("status") == grouped.FIT_FAILED).alias("failed")).select(
        "code", F.when(F.col("failed"), grouped.FIT_FAILED).otherwise(grouped.OK).alias("result"))


def run_fleet_nightly(spark: SparkSession, folder: str, out_root: str, clock=None) -> dict[str, str]:
    """Forecast every machine, upsert the predictions, append work orders and report failed fits.

    Each output goes to a new folder under ``out_root``; the stored tables are only read.
    """
    clock = clock if clock is not None else sk.run_clock()
    plan = fleet_plan(spark, folder)
    fits = materialize(grouped.forecast_with_status(plan.training, plan.midnights, CODE_KEYS), "fleet-fits")
    preds = fits.where(F.col("status") == grouped.OK).drop("status")
    paths = {name: tb.table_path(out_root, name) for name in ("load_forecast", "work_order_log", "fit_status")}
    sk.write_new_table(sk.upsert(tb.read_forecast(spark, folder), preds, ["code", "time_stamp"], clock),
                       paths["load_forecast"])
    orders = po.schedule_from(spark, folder, preds)
    sk.write_new_table(sk.append(tb.read_work_orders(spark, folder), orders, clock), paths["work_order_log"])
    sk.write_new_table(_fit_status(fits), paths["fit_status"])
    return paths


def run_forecast_merge(spark: SparkSession, folder: str, target: str, new_rows: DataFrame | None = None,
                       clock=None) -> str:
    """Write the forecast table with new predictions upserted to a new folder ``target``."""
    return sk.write_new_table(forecast_merge(spark, folder, new_rows, clock), target)
