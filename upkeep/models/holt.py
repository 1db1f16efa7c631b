"""Fixed-weight additive Holt smoothing, computed JVM-side with a higher-order ``aggregate``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

ALPHA = 0.5
BETA = 0.1


def holt_state(training: DataFrame, keys: Sequence[str], alpha: float = ALPHA, beta: float = BETA) -> DataFrame:
    """Final level and trend per series, stepping over known ``y`` in ``ds`` order.

    ``l1 = y1``, ``b1 = y2 - y1``; then
    ``l_t = a y_t + (1 - a)(l_{t-1} + b_{t-1})`` and
    ``b_t = b (l_t - l_{t-1}) + (1 - b) b_{t-1}``.
    A training window is bounded (1,440 rows), so collecting it per series is safe.
    """
    keys = list(keys)
    ys = F.transform(F.array_sort(F.collect_list(F.when(F.col("y").isNotNull(), F.struct("idx", "y")))),
                     lambda s: s["y"])
    per = training.groupBy(*keys).agg(ys.alias("_ys"))
    per = per.where(F.size("_ys") >= 2)
    a, b = F.lit(alpha), F.lit(beta)
    init = F.struct(F.col("_ys")[0].alias("l"), (F.col("_ys")[1] - F.col("_ys")[0]).alias("b"))

    def step(acc, y):
        lev = a * y + (F.lit(1.0) - a) * (acc["l"] + acc["b"])
        return F.struct(lev.alias("l"), (b * (lev - acc["l"]) + (F.lit(1.0) - b) * acc["b"]).alias("b"))

    rest = F.slice(F.col("_ys"), 2, F.size("_ys") - 1)
    st = per.withColumn("_s", F.aggregate(rest, init, step))
    return st.select(*keys, F.col("_s.l").alias("level"), F.col("_s.b").alias("trend"))


def holt_smoothing(training: DataFrame, future: DataFrame, keys: Sequence[str],
                   alpha: float = ALPHA, beta: float = BETA) -> DataFrame:
    """Holt forecasts ``l_n + h b_n`` at each future midnight, with the final level and trend."""
    keys = list(keys)
    st = holt_state(training, keys, alpha, beta)
    fut = future.where(F.col("is_midnight"))
    carry = [] if "code" in keys else ["code"]
    return fut.join(st, keys).select(
        *keys, *carry, F.col("ds").alias("time_stamp"),
        (F.col("level") + F.col("h") * F.col("trend")).alias("pred_amp_sum"), "level", "trend")
