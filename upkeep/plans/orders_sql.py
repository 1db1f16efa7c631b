"""Reference SQL (DuckDB) for the threshold and work-order jobs."""

from upkeep.plans.calendar_sql import BUSINESS_DAY_CTES

CAPACITY_THRESHOLDS_SQL = """
SELECT code, plant, design_op_days, capa_value, capa_value * 24 * design_op_days AS threshold
FROM equipment_capacity
QUALIFY row_number() OVER (PARTITION BY code ORDER BY design_op_days ASC NULLS LAST,
                           capa_value ASC NULLS LAST, plant ASC NULLS LAST) = 1
"""

CROSSING_CTES = """
WITH th AS (""" + CAPACITY_THRESHOLDS_SQL + """), crossing AS (
    SELECT f.code, any_value(t.threshold) AS threshold, min(f.time_stamp) AS crossing_ts,
           arg_min(f.pred_amp_sum, f.time_stamp) AS pred_amp_sum
    FROM load_forecast f JOIN th t ON t.code = f.code
    WHERE t.threshold IS NOT NULL AND f.pred_amp_sum >= t.threshold AND f.pred_amp_sum < t.threshold + 1000000
    GROUP BY f.code
)
"""

FIRST_THRESHOLD_CROSSING_SQL = CROSSING_CTES + """
SELECT code, threshold, crossing_ts, pred_amp_sum FROM crossing
"""

WORK_ORDER_SCHEDULE_SQL = CROSSING_CTES + ", days AS (SELECT DISTINCT CAST(crossing_ts AS DATE) AS day FROM crossing), " \
    + BUSINESS_DAY_CTES.replace("WITH hol AS", "hol AS", 1) + """
SELECT c.code, a.adjusted AS pred_date, '정기' AS work_type, '' AS remark
FROM crossing c JOIN adjusted a ON a.day = CAST(c.crossing_ts AS DATE)
WHERE a.adjusted IS NOT NULL
"""

LATEST_WORK_ORDERS_SQL = """
SELECT code, pred_date, work_type, remark, txn_time, count(*) OVER (PARTITION BY code) AS orders
FROM work_order_log
QUALIFY row_number() OVER (PARTITION BY code ORDER BY txn_time DESC, pred_date DESC, remark DESC NULLS LAST) = 1
"""

UNSCHEDULED_CROSSINGS_SQL = CROSSING_CTES + ", days AS (SELECT DISTINCT CAST(crossing_ts AS DATE) AS day FROM crossing), " \
    + BUSINESS_DAY_CTES.replace("WITH hol AS", "hol AS", 1) + """
SELECT c.code, c.crossing_ts, 'no_business_day' AS result
FROM crossing c JOIN adjusted a ON a.day = CAST(c.crossing_ts AS DATE)
WHERE a.adjusted IS NULL
"""
