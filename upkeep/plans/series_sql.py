"""Reference SQL (DuckDB) for the forecast-input and whole-history series jobs.

These use plain windows over each whole series (lag, lead, running sums and
forward-looking frames), where the Spark jobs split scans into weekly buckets.
"""

from upkeep.plans.intake_sql import PARSED_REQUESTS_CTES

# Per request with an anchor: look-back rows, gapless grid, filled values, resets and cumulative current.
REQUEST_SERIES_CTES = PARSED_REQUESTS_CTES + """
, req AS (
    SELECT batch_id, pos, inst_id, code, anchor, received_at FROM parsed
    WHERE kind = 'CPR' AND NOT bad_json AND anchor IS NOT NULL
), lb AS (
    SELECT r.batch_id, r.pos, r.code, r.anchor, h.time_stamp, h.pamp_avg
    FROM req r JOIN hourly_summary h ON h.code = r.code AND h.time_stamp > r.anchor - INTERVAL 280 DAY
), sbounds AS (
    SELECT batch_id, pos, any_value(code) AS code, any_value(anchor) AS anchor,
           min(time_stamp) AS f, max(time_stamp) AS l
    FROM lb GROUP BY batch_id, pos
), grid AS (
    SELECT g.batch_id, g.pos, g.code, g.anchor, g.ds,
           CAST(row_number() OVER (PARTITION BY g.batch_id, g.pos ORDER BY g.ds) - 1 AS INTEGER) AS idx,
           x.pamp_avg, x.time_stamp IS NOT NULL AS present
    FROM (SELECT batch_id, pos, code, anchor, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS ds FROM sbounds) g
    LEFT JOIN lb x ON x.batch_id = g.batch_id AND x.pos = g.pos AND x.time_stamp = g.ds
), nb AS (
    SELECT *,
        last_value(CASE WHEN pamp_avg IS NOT NULL THEN {'i': idx, 'v': pamp_avg} END IGNORE NULLS)
            OVER (PARTITION BY batch_id, pos ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
        first_value(CASE WHEN pamp_avg IS NOT NULL THEN {'i': idx, 'v': pamp_avg} END IGNORE NULLS)
            OVER (PARTITION BY batch_id, pos ORDER BY idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
    FROM grid
), filled AS (
    SELECT batch_id, pos, code, anchor, ds, idx, pamp_avg, present,
           CASE WHEN pamp_avg IS NOT NULL THEN pamp_avg
                WHEN p IS NULL THEN NULL
                WHEN n IS NULL THEN p.v
                ELSE p.v + (n.v - p.v) * (idx - p.i) / (n.i - p.i) END AS value
    FROM nb
), flags AS (
    SELECT *, coalesce(value = 0, false) AS z FROM filled
), resets AS (
    SELECT *, z AND coalesce(lag(z, 1) OVER w, false) AND coalesce(lag(z, 2) OVER w, false)
              AND NOT coalesce(lead(z) OVER w, false) AS is_reset
    FROM flags WINDOW w AS (PARTITION BY batch_id, pos ORDER BY idx)
), segs AS (
    SELECT *, sum(CAST(is_reset AS INTEGER)) OVER (PARTITION BY batch_id, pos ORDER BY idx
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM resets
), cum AS (
    SELECT *, CASE WHEN value IS NULL THEN NULL
                   ELSE coalesce(sum(value) OVER (PARTITION BY batch_id, pos, seg ORDER BY idx
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) END AS y
    FROM segs
), anchors AS (
    SELECT batch_id, pos, code, anchor, ds AS anchor_ds, idx AS anchor_idx FROM cum
    QUALIFY row_number() OVER (PARTITION BY batch_id, pos
                               ORDER BY abs(epoch_us(ds) - epoch_us(anchor)), ds) = 1
), training AS (
    SELECT c.batch_id, c.pos, c.code, c.ds, c.idx, c.y FROM cum c JOIN anchors a USING (batch_id, pos)
    WHERE a.anchor_idx >= 1440 AND c.idx BETWEEN a.anchor_idx - 1439 AND a.anchor_idx
), future AS (
    SELECT t.batch_id, t.pos, t.code, h.h, t.ds_last + h.h * INTERVAL 1 HOUR AS ds, t.i0, t.idx_last
    FROM (SELECT batch_id, pos, any_value(code) AS code, max(ds) AS ds_last, min(idx) AS i0, max(idx) AS idx_last
          FROM training GROUP BY batch_id, pos) t
    CROSS JOIN (SELECT CAST(unnest(range(1, 1441)) AS INTEGER) AS h) h
)
"""

LOOKBACK_HISTORY_SQL = REQUEST_SERIES_CTES + """
SELECT batch_id, pos, code, anchor, time_stamp, pamp_avg FROM lb
"""

NO_HISTORY_REQUESTS_SQL = REQUEST_SERIES_CTES + """
SELECT r.batch_id, r.pos, r.inst_id, r.code, r.anchor,
       (SELECT max(h.time_stamp) FROM hourly_summary h WHERE h.code = r.code) AS last_stored
FROM req r WHERE NOT EXISTS (SELECT 1 FROM lb WHERE lb.batch_id = r.batch_id AND lb.pos = r.pos)
"""

HOURLY_GAP_GRID_SQL = REQUEST_SERIES_CTES + """
SELECT batch_id, pos, code, ds, idx, pamp_avg, present FROM grid
"""

INTERPOLATED_CURRENT_SQL = REQUEST_SERIES_CTES + """
SELECT batch_id, pos, code, ds, idx, value FROM filled
"""

SHUTDOWN_RUNS_SQL = REQUEST_SERIES_CTES + """
, isl AS (
    SELECT *, idx - row_number() OVER (PARTITION BY batch_id, pos, z ORDER BY idx) AS grp FROM flags
)
SELECT batch_id, pos, any_value(code) AS code, min(ds) AS run_start, max(ds) AS run_end,
       CAST(count(*) AS INTEGER) AS hours
FROM isl WHERE z GROUP BY batch_id, pos, grp HAVING count(*) >= 3
"""

CUMULATIVE_CURRENT_SQL = REQUEST_SERIES_CTES + """
SELECT batch_id, pos, code, ds, idx, y FROM cum
"""

NEAREST_ANCHOR_HOUR_SQL = REQUEST_SERIES_CTES + """
SELECT batch_id, pos, code, anchor, anchor_ds, anchor_idx FROM anchors
"""

SHORT_HISTORY_REQUESTS_SQL = REQUEST_SERIES_CTES + """
SELECT a.batch_id, a.pos, r.inst_id, a.code, a.anchor_idx
FROM anchors a JOIN req r USING (batch_id, pos) WHERE a.anchor_idx < 1440
"""

TRAINING_WINDOW_SQL = REQUEST_SERIES_CTES + """
SELECT batch_id, pos, code, ds, y FROM training
"""

FUTURE_HOUR_GRID_SQL = REQUEST_SERIES_CTES + """
SELECT batch_id, pos, code, h, ds, hour(ds) = 0 AND minute(ds) = 0 AND second(ds) = 0 AND microsecond(ds) = 0
       AS is_midnight
FROM future
"""

LINEAR_TREND_FORECAST_SQL = REQUEST_SERIES_CTES + """
, fit AS (
    SELECT t.batch_id, t.pos, regr_slope(t.y, t.idx - f.i0) AS b, regr_intercept(t.y, t.idx - f.i0) AS a,
           regr_count(t.y, t.idx - f.i0) AS n
    FROM training t JOIN (SELECT DISTINCT batch_id, pos, i0 FROM future) f USING (batch_id, pos)
    GROUP BY t.batch_id, t.pos
)
SELECT f.batch_id, f.pos, f.code, f.ds AS time_stamp, fit.a + fit.b * (f.idx_last - f.i0 + f.h) AS pred_amp_sum
FROM future f JOIN fit USING (batch_id, pos)
WHERE fit.n >= 2 AND hour(f.ds) = 0 AND minute(f.ds) = 0 AND second(f.ds) = 0
"""

HOLT_SMOOTHING_SQL = REQUEST_SERIES_CTES.replace("WITH bodies AS", "WITH RECURSIVE bodies AS", 1) + """
, ys AS (
    SELECT batch_id, pos, y, CAST(row_number() OVER (PARTITION BY batch_id, pos ORDER BY ds) AS INTEGER) AS rn
    FROM training WHERE y IS NOT NULL
), holt AS (
    SELECT a.batch_id, a.pos, 1 AS rn, a.y AS l, b.y - a.y AS b
    FROM ys a JOIN ys b ON b.batch_id = a.batch_id AND b.pos = a.pos AND b.rn = 2 WHERE a.rn = 1
    UNION ALL
    SELECT h.batch_id, h.pos, y.rn, 0.5 * y.y + 0.5 * (h.l + h.b) AS l,
           0.1 * ((0.5 * y.y + 0.5 * (h.l + h.b)) - h.l) + 0.9 * h.b AS b
    FROM holt h JOIN ys y ON y.batch_id = h.batch_id AND y.pos = h.pos AND y.rn = h.rn + 1
), final AS (
    SELECT batch_id, pos, l, b FROM holt QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY rn DESC) = 1
)
SELECT f.batch_id, f.pos, f.code, f.ds AS time_stamp, s.l + f.h * s.b AS pred_amp_sum, s.l AS level, s.b AS trend
FROM future f JOIN final s USING (batch_id, pos)
WHERE hour(f.ds) = 0 AND minute(f.ds) = 0 AND second(f.ds) = 0
"""

# Whole stored history per code: gapless grid, filled values, resets and cumulative current.
HISTORY_SERIES_CTES = """
WITH hb AS (
    SELECT code, min(time_stamp) AS f, max(time_stamp) AS l FROM hourly_summary GROUP BY code
), grid AS (
    SELECT g.code, g.ds, CAST(row_number() OVER (PARTITION BY g.code ORDER BY g.ds) - 1 AS INTEGER) AS idx,
           h.pamp_avg, h.time_stamp IS NOT NULL AS present
    FROM (SELECT code, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS ds FROM hb) g
    LEFT JOIN hourly_summary h ON h.code = g.code AND h.time_stamp = g.ds
), nb AS (
    SELECT *,
        last_value(CASE WHEN pamp_avg IS NOT NULL THEN {'i': idx, 'v': pamp_avg} END IGNORE NULLS)
            OVER (PARTITION BY code ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
        first_value(CASE WHEN pamp_avg IS NOT NULL THEN {'i': idx, 'v': pamp_avg} END IGNORE NULLS)
            OVER (PARTITION BY code ORDER BY idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
    FROM grid
), filled AS (
    SELECT code, ds, idx, pamp_avg, present,
           CASE WHEN pamp_avg IS NOT NULL THEN pamp_avg
                WHEN p IS NULL THEN NULL
                WHEN n IS NULL THEN p.v
                ELSE p.v + (n.v - p.v) * (idx - p.i) / (n.i - p.i) END AS value
    FROM nb
), flags AS (
    SELECT *, coalesce(value = 0, false) AS z FROM filled
), resets AS (
    SELECT *, z AND coalesce(lag(z, 1) OVER w, false) AND coalesce(lag(z, 2) OVER w, false)
              AND NOT coalesce(lead(z) OVER w, false) AS is_reset
    FROM flags WINDOW w AS (PARTITION BY code ORDER BY idx)
), segs AS (
    SELECT *, sum(CAST(is_reset AS INTEGER)) OVER (PARTITION BY code ORDER BY idx
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM resets
), cum AS (
    SELECT *, CASE WHEN value IS NULL THEN NULL
                   ELSE coalesce(sum(value) OVER (PARTITION BY code, seg ORDER BY idx
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) END AS y
    FROM segs
), capacity AS (
    SELECT code, capa_value * 24 * design_op_days AS threshold FROM equipment_capacity
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY design_op_days ASC NULLS LAST,
                               capa_value ASC NULLS LAST, plant ASC NULLS LAST) = 1
)
"""

SHUTDOWN_PERIODS_SQL = HISTORY_SERIES_CTES + """
, isl AS (
    SELECT *, idx - row_number() OVER (PARTITION BY code, z ORDER BY idx) AS grp FROM flags
)
SELECT code, min(ds) AS run_start, max(ds) AS run_end, CAST(count(*) AS INTEGER) AS hours,
       CAST(count(*) FILTER (WHERE NOT present OR pamp_avg IS NULL) AS INTEGER) AS filled_hours
FROM isl WHERE z GROUP BY code, grp HAVING count(*) >= 3
"""

HOURLY_HISTORY_GAPS_SQL = HISTORY_SERIES_CTES + """
, g AS (
    SELECT *, NOT present OR pamp_avg IS NULL AS gap FROM grid
), isl AS (
    SELECT *, idx - row_number() OVER (PARTITION BY code, gap ORDER BY idx) AS grp FROM g
)
SELECT code, min(ds) AS gap_start, max(ds) AS gap_end, CAST(count(*) AS INTEGER) AS hours,
       CASE WHEN count(*) FILTER (WHERE present) = 0 THEN 'missing'
            WHEN count(*) FILTER (WHERE present) = count(*) THEN 'null' ELSE 'mixed' END AS kind
FROM isl WHERE gap GROUP BY code, grp
"""

LOAD_SINCE_SHUTDOWN_SQL = HISTORY_SERIES_CTES + """
SELECT c.code, max(c.ds) AS last_hour, arg_max(c.y, c.idx) AS y,
       max(c.ds) FILTER (WHERE c.is_reset) AS last_reset, any_value(k.threshold) AS threshold,
       CASE WHEN any_value(k.threshold) = 0 THEN NULL ELSE arg_max(c.y, c.idx) / any_value(k.threshold) END AS share
FROM cum c LEFT JOIN capacity k ON k.code = c.code GROUP BY c.code
"""

SERVICE_CYCLE_HISTORY_SQL = HISTORY_SERIES_CTES + """
SELECT c.code, min(c.ds) AS cycle_start, max(c.ds) AS cycle_end, CAST(count(*) AS INTEGER) AS hours,
       last(c.y ORDER BY c.idx) AS load, any_value(k.threshold) AS threshold,
       min(c.ds) FILTER (WHERE c.y >= k.threshold) AS reached_at,
       c.seg = max(c.seg) OVER (PARTITION BY c.code) AS is_last
FROM cum c LEFT JOIN capacity k ON k.code = c.code GROUP BY c.code, c.seg
"""

FORECAST_ACCURACY_BACKTEST_SQL = HISTORY_SERIES_CTES + """
SELECT f.code, f.time_stamp, f.pred_amp_sum, c.y AS actual_y, abs(f.pred_amp_sum - c.y) AS abs_error
FROM load_forecast f JOIN cum c ON c.code = f.code AND c.ds = f.time_stamp
WHERE f.pred_amp_sum IS NOT NULL AND c.y IS NOT NULL
"""
