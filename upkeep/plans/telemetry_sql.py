"""Reference SQL (DuckDB) for the telemetry jobs, computed a different way: on a dense one-second grid.

The jobs in :mod:`upkeep.plans.telemetry` never build one row per second; these
statements do, holding each signal's latest sample at every second, so
comparing the two checks the interval form.  They run over views named after the stored tables.
"""

# Role resolution, last-arrival cleaning, named signals, spans and the dense grid.
DENSE_GRID_CTES = """
WITH roles AS (
    SELECT code, tag_id,
           CASE description WHEN '전류' THEN 'amp' WHEN '전류시간당합계' THEN 'amp_total'
                            WHEN 'GAS_VALVE' THEN 'valve' END AS role
    FROM tag_master
), chosen AS (
    SELECT code, role, min(tag_id) AS tag_id, count(*) AS n_tags
    FROM roles WHERE role IS NOT NULL GROUP BY code, role
), complete AS (
    SELECT code FROM chosen GROUP BY code HAVING count(DISTINCT role) = 3
), a_clean AS (
    SELECT tag_id, time_stamp, CASE WHEN isnan(tag_val) THEN NULL ELSE tag_val END AS v, seq
    FROM analog_samples WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tag_id, time_stamp ORDER BY seq DESC) = 1
), d_clean AS (
    SELECT tag_id, time_stamp, tag_val AS v, seq
    FROM digital_samples WHERE time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tag_id, time_stamp ORDER BY seq DESC) = 1
), named AS MATERIALIZED (
    SELECT c.code, c.role, a.time_stamp, a.v AS num_val, CAST(NULL AS VARCHAR) AS str_val, a.seq
    FROM a_clean a JOIN chosen c ON a.tag_id = c.tag_id AND c.role IN ('amp', 'amp_total')
    UNION ALL
    SELECT c.code, c.role, d.time_stamp, CAST(NULL AS DOUBLE), d.v, d.seq
    FROM d_clean d JOIN chosen c ON d.tag_id = c.tag_id AND c.role = 'valve'
), bounds AS (
    SELECT code, role,
           min(time_stamp) FILTER (WHERE coalesce(CAST(num_val AS VARCHAR), str_val) IS NOT NULL) AS first_valid,
           max(time_stamp) FILTER (WHERE coalesce(CAST(num_val AS VARCHAR), str_val) IS NOT NULL) AS last_valid,
           count(*) AS samples, min(time_stamp) AS earliest
    FROM named GROUP BY code, role
), valve_first AS (
    SELECT code, time_stamp AS vf_ts, str_val AS vf_val FROM named WHERE role = 'valve'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY time_stamp) = 1
), spans AS (
    SELECT k.code,
           CASE WHEN count(b.first_valid) = 3 THEN min(b.first_valid) END AS span_start,
           CASE WHEN count(b.first_valid) = 3 THEN min(b.last_valid) END AS span_end,
           date_trunc('second', min(b.earliest)) AS grid_start,
           any_value(v.vf_ts) AS vf_ts,
           coalesce(any_value(v.vf_val) = 'OPEN', false) AS valve_opens_first
    FROM complete k LEFT JOIN bounds b ON b.code = k.code LEFT JOIN valve_first v ON v.code = k.code
    GROUP BY k.code
), live AS (
    SELECT *, date_trunc('second', span_end) AS grid_end FROM spans WHERE span_start IS NOT NULL
), sig AS MATERIALIZED (
    SELECT n.code, n.role, n.time_stamp, n.num_val, n.str_val FROM named n JOIN live l ON l.code = n.code
    UNION ALL
    SELECT code, 'valve', span_start, NULL, 'OPEN' FROM live WHERE valve_opens_first AND span_start < vf_ts
), grid AS MATERIALIZED (
    SELECT code, unnest(generate_series(grid_start, grid_end, INTERVAL 1 SECOND)) AS s FROM live
), held AS MATERIALIZED (
    SELECT code, s, role,
           last_value(CASE WHEN is_sample THEN {'n': num_val, 'x': str_val} END IGNORE NULLS)
               OVER (PARTITION BY code, role ORDER BY t, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h,
           is_sample
    FROM (
        SELECT g.code, r.role, g.s AS t, 1 AS k, g.s, CAST(NULL AS DOUBLE) AS num_val,
               CAST(NULL AS VARCHAR) AS str_val, false AS is_sample
        FROM grid g CROSS JOIN (VALUES ('amp'), ('amp_total'), ('valve')) r(role)
        UNION ALL
        SELECT code, role, time_stamp, 0, NULL, num_val, str_val, true FROM sig
    )
), g_amp AS (
    SELECT code, s, h.n AS amp FROM held WHERE role = 'amp' AND NOT is_sample
), g_tot AS (
    SELECT code, s, h.n AS amp_total FROM held WHERE role = 'amp_total' AND NOT is_sample
), g_valve AS (
    SELECT code, s, h.x AS valve FROM held WHERE role = 'valve' AND NOT is_sample
), dense AS MATERIALIZED (
    SELECT a.code, a.s, a.amp, t.amp_total, v.valve,
           CASE WHEN v.valve = 'OPEN' THEN a.amp ELSE 0.0 END AS pamp,
           CASE WHEN v.valve = 'OPEN' THEN 0 ELSE 1 END AS non_process
    FROM g_amp a JOIN g_tot t USING (code, s) JOIN g_valve v USING (code, s)
), measures AS (
    SELECT code, date_trunc('hour', s) AS time_stamp,
           max(amp) AS amp_max, min(amp) AS amp_min, avg(amp) AS amp_avg,
           max(pamp) AS pamp_max, min(pamp) AS pamp_min, avg(pamp) AS pamp_avg,
           max(amp_total) AS amp_sum, CAST(sum(non_process) AS BIGINT) AS non_process
    FROM dense GROUP BY code, date_trunc('hour', s)
), empty AS (
    SELECT k.code,
           list_sort(list_filter([CASE WHEN coalesce(e.n_amp, 0) = 0 THEN 'amp' END,
                                  CASE WHEN coalesce(e.n_tot, 0) = 0 THEN 'amp_total' END,
                                  CASE WHEN coalesce(e.n_valve, 0) = 0 THEN 'valve' END], lambda x: x IS NOT NULL))
               AS empty_roles
    FROM complete k LEFT JOIN (
        SELECT code, count(amp) AS n_amp, count(amp_total) AS n_tot, count(valve) AS n_valve
        FROM dense GROUP BY code) e ON e.code = k.code
), complete_hours AS (
    SELECT m.* FROM measures m JOIN empty e ON e.code = m.code AND len(e.empty_roles) = 0
    WHERE amp_max IS NOT NULL AND amp_min IS NOT NULL AND amp_avg IS NOT NULL AND pamp_max IS NOT NULL
      AND pamp_min IS NOT NULL AND pamp_avg IS NOT NULL AND amp_sum IS NOT NULL AND non_process IS NOT NULL
), untrimmed AS (
    SELECT code, time_stamp, amp_max, amp_min, amp_avg, pamp_max, pamp_min, pamp_avg, amp_sum,
           CASE WHEN amp_max + amp_min + amp_avg + pamp_max + pamp_min + pamp_avg = 0
                THEN CAST(3600 AS BIGINT) ELSE non_process END AS non_process,
           non_process AS non_process_before
    FROM complete_hours
)
"""

HOURLY_CURRENT_STATS_SQL = DENSE_GRID_CTES + """
SELECT code, time_stamp, amp_max, amp_min, amp_avg FROM measures
"""

HOURLY_PROCESS_CURRENT_STATS_SQL = DENSE_GRID_CTES + """
SELECT code, time_stamp, pamp_max, pamp_min, pamp_avg FROM measures
"""

HOURLY_METER_TOTAL_SQL = DENSE_GRID_CTES + """
SELECT code, time_stamp, amp_sum FROM measures
"""

HOURLY_NON_PROCESS_SECONDS_SQL = DENSE_GRID_CTES + """
SELECT code, time_stamp, non_process FROM measures
"""

UNTRIMMED_HOURLY_SUMMARY_SQL = DENSE_GRID_CTES + """
SELECT code, time_stamp, amp_max, amp_min, amp_avg, pamp_max, pamp_min, pamp_avg, amp_sum, non_process
FROM untrimmed
"""

IDLE_HOUR_OVERRIDE_SQL = DENSE_GRID_CTES + """
SELECT code, time_stamp, non_process_before FROM untrimmed
WHERE amp_max + amp_min + amp_avg + pamp_max + pamp_min + pamp_avg = 0 AND non_process_before < 3600
"""

EQUIPMENT_HOURLY_SUMMARY_SQL = DENSE_GRID_CTES + """
SELECT code, time_stamp, amp_max, amp_min, amp_avg, pamp_max, pamp_min, pamp_avg, amp_sum, non_process
FROM untrimmed
QUALIFY time_stamp > min(time_stamp) OVER (PARTITION BY code) AND time_stamp < max(time_stamp) OVER (PARTITION BY code)
"""

EMPTY_SIGNAL_CHECK_SQL = DENSE_GRID_CTES + """
SELECT code, empty_roles FROM empty WHERE len(empty_roles) > 0
"""

FIRST_WHOLE_HOUR_SQL = DENSE_GRID_CTES + """
SELECT l.code, f.first_hour FROM live l LEFT JOIN (
    SELECT code, min(s) AS first_hour FROM dense
    WHERE minute(s) = 0 AND second(s) = 0 AND (amp IS NOT NULL OR amp_total IS NOT NULL OR valve IS NOT NULL)
    GROUP BY code) f ON f.code = l.code
"""

COMMON_SPAN_SQL = DENSE_GRID_CTES + """
SELECT code, grid_start, date_trunc('second', span_end) AS grid_end, span_start, span_end, valve_opens_first
FROM spans
"""

SIGNAL_BOUNDS_SQL = DENSE_GRID_CTES + """
SELECT code, role, first_valid, last_valid, samples FROM bounds
"""

NAMED_SIGNALS_SQL = DENSE_GRID_CTES + """
SELECT code, role, time_stamp, num_val, str_val, seq FROM named
"""

ALIGNED_STATE_INTERVALS_SQL = DENSE_GRID_CTES + """
, flagged AS (
    SELECT *, CASE WHEN lag(s) OVER w IS NULL
                     OR lag(amp) OVER w IS DISTINCT FROM amp
                     OR lag(amp_total) OVER w IS DISTINCT FROM amp_total
                     OR lag(valve) OVER w IS DISTINCT FROM valve THEN 1 ELSE 0 END AS new_run
    FROM dense WINDOW w AS (PARTITION BY code ORDER BY s)
), numbered AS (
    SELECT *, sum(new_run) OVER (PARTITION BY code ORDER BY s) AS run_id FROM flagged
)
SELECT code, min(s) AS start_ts, max(s) + INTERVAL 1 SECOND AS end_ts, CAST(count(*) AS BIGINT) AS seconds,
       any_value(amp) AS amp, any_value(amp_total) AS amp_total, any_value(valve) AS valve
FROM numbered GROUP BY code, run_id
"""

SECOND_GRID_WINDOW_SQL = DENSE_GRID_CTES + """
SELECT code, s AS second_ts, amp, amp_total, valve, pamp, CAST(non_process AS INTEGER) AS non_process
FROM dense WHERE s >= TIMESTAMP '2026-02-26 06:00:00' AND s < TIMESTAMP '2026-02-26 07:00:00'
"""

TAG_ROLE_RESOLUTION_SQL = DENSE_GRID_CTES + """
SELECT code, role, tag_id, n_tags FROM chosen
"""

CLEAN_ANALOG_SAMPLES_SQL = DENSE_GRID_CTES + """
SELECT tag_id, time_stamp, v AS tag_val, seq FROM a_clean
"""

CLEAN_DIGITAL_SAMPLES_SQL = DENSE_GRID_CTES + """
SELECT tag_id, time_stamp, v AS tag_val, seq FROM d_clean
"""

VALVE_STATE_ANOMALIES_SQL = DENSE_GRID_CTES + """
SELECT tag_id, v AS tag_val, count(*) AS samples, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM d_clean WHERE v IS NULL OR v NOT IN ('OPEN', 'CLOSE') GROUP BY tag_id, v
"""

TAG_CATALOG_ISSUES_SQL = DENSE_GRID_CTES + """
, counts AS (
    SELECT t.code,
           count(*) FILTER (WHERE r.role = 'amp') AS n_amp,
           count(*) FILTER (WHERE r.role = 'amp_total') AS n_tot,
           count(*) FILTER (WHERE r.role = 'valve') AS n_valve
    FROM (SELECT DISTINCT code FROM tag_master) t LEFT JOIN roles r ON r.code = t.code AND r.role IS NOT NULL
    GROUP BY t.code
), lists AS (
    SELECT code,
           list_filter([CASE WHEN n_amp = 0 THEN 'amp' END, CASE WHEN n_tot = 0 THEN 'amp_total' END,
                        CASE WHEN n_valve = 0 THEN 'valve' END], lambda x: x IS NOT NULL) AS missing_roles,
           list_filter([CASE WHEN n_amp >= 2 THEN 'amp' END, CASE WHEN n_tot >= 2 THEN 'amp_total' END,
                        CASE WHEN n_valve >= 2 THEN 'valve' END], lambda x: x IS NOT NULL) AS duplicated_roles
    FROM counts
)
SELECT code, missing_roles, duplicated_roles FROM lists WHERE len(missing_roles) > 0 OR len(duplicated_roles) > 0
"""

SAMPLE_QUARANTINE_SQL = """
WITH raw AS (
    SELECT 'analog' AS source, tag_id, time_stamp, seq FROM analog_samples
    UNION ALL
    SELECT 'digital', tag_id, time_stamp, seq FROM digital_samples
), per_seq AS (
    SELECT source, seq, any_value(tag_id) AS tag_id, any_value(time_stamp) AS time_stamp, count(*) AS copies
    FROM raw GROUP BY source, seq
), latest AS (
    SELECT source, tag_id, time_stamp, max(seq) AS max_seq FROM per_seq
    WHERE time_stamp IS NOT NULL GROUP BY source, tag_id, time_stamp
), reasons AS (
    SELECT p.*, CASE WHEN p.time_stamp IS NULL THEN 'null_time'
                     WHEN p.tag_id NOT IN (SELECT tag_id FROM tag_master) THEN 'unknown_tag'
                     WHEN p.seq < l.max_seq THEN 'superseded' END AS reason
    FROM per_seq p LEFT JOIN latest l
      ON l.source = p.source AND l.tag_id = p.tag_id AND l.time_stamp = p.time_stamp
)
SELECT source, seq, tag_id, time_stamp, reason, copies FROM reasons WHERE reason IS NOT NULL
"""

DUPLICATE_SAMPLE_REPORT_SQL = """
WITH raw AS (
    SELECT 'analog' AS source, tag_id, time_stamp, seq FROM analog_samples WHERE time_stamp IS NOT NULL
    UNION ALL
    SELECT 'digital', tag_id, time_stamp, seq FROM digital_samples WHERE time_stamp IS NOT NULL
), per_seq AS (
    SELECT source, tag_id, seq, max(time_stamp) AS time_stamp, count(*) AS n FROM raw GROUP BY source, tag_id, seq
), late AS (
    SELECT *, time_stamp < max(time_stamp) OVER (PARTITION BY source, tag_id ORDER BY seq
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
    FROM per_seq
), stamps AS (
    SELECT source, tag_id, count(*) FILTER (WHERE k >= 2) AS corrected_stamps
    FROM (SELECT source, tag_id, time_stamp, count(*) AS k FROM per_seq GROUP BY source, tag_id, time_stamp)
    GROUP BY source, tag_id
)
SELECT l.source, l.tag_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_seq,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats, any_value(s.corrected_stamps) AS corrected_stamps,
       count(*) FILTER (WHERE is_late) AS late_rows
FROM late l JOIN stamps s ON s.source = l.source AND s.tag_id = l.tag_id
GROUP BY l.source, l.tag_id
"""

HELD_SIGNAL_INTERVALS_SQL = DENSE_GRID_CTES + """
, covered AS (
    SELECT code, role, s, h.n AS num_val, h.x AS str_val FROM held WHERE NOT is_sample AND h IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(s) OVER w IS NULL OR lag(s) OVER w <> s - INTERVAL 1 SECOND
                     OR lag(num_val) OVER w IS DISTINCT FROM num_val
                     OR lag(str_val) OVER w IS DISTINCT FROM str_val THEN 1 ELSE 0 END AS new_run
    FROM covered WINDOW w AS (PARTITION BY code, role ORDER BY s)
), numbered AS (
    SELECT *, sum(new_run) OVER (PARTITION BY code, role ORDER BY s) AS run_id FROM flagged
)
SELECT code, role, min(s) AS start_ts, max(s) + INTERVAL 1 SECOND AS end_ts,
       any_value(num_val) AS num_val, any_value(str_val) AS str_val
FROM numbered GROUP BY code, role, run_id
"""

SUMMARY_STATUS_SQL = DENSE_GRID_CTES + """
SELECT t.code, CASE WHEN k.code IS NULL THEN 'missing_tag' WHEN len(e.empty_roles) > 0 THEN 'empty_signal'
                    ELSE 'success' END AS result
FROM (SELECT DISTINCT code FROM tag_master) t
LEFT JOIN complete k ON k.code = t.code LEFT JOIN empty e ON e.code = t.code
"""

# One row per measure of every judged hour, compared one by one and gathered again per hour.
STORED_HOURS_AUDIT_SQL = DENSE_GRID_CTES + """
, fresh AS (
    SELECT * FROM untrimmed
    QUALIFY time_stamp > min(time_stamp) OVER (PARTITION BY code) AND time_stamp < max(time_stamp) OVER (PARTITION BY code)
), judged AS (
    SELECT h.* FROM hourly_summary h
    WHERE h.time_stamp >= (SELECT min(f.time_stamp) FROM fresh f WHERE f.code = h.code)
      AND h.time_stamp <= (SELECT max(f.time_stamp) FROM fresh f WHERE f.code = h.code)
), old AS (
    UNPIVOT (SELECT code, time_stamp, CAST(COLUMNS(['amp_max', 'amp_min', 'amp_avg', 'pamp_max', 'pamp_min', 'pamp_avg', 'amp_sum', 'non_process']) AS DOUBLE) FROM judged)
    ON COLUMNS(* EXCLUDE (code, time_stamp)) INTO NAME measure VALUE v
), new AS (
    UNPIVOT (SELECT code, time_stamp, CAST(COLUMNS(['amp_max', 'amp_min', 'amp_avg', 'pamp_max', 'pamp_min', 'pamp_avg', 'amp_sum', 'non_process']) AS DOUBLE) FROM fresh)
    ON COLUMNS(* EXCLUDE (code, time_stamp)) INTO NAME measure VALUE v
), differing AS (
    SELECT code, time_stamp, list(measure ORDER BY measure) AS changed_measures
    FROM (SELECT * FROM old WHERE NOT isnan(v)) o FULL JOIN (SELECT * FROM new WHERE NOT isnan(v)) n USING (code, time_stamp, measure)
    WHERE o.v IS NULL OR n.v IS NULL OR abs(o.v - n.v) > 1e-6 * greatest(abs(o.v), abs(n.v))
    GROUP BY code, time_stamp
)
SELECT f.code, f.time_stamp, 'missing' AS issue, CAST([] AS VARCHAR[]) AS changed_measures, CAST(NULL AS TIMESTAMP) AS txn_time
FROM fresh f ANTI JOIN judged j USING (code, time_stamp)
UNION ALL
SELECT j.code, j.time_stamp, 'unsupported', CAST([] AS VARCHAR[]), j.txn_time
FROM judged j ANTI JOIN fresh f USING (code, time_stamp)
UNION ALL
SELECT code, time_stamp, 'changed', d.changed_measures, j.txn_time
FROM judged j JOIN differing d USING (code, time_stamp) SEMI JOIN fresh f USING (code, time_stamp)
"""
