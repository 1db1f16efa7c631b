"""Reference SQL (DuckDB) for the statuses of the request-file run.

A forecast request sees the stored hourly table, or, when a successful summary
request for its code comes at or before its file in (received_at, batch_id)
order, the stored table upserted with that code's new summary rows.  The
statement assumes every accepted fit succeeds.
"""

from upkeep.plans.intake_sql import PARSED_REQUESTS_CTES
from upkeep.plans.telemetry_sql import DENSE_GRID_CTES

PROCESS_REQUEST_BATCHES_SQL = DENSE_GRID_CTES + ", " + PARSED_REQUESTS_CTES.replace("WITH bodies AS", "bodies AS", 1) + """
, etl AS (
    SELECT p.batch_id, p.received_at, p.kind, p.pos, p.inst_id, p.code,
           CASE WHEN p.code IS NULL OR p.code NOT IN (SELECT code FROM complete) THEN 'missing_tag'
                WHEN len(e.empty_roles) > 0 THEN 'empty_signal' ELSE 'success' END AS result
    FROM parsed p LEFT JOIN empty e ON e.code = p.code
    WHERE p.kind = 'ETL' AND NOT p.bad_json
), first_etl AS (
    SELECT code, min((received_at, batch_id)) AS fo FROM etl WHERE result = 'success' GROUP BY code
), new_rows AS (
    SELECT code, time_stamp, pamp_avg FROM untrimmed
    WHERE code IN (SELECT code FROM first_etl)
    QUALIFY time_stamp > min(time_stamp) OVER (PARTITION BY code) AND time_stamp < max(time_stamp) OVER (PARTITION BY code)
), merged AS (
    SELECT h.code, h.time_stamp, h.pamp_avg FROM hourly_summary h
    WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.code = h.code AND n.time_stamp = h.time_stamp)
    UNION ALL
    SELECT code, time_stamp, pamp_avg FROM new_rows
), q_req AS (
    SELECT p.batch_id, p.pos, p.code, p.anchor, coalesce((p.received_at, p.batch_id) >= f.fo, false) AS sees_new
    FROM parsed p LEFT JOIN first_etl f ON f.code = p.code
    WHERE p.kind = 'CPR' AND NOT p.bad_json AND p.anchor IS NOT NULL
), q_lb AS (
    SELECT r.batch_id, r.pos, r.anchor, h.time_stamp FROM q_req r JOIN hourly_summary h
      ON NOT r.sees_new AND h.code = r.code AND h.time_stamp > r.anchor - INTERVAL 280 DAY
    UNION ALL
    SELECT r.batch_id, r.pos, r.anchor, h.time_stamp FROM q_req r JOIN merged h
      ON r.sees_new AND h.code = r.code AND h.time_stamp > r.anchor - INTERVAL 280 DAY
), q_bounds AS (
    SELECT batch_id, pos, any_value(anchor) AS anchor, min(time_stamp) AS f, max(time_stamp) AS l
    FROM q_lb GROUP BY batch_id, pos
), q_grid AS (
    SELECT batch_id, pos, anchor, ds,
           row_number() OVER (PARTITION BY batch_id, pos ORDER BY ds) - 1 AS idx
    FROM (SELECT batch_id, pos, anchor, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS ds FROM q_bounds)
), q_anchor AS (
    SELECT batch_id, pos, idx AS anchor_idx FROM q_grid
    QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY abs(epoch_us(ds) - epoch_us(anchor)), ds) = 1
), cpr AS (
    SELECT p.batch_id, p.kind, p.pos, p.inst_id, p.code,
           CASE WHEN p.anchor IS NULL THEN 'missing_anchor'
                WHEN b.batch_id IS NULL THEN 'no_history'
                WHEN a.anchor_idx < 1440 THEN 'short_history' ELSE 'success' END AS result
    FROM parsed p
    LEFT JOIN q_bounds b ON b.batch_id = p.batch_id AND b.pos = p.pos
    LEFT JOIN q_anchor a ON a.batch_id = p.batch_id AND a.pos = p.pos
    WHERE p.kind = 'CPR' AND NOT p.bad_json
), statuses AS (
    SELECT batch_id, kind, pos, inst_id, code, result FROM etl
    UNION ALL
    SELECT batch_id, kind, pos, inst_id, code, result FROM cpr
    UNION ALL
    SELECT batch_id, NULL, NULL, NULL, NULL, 'invalid_json' FROM parsed WHERE bad_json
)
SELECT batch_id, kind, pos, inst_id, code, result,
       CAST(CASE WHEN result = 'success' THEN 2 ELSE -1 END AS INTEGER) AS output
FROM statuses
"""
