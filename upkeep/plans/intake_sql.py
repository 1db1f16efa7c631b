"""Reference SQL (DuckDB) for the request-file jobs, using DuckDB's own JSON functions."""

# One row per request element of a valid JSON object body, plus one row per invalid body.
PARSED_REQUESTS_CTES = """
WITH bodies AS (
    SELECT batch_id, received_at, body, ok, CASE WHEN ok THEN body END AS jbody
    FROM (SELECT batch_id, received_at, body,
                 coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok
          FROM request_batches)
), items AS (
    SELECT b.batch_id, b.received_at, k.kind, CAST(i.pos AS INTEGER) AS pos,
           json_extract(b.jbody, '$.' || k.kind || '[' || i.pos || ']') AS item
    FROM bodies b
    CROSS JOIN (VALUES ('ETL'), ('CPR')) k(kind)
    CROSS JOIN LATERAL (
        SELECT unnest(range(CAST(coalesce(json_array_length(json_extract(b.jbody, '$.' || k.kind)), 0) AS BIGINT))) AS pos
    ) i
    WHERE b.ok
), typed AS (
    SELECT batch_id, received_at, kind, pos,
           json_extract_string(item, '$.inst_id') AS inst_id,
           CASE WHEN json_type(item, '$.parameter.code') = 'VARCHAR' THEN json_extract_string(item, '$.parameter.code')
                WHEN json_type(item, '$.parameter.code') IN ('BIGINT', 'UBIGINT')
                    THEN CAST(json_extract(item, '$.parameter.code') AS VARCHAR) END AS code,
           CASE WHEN kind = 'CPR' AND json_type(item, '$.parameter.time_stamp') = 'VARCHAR'
                THEN json_extract_string(item, '$.parameter.time_stamp') END AS anchor_text
    FROM items
), parsed AS (
    SELECT batch_id, received_at, kind, pos, inst_id, code,
           CASE WHEN regexp_matches(anchor_text, '^\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}:\\d{2})?$')
                THEN try_cast(anchor_text AS TIMESTAMP) END AS anchor,
           false AS bad_json, anchor_text
    FROM typed
    UNION ALL
    SELECT batch_id, received_at, NULL, NULL, NULL, NULL, NULL, true, NULL FROM bodies WHERE NOT ok
)
"""

PARSE_REQUEST_BATCHES_SQL = PARSED_REQUESTS_CTES + """
SELECT batch_id, received_at, kind, pos, inst_id, code, anchor, bad_json FROM parsed
"""

MISSING_ANCHOR_REQUESTS_SQL = PARSED_REQUESTS_CTES + """
SELECT batch_id, pos, inst_id, code, anchor_text FROM parsed
WHERE kind = 'CPR' AND NOT bad_json AND anchor IS NULL
"""

MISSING_TAG_REQUESTS_SQL = PARSED_REQUESTS_CTES + """
, roles AS (
    SELECT DISTINCT code, CASE description WHEN '전류' THEN 'amp' WHEN '전류시간당합계' THEN 'amp_total'
                                   WHEN 'GAS_VALVE' THEN 'valve' END AS role
    FROM tag_master
), missing AS (
    SELECT p.batch_id, p.pos, p.inst_id, p.code,
           list_sort(list_filter(['amp', 'amp_total', 'valve'],
                                 lambda r: NOT list_contains(coalesce(h.have, []), r))) AS missing_roles
    FROM parsed p
    LEFT JOIN (SELECT code, list(role) AS have FROM roles WHERE role IS NOT NULL GROUP BY code) h
      ON h.code = p.code
    WHERE p.kind = 'ETL' AND NOT p.bad_json
)
SELECT * FROM missing WHERE len(missing_roles) > 0
"""

DUPLICATE_REQUEST_FILES_SQL = """
SELECT arg_min(batch_id, (received_at, batch_id)) AS first_batch_id, count(*) AS copies,
       list_sort(list(batch_id)) AS batch_ids, max(received_at) AS last_received
FROM request_batches GROUP BY body HAVING count(*) >= 2
"""
