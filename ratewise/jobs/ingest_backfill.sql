-- The raw table after merging the backfill batch.
WITH payloads AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) AS copy FROM rate_payloads) AS c
    WHERE copy = 1),
docs AS (
    SELECT *,
           coalesce(http_status = 200, false) AND body IS NOT NULL AS http_ok,
           CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS is_object,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_type(body, '$.observations') END AS obs_type
    FROM payloads),
elements AS (
    SELECT d.payload_id, d.series_id, o.i AS pos, json_extract(d.body, '$.observations[' || o.i || ']') AS e
    FROM docs d, range(CAST(CASE WHEN d.obs_type = 'ARRAY' THEN json_array_length(d.body, '$.observations') ELSE 0 END AS BIGINT)) AS o(i)
    WHERE d.http_ok AND d.is_object),
cells AS (
    SELECT payload_id, series_id, pos,
           coalesce(json_type(e) = 'OBJECT', false) AS is_obj,
           CASE WHEN json_type(e) = 'OBJECT' THEN e ->> '$.d' END AS d,
           CASE WHEN json_type(e) = 'OBJECT' THEN json_extract(e, '$."' || series_id || '"') END AS cell
    FROM elements),
facts AS (
    SELECT *,
           coalesce(json_type(cell) = 'OBJECT', false) AS cell_obj,
           CASE WHEN json_type(cell) = 'OBJECT' THEN json_type(cell, '$.v') END AS vt,
           CASE WHEN json_type(cell) = 'OBJECT' THEN cell ->> '$.v' END AS v
    FROM cells),
flags AS (
    SELECT *,
           is_obj AND cell IS NOT NULL AND NOT cell_obj AS bad_cell,
           is_obj AND coalesce(d <> '', false)
               AND NOT coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_strptime(d, '%Y-%m-%d') IS NOT NULL, false) AS bad_date,
           coalesce(v <> '', false)
               AND NOT (vt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
                        OR (vt = 'VARCHAR' AND regexp_full_match(trim(v, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN'))) AS bad_value,
           is_obj AND coalesce(d <> '', false) AND coalesce(v <> '', false) AS kept
    FROM facts),
per_doc AS (
    SELECT payload_id, bool_or(NOT is_obj) AS any_not_obj, bool_or(bad_cell) AS any_bad_cell,
           bool_or(bad_date) AS any_bad_date, bool_or(bad_value) AS any_bad_value,
           count(*) FILTER (WHERE kept) AS n_kept
    FROM flags GROUP BY payload_id),
judged AS (
    SELECT d.payload_id, d.request_id, d.series_id, d.fetched_at, d.http_status,
           CASE WHEN NOT d.http_ok THEN 'http'
                WHEN NOT coalesce(d.is_object, false) THEN 'not_json'
                WHEN d.obs_type IS NOT NULL AND (d.obs_type <> 'ARRAY' OR coalesce(f.any_not_obj, false)) THEN 'bad_observations'
                WHEN coalesce(f.any_bad_cell, false) THEN 'bad_cell'
                WHEN coalesce(f.any_bad_date, false) THEN 'bad_date'
                WHEN coalesce(f.any_bad_value, false) THEN 'bad_value' END AS reason,
           CASE WHEN d.obs_type = 'ARRAY' THEN json_array_length(d.body, '$.observations') END AS n_elements,
           coalesce(f.n_kept, 0) AS n_kept
    FROM docs d LEFT JOIN per_doc f ON f.payload_id = d.payload_id),
obs_rows AS (
    SELECT f.payload_id, f.series_id, f.pos, CAST(f.d AS DATE) AS observation_date,
           CAST(CASE WHEN f.vt = 'VARCHAR' THEN trim(f.v, ' ') ELSE f.v END AS DOUBLE) AS value
    FROM flags f JOIN judged j ON j.payload_id = f.payload_id
    WHERE j.reason IS NULL AND f.kept),
latest AS (
    SELECT request_id, payload_id, series_id, fetched_at, n_kept FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM judged WHERE reason IS NULL) AS r
    WHERE rn = 1),
resolved AS (
    SELECT request_id, run_id, series_id, position, as_of,
           CASE WHEN mode IS NULL THEN 'incremental' WHEN mode IN ('incremental', 'backfill') THEN mode END AS mode_resolved,
           CASE WHEN start_date IS NULL OR start_date = '' THEN DATE '2019-01-01'
                WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
           CASE WHEN end_date IS NULL OR end_date = '' THEN as_of
                WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e,
           min(position) OVER (PARTITION BY run_id, series_id) AS first_pos
    FROM load_requests),
flagged AS (
    SELECT *, coalesce(mode_resolved = 'backfill' AND (s IS NULL OR e IS NULL), false) AS bad_date FROM resolved),
validated AS (
    SELECT request_id, run_id, series_id, mode_resolved, as_of,
           CASE WHEN mode_resolved = 'backfill' AND NOT bad_date THEN s END AS start_date,
           CASE WHEN mode_resolved = 'backfill' AND NOT bad_date THEN e END AS end_date,
           CASE WHEN mode_resolved IS NULL THEN 'bad_mode' WHEN bad_date THEN 'bad_date'
                WHEN position > first_pos THEN 'repeated_series' END AS reason
    FROM flagged),
marks AS (
    SELECT series_id, max(observation_date) AS max_date FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL GROUP BY series_id),
ranges AS (
    SELECT request_id, series_id, start_date, end_date FROM validated
    WHERE coalesce(reason, 'repeated_series') = 'repeated_series' AND mode_resolved = 'backfill' AND start_date <= end_date),
batch AS (
    SELECT series_id, observation_date, value,
           TIMESTAMPTZ '2026-07-15 00:00:00+00' AS ingested_at, 'rates_api' AS source FROM (
        SELECT o.series_id, o.observation_date, o.value,
               row_number() OVER (PARTITION BY o.series_id, o.observation_date
                                  ORDER BY l.fetched_at DESC, l.payload_id DESC, o.pos DESC) AS rn
        FROM ranges r JOIN latest l ON l.request_id = r.request_id
        JOIN obs_rows o ON o.payload_id = l.payload_id
        WHERE o.observation_date BETWEEN r.start_date AND r.end_date) AS w
    WHERE rn = 1),
merged AS (
    SELECT * FROM rate_observations o
    WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.series_id = o.series_id AND b.observation_date = o.observation_date)
    UNION ALL
    SELECT * FROM batch)
SELECT * FROM merged
