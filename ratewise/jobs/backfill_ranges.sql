-- Valid backfill requests with their bounds; inverted ranges are not fetchable.
WITH resolved AS (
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
    FROM flagged)
SELECT request_id, series_id, start_date, end_date, start_date <= end_date AS fetchable
FROM validated WHERE reason IS NULL AND mode_resolved = 'backfill'
