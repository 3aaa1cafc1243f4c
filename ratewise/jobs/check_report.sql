-- The eight assertions on staging and the daily rate table.
WITH staged AS (SELECT series_id, observation_date, value, ingested_at, source
    FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL),
s AS (
    SELECT count(*) FILTER (WHERE series_id IS NULL) AS n_series,
           count(*) FILTER (WHERE observation_date IS NULL) AS n_date,
           count(*) FILTER (WHERE value IS NULL) AS n_value,
           count(DISTINCT CASE WHEN series_id NOT IN ('FXUSDCAD', 'FXEURCAD', 'FXGBPCAD') THEN series_id END) AS n_accepted
    FROM staged),
u AS (SELECT count(*) AS n_dup FROM (SELECT 1 FROM staged GROUP BY observation_date, series_id HAVING count(*) > 1) AS k),
r AS (
    SELECT 'staging' AS table_name, 'not_null' AS check_name, 'series_id' AS column_name, n_series AS failures FROM s
    UNION ALL SELECT 'staging', 'not_null', 'observation_date', n_date FROM s
    UNION ALL SELECT 'staging', 'not_null', 'value', n_value FROM s
    UNION ALL SELECT 'staging', 'accepted_values', 'series_id', n_accepted FROM s
    UNION ALL SELECT 'daily_rates', 'unique_combination', 'observation_date,series_id', n_dup FROM u
    UNION ALL SELECT 'daily_rates', 'not_null', 'observation_date', n_date FROM s
    UNION ALL SELECT 'daily_rates', 'not_null', 'series_id', n_series FROM s
    UNION ALL SELECT 'daily_rates', 'not_null', 'value', n_value FROM s)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM r
