-- Age of the newest load time at 2026-07-15 00:00:00 UTC and its status.
WITH newest AS (SELECT max(ingested_at) AS newest_ingested_at FROM rate_observations),
aged AS (
    SELECT newest_ingested_at,
           CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-15 00:00:00+00') - epoch_us(newest_ingested_at)) / 1000000.0) AS BIGINT) AS age_seconds,
           epoch_us(TIMESTAMPTZ '2026-07-15 00:00:00+00') - epoch_us(newest_ingested_at) AS age
    FROM newest)
SELECT newest_ingested_at, age_seconds,
       CASE WHEN age IS NULL THEN 'error' WHEN age <= 172800000000 THEN 'pass'
            WHEN age <= 604800000000 THEN 'warn' ELSE 'error' END AS status
FROM aged
