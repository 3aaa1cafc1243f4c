-- Streaming the raw rows ends with the batch freshness verdict at 2026-07-15 00:00:00 UTC.
WITH newest AS (SELECT max(ingested_at) AS newest_ingested_at FROM rate_observations),
aged AS (
    SELECT newest_ingested_at,
           CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-15 00:00:00+00') - epoch_us(newest_ingested_at)) / 1000000.0) AS BIGINT) AS age_seconds
    FROM newest)
SELECT newest_ingested_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds <= 172800 THEN 'pass'
            WHEN age_seconds <= 604800 THEN 'warn' ELSE 'error' END AS status
FROM aged
