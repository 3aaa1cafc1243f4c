-- Freshness of every catalog series at 2026-07-15 00:00:00 UTC.
WITH newest AS (
    SELECT s.series_id, max(o.ingested_at) AS newest_ingested_at
    FROM rate_series s LEFT JOIN rate_observations o ON o.series_id = s.series_id
    GROUP BY s.series_id),
aged AS (
    SELECT series_id, newest_ingested_at,
           epoch_us(TIMESTAMPTZ '2026-07-15 00:00:00+00') - epoch_us(newest_ingested_at) AS age
    FROM newest)
SELECT series_id, newest_ingested_at,
       CASE WHEN age IS NULL THEN 'error' WHEN age <= 172800000000 THEN 'pass'
            WHEN age <= 604800000000 THEN 'warn' ELSE 'error' END AS status
FROM aged
