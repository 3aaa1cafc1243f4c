-- Daily rates dated 2025-01-01 through 2025-12-31.
WITH staged AS (SELECT series_id, observation_date, value, ingested_at, source
    FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL)
SELECT observation_date, series_id, value FROM staged
WHERE observation_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
