-- Raw rows with series, date or value missing.
SELECT series_id, observation_date, value, ingested_at, source
FROM rate_observations
WHERE series_id IS NULL OR observation_date IS NULL OR value IS NULL
