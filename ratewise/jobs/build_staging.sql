-- Raw rows with series, date and value all present.
SELECT series_id, observation_date, value, ingested_at, source
    FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL
