-- Every raw row with its five columns, as stored.
SELECT series_id, observation_date, value, ingested_at, source FROM rate_observations
