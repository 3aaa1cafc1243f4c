-- NULL counts of the three required raw columns.
SELECT 'series_id' AS column_name, count(*) FILTER (WHERE series_id IS NULL) AS failures FROM rate_observations
UNION ALL
SELECT 'observation_date', count(*) FILTER (WHERE observation_date IS NULL) FROM rate_observations
UNION ALL
SELECT 'value', count(*) FILTER (WHERE value IS NULL) FROM rate_observations
