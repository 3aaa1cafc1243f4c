-- Raw series ids absent from the series catalog, with row counts.
SELECT series_id, count(*) AS n_rows FROM rate_observations
WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM rate_series WHERE series_id IS NOT NULL)
GROUP BY series_id
