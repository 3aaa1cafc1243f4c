-- Keys of the daily rate table held by more than one row.
WITH staged AS (SELECT series_id, observation_date, value, ingested_at, source
    FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL)
SELECT observation_date, series_id, count(*) AS n_rows FROM staged
GROUP BY observation_date, series_id HAVING count(*) > 1
