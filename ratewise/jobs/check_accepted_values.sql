-- Staging series ids outside the accepted list, with row counts.
WITH staged AS (SELECT series_id, observation_date, value, ingested_at, source
    FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL)
SELECT series_id, count(*) AS n_rows FROM staged
WHERE series_id NOT IN ('FXUSDCAD', 'FXEURCAD', 'FXGBPCAD')
GROUP BY series_id
