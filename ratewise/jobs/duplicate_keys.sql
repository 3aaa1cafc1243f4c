-- Repeated (series, date) keys of the raw table, NULL keys included.
SELECT series_id, observation_date, count(*) AS n_rows FROM rate_observations
GROUP BY series_id, observation_date HAVING count(*) > 1
