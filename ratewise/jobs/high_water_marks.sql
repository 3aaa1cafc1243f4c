-- Latest stored date of every catalog series, matched exactly.
SELECT s.series_id, max(o.observation_date) AS max_date
FROM rate_series s LEFT JOIN rate_observations o ON o.series_id = s.series_id
GROUP BY s.series_id
