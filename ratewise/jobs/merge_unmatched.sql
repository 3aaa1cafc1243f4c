-- Staged rows whose key is not stored.
SELECT * FROM stage_batches s
WHERE NOT EXISTS (SELECT 1 FROM rate_observations o
                  WHERE o.series_id = s.series_id AND o.observation_date = s.observation_date)
