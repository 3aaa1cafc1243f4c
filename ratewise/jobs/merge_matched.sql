-- Every staged row paired with every stored row of the same exact key.
SELECT s.batch_id, s.series_id, s.observation_date, s.value AS new_value, o.value AS old_value,
       NOT coalesce(s.value = o.value, false) AS changed
FROM stage_batches s
JOIN rate_observations o ON o.series_id = s.series_id AND o.observation_date = s.observation_date
