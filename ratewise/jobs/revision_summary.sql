-- Per series: distinct dates whose stored value a staged row changes, and the largest change.
WITH pairs AS (
    SELECT s.series_id, s.observation_date, s.value AS new_value, o.value AS old_value,
           NOT coalesce(s.value = o.value, false) AS changed
    FROM stage_batches s
    JOIN rate_observations o ON o.series_id = s.series_id AND o.observation_date = s.observation_date)
SELECT series_id, count(DISTINCT observation_date) AS n_changed_keys,
       max(CASE WHEN old_value IS NOT NULL AND CAST(old_value AS VARCHAR) <> 'nan' AND CAST(new_value AS VARCHAR) <> 'nan'
                THEN abs(new_value - old_value) END) AS max_abs_change
FROM pairs WHERE changed GROUP BY series_id
