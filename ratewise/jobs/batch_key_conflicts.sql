-- Keys of a batch carried by rows with different values.
SELECT batch_id, series_id, observation_date, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM stage_batches GROUP BY batch_id, series_id, observation_date
HAVING count(DISTINCT value) > 1
