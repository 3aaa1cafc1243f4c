-- Per batch, merged alone into the stored table: keys updated and inserted, rows kept, conflict.
WITH bk AS (
    SELECT batch_id, series_id, observation_date, count(DISTINCT value) > 1 AS conflict
    FROM stage_batches GROUP BY batch_id, series_id, observation_date),
stored AS (
    SELECT series_id, observation_date, count(*) AS n_stored FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL GROUP BY series_id, observation_date)
SELECT bk.batch_id, count(*) AS n_keys, count(n_stored) AS n_updated, count(*) - count(n_stored) AS n_inserted,
       CAST((SELECT count(*) FROM rate_observations) - coalesce(sum(n_stored), 0) AS BIGINT) AS n_kept,
       bool_or(conflict) AS conflicting
FROM bk LEFT JOIN stored ON stored.series_id = bk.series_id AND stored.observation_date = bk.observation_date
GROUP BY bk.batch_id
