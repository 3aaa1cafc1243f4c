-- The raw table after applying every conflict-free batch in load order (last batch wins per key).
WITH bad AS (
    SELECT DISTINCT batch_id FROM stage_batches
    GROUP BY batch_id, series_id, observation_date HAVING count(DISTINCT value) > 1),
winners AS (
    SELECT series_id, observation_date, value, ingested_at, source FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
                                     ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM stage_batches WHERE batch_id NOT IN (SELECT batch_id FROM bad)) AS ranked
    WHERE rn = 1),
replayed AS (
    SELECT * FROM rate_observations o
    WHERE NOT EXISTS (SELECT 1 FROM winners w
                      WHERE w.series_id = o.series_id AND w.observation_date = o.observation_date)
    UNION ALL
    SELECT * FROM winners)
SELECT * FROM replayed
