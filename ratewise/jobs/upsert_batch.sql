-- The raw table after merging the batch loaded last, unless it holds a key twice with different values.
WITH current AS (SELECT batch_id FROM stage_batches ORDER BY ingested_at DESC, batch_id DESC LIMIT 1),
b AS (SELECT * FROM stage_batches WHERE batch_id = (SELECT batch_id FROM current)),
bad AS (SELECT 1 FROM b GROUP BY series_id, observation_date HAVING count(DISTINCT value) > 1),
ok AS (
    SELECT series_id, observation_date, max(value) AS value, max(ingested_at) AS ingested_at, max(source) AS source
    FROM b WHERE NOT EXISTS (SELECT 1 FROM bad) GROUP BY series_id, observation_date)
SELECT * FROM rate_observations o
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.series_id = o.series_id AND ok.observation_date = o.observation_date)
UNION ALL
SELECT series_id, observation_date, value, ingested_at, source FROM ok
