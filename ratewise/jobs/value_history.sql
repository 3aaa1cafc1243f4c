-- Versions of every key: one loaded row per load time, kept where the value changes.
WITH conflicting AS (
    SELECT DISTINCT batch_id FROM (
        SELECT batch_id FROM stage_batches GROUP BY batch_id, series_id, observation_date
        HAVING count(DISTINCT CAST(value AS VARCHAR)) > 1) AS c),
loaded AS (
    SELECT series_id, observation_date, ingested_at, value, 0 AS staged, NULL AS batch_id FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL AND ingested_at IS NOT NULL
    UNION ALL
    SELECT series_id, observation_date, ingested_at, value, 1, batch_id FROM stage_batches
    WHERE batch_id NOT IN (SELECT batch_id FROM conflicting)),
at_once AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date, ingested_at
                               ORDER BY staged DESC, batch_id DESC, value DESC) = 1),
compared AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY ingested_at) AS before FROM at_once),
changes AS (SELECT * FROM compared WHERE before IS DISTINCT FROM value)
SELECT series_id, observation_date, row_number() OVER k AS version, value, ingested_at AS valid_from,
       lead(ingested_at) OVER k AS valid_to
FROM changes
WINDOW k AS (PARTITION BY series_id, observation_date ORDER BY ingested_at)
