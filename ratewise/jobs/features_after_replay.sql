-- The feature mart over the raw table left by the batch replay.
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
    SELECT * FROM winners),
staged AS (
    SELECT * FROM replayed
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL),
reduced AS (
    SELECT series_id, observation_date, value FROM (
        SELECT series_id, observation_date, value,
               row_number() OVER (PARTITION BY series_id, observation_date
                                  ORDER BY ingested_at DESC NULLS LAST, value DESC) AS rn
        FROM staged) AS ranked
    WHERE rn = 1
),
features AS (
    SELECT observation_date, series_id, value,
           value - lag(value) OVER w AS daily_change,
           CASE WHEN lag(value) OVER w = 0 THEN NULL ELSE value / lag(value) OVER w - 1 END AS pct_change,
           avg(value) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
           stddev_pop(value) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_std_14
    FROM reduced
    WINDOW w AS (PARTITION BY series_id ORDER BY observation_date)
)
SELECT * FROM features
