-- Staging reduced to one row per key (latest load, then greatest value), then
-- the four row-counted window features per series in date order.
WITH staged AS (SELECT series_id, observation_date, value, ingested_at, source
    FROM rate_observations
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
