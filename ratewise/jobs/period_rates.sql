-- Rates per calendar month, quarter and year, over the latest row of each key.
WITH latest AS (
    SELECT series_id, observation_date, value FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                               ORDER BY ingested_at DESC NULLS LAST, value DESC) = 1),
usable AS (SELECT * FROM latest WHERE CAST(value AS VARCHAR) NOT IN ('nan', 'inf') AND value > 0),
periods AS (SELECT unnest(['month', 'quarter', 'year']) AS period)
SELECT series_id, period, CAST(date_trunc(period, observation_date) AS DATE) AS period_start, count(*) AS n_days,
       avg(value) AS avg_value, arg_max(value, observation_date) AS close_value, max(value) AS high_value, min(value) AS low_value
FROM usable, periods GROUP BY ALL
