-- Every calendar day of a series' span with the latest rate on or before it.
WITH latest AS (
    SELECT series_id, observation_date, value FROM rate_observations
    WHERE series_id IN (SELECT series_id FROM rate_series) AND observation_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                               ORDER BY ingested_at DESC NULLS LAST, value DESC) = 1),
spans AS (SELECT series_id, min(observation_date) AS first_day, max(observation_date) AS last_day FROM latest GROUP BY series_id),
days AS (
    SELECT series_id, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM spans)
SELECT d.series_id, d.calendar_date, l.value, l.observation_date AS rate_date
FROM days d ASOF JOIN latest l ON d.series_id = l.series_id AND d.calendar_date >= l.observation_date
