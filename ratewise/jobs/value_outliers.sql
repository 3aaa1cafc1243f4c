-- Finite returns farther from the mean of the 14 before them than 5 of their standard deviations.
WITH latest AS (
    SELECT series_id, observation_date, value, ingested_at FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                               ORDER BY ingested_at DESC NULLS LAST, value DESC) = 1),
changes AS (
    SELECT *, value / nullif(lag(value) OVER (PARTITION BY series_id ORDER BY observation_date), 0) - 1 AS pct_change FROM latest),
finite AS (SELECT * FROM changes WHERE pct_change IS NOT NULL AND CAST(pct_change AS VARCHAR) NOT IN ('nan', 'inf', '-inf')),
judged AS (
    SELECT *, avg(pct_change) OVER w AS mean_return, stddev_pop(pct_change) OVER w AS std_return, count(*) OVER w AS n FROM finite
    WINDOW w AS (PARTITION BY series_id ORDER BY observation_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT series_id, observation_date, value, pct_change, mean_return, std_return, ingested_at FROM judged
WHERE n = 14 AND abs(pct_change - mean_return) > 5 * std_return + 1e-9
