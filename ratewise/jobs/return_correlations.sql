-- Pearson correlation of the finite returns of every two catalog series over their common days.
WITH latest AS (
    SELECT series_id, observation_date, value FROM rate_observations
    WHERE series_id IN (SELECT series_id FROM rate_series) AND observation_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                               ORDER BY ingested_at DESC NULLS LAST, value DESC) = 1),
changes AS (
    SELECT series_id, observation_date,
           value / nullif(lag(value) OVER (PARTITION BY series_id ORDER BY observation_date), 0) - 1 AS r FROM latest),
finite AS (SELECT * FROM changes WHERE r IS NOT NULL AND CAST(r AS VARCHAR) NOT IN ('nan', 'inf', '-inf'))
SELECT a.series_id AS series_a, b.series_id AS series_b, count(*) AS n_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM finite a JOIN finite b ON a.observation_date = b.observation_date AND a.series_id < b.series_id
GROUP BY ALL HAVING count(*) > 1
