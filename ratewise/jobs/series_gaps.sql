-- Business days inside a series' span on which it has no row, joined into runs of successive days.
WITH own AS (
    SELECT DISTINCT series_id, observation_date FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL),
calendar AS (SELECT observation_date AS day, row_number() OVER (ORDER BY observation_date) AS n
             FROM (SELECT DISTINCT observation_date FROM own) AS d),
spans AS (SELECT series_id, min(observation_date) AS a, max(observation_date) AS b FROM own GROUP BY series_id),
missing AS (
    SELECT s.series_id, c.day, c.n - row_number() OVER (PARTITION BY s.series_id ORDER BY c.day) AS run
    FROM spans s JOIN calendar c ON c.day BETWEEN s.a AND s.b
    ANTI JOIN own o ON o.series_id = s.series_id AND o.observation_date = c.day),
runs AS (SELECT series_id, min(day) AS first_missing, max(day) AS last_missing, count(*) AS n_missing FROM missing GROUP BY series_id, run)
SELECT series_id, first_missing, last_missing, n_missing,
       (SELECT min(observation_date) FROM own o WHERE o.series_id = r.series_id AND o.observation_date > r.last_missing)
       - (SELECT max(observation_date) FROM own o WHERE o.series_id = r.series_id AND o.observation_date < r.first_missing) AS calendar_days
FROM runs r
