-- One row per catalog series and day, ids matched but for case and surrounding spaces where one catalog id fits.
WITH folded AS (SELECT series_id, translate(trim(series_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f FROM rate_series),
named AS (
    SELECT CASE WHEN r.series_id IN (SELECT series_id FROM rate_series) THEN r.series_id
                ELSE (SELECT min(series_id) FROM folded
                      WHERE f = translate(trim(r.series_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                      HAVING count(*) = 1) END AS series_id,
           observation_date, value, ingested_at, source
    FROM rate_observations r)
SELECT * FROM named WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
    ORDER BY value IS NOT NULL DESC, ingested_at DESC NULLS LAST, value DESC NULLS LAST, source DESC NULLS LAST) = 1
