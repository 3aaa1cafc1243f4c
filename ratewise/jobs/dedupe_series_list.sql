-- Distinct series per run with a usable mode: first position and times named.
SELECT run_id, series_id, min(position) AS first_position, count(*) AS times
FROM load_requests
WHERE mode IS NULL OR mode IN ('incremental', 'backfill')
GROUP BY run_id, series_id
