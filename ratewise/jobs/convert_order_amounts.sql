-- Orders in the reporting currency at the latest usable rate on or before the order date.
WITH latest AS (
    SELECT series_id, observation_date, value FROM rate_observations
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, observation_date
                               ORDER BY ingested_at DESC NULLS LAST, value DESC) = 1),
ends AS (SELECT series_id, max(observation_date) AS last_day FROM latest GROUP BY series_id),
usable AS (SELECT * FROM latest WHERE CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf') AND value > 0),
quoted AS (
    SELECT series_id, base_ccy, row_number() OVER (ORDER BY series_id) - 1 AS number, count(*) OVER () AS n
    FROM rate_series WHERE quote_ccy = 'KRA'),
booked AS (
    SELECT o.o_orderkey, CAST(o.o_orderdate AS DATE) + 9131 AS order_date, o.o_totalprice, q.series_id, q.base_ccy AS currency
    FROM orders o LEFT JOIN quoted q ON ((o.o_custkey % q.n) + q.n) % q.n = q.number)
SELECT b.o_orderkey, b.order_date, b.currency,
       CASE WHEN b.order_date <= e.last_day THEN u.observation_date END AS rate_date,
       CASE WHEN b.order_date <= e.last_day THEN u.value END AS rate,
       CASE WHEN b.order_date <= e.last_day THEN b.o_totalprice * u.value END AS amount
FROM booked b LEFT JOIN ends e ON b.series_id = e.series_id
ASOF LEFT JOIN usable u ON b.series_id = u.series_id AND b.order_date >= u.observation_date
