-- Every raw row with its observation year.
SELECT *, CAST(year(observation_date) AS INTEGER) AS obs_year FROM rate_observations
