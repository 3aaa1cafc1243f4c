"""Default parameters of the loader, the checks and the reports."""

import datetime as _dt

# Series the staging accepted-values check allows by default.
ACCEPTED_SERIES = ("FXUSDCAD", "FXEURCAD", "FXGBPCAD")

# First day loaded for a series with no stored rows, and the default start of a backfill.
DEFAULT_START = _dt.date(2019, 1, 1)

# Lineage label stamped on rows loaded from the rates API.
API_SOURCE = "rates_api"

# Load modes a run may ask for; NULL means incremental.
MODES = ("incremental", "backfill")

# Freshness thresholds on the newest load time, in seconds (2 and 7 days).
WARN_AFTER_SECONDS = 2 * 24 * 3600
ERROR_AFTER_SECONDS = 7 * 24 * 3600

# Row-counted window frames of the feature mart.
MA_ROWS = 7
STD_ROWS = 14

# A return is an outlier beyond this many standard deviations of the returns before it.
OUTLIER_DEVIATIONS = 5.0

# Fixed clock used by jobs when the caller gives none (a UTC instant).
DEFAULT_RUN_TIME = _dt.datetime(2026, 7, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Series shown by the rates-over-time dashboard data set by default.
REPORT_SERIES = ("FXCAJKRA", "FXCAJZEL", "FXCAJVOR")

KEY = ("series_id", "observation_date")

# Currency that amounts are converted into by default.
REPORTING_CURRENCY = "KRA"

# Volatility is forecast from this day on, by a model that has seen only earlier ones.
FORECAST_CUT = _dt.date(2026, 1, 1)
