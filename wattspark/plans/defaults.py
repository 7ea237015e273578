"""Parameter values the packaged jobs run with when none are given."""

import datetime as dt

# The day the daily jobs (alerts, tips, reports, forecasts) run for.
AS_OF = dt.date(2025, 6, 7)
# Trailing period of the recent-usage profile, in days before as_of.
RECENT_DAYS = 30
# A reading entered this many days or more after its date counts as back-dated.
MIN_LAG_DAYS = 7
# Tariff used by the cost estimate, per kWh.
PRICE_PER_KWH = 0.28
# Number of top days reported per user.
PEAK_DAYS = 5
# Slope, in kWh per day, below which a daily series counts as flat.
TREND_TOLERANCE = 0.05
# Forecast horizon in days.
FORECAST_DAYS = 7
# Emission factor passed explicitly to the emissions listing (kg CO2e / kWh).
EMISSION_FACTOR = "0.2"
