"""Default reporting dates and periods, used when the caller does not provide any.

Models and reports never read the system clock, so every run is reproducible. The CLI passes the
current time instead of `AS_OF`.
"""

from datetime import date, datetime

# Logical run timestamp, in UTC.
AS_OF = datetime(2026, 10, 1, 3)

# First trading day.
TRADING_START = date(2026, 4, 4)

# Month-end close cutoffs, by arrival time. Incremental jobs catch up in one batch per close.
MONTH_CLOSES = (datetime(2026, 8, 1), datetime(2026, 9, 1))

# Reporting periods available in the dashboards, in days.
DASHBOARD_PERIODS = (7, 30, 90, 365)

# ML models are trained only on data from before this date.
TRAINING_CUTOFF = date(2026, 9, 1)
