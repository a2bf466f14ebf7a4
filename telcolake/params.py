"""Default parameters of the scheduled reporting jobs.

Time is always a parameter, never the wall clock, so a rerun reproduces its result.
The scheduled jobs run with these values unless told otherwise. The noon ``AS_OF``
keeps the difference between date cutoffs (the boundary day counts) and
timestamp cutoffs (it counts only at midnight) visible.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.datetime(2024, 6, 15, 12, 0, 0)
FROM_DATE = dt.date(2024, 1, 1)
TO_DATE = dt.date(2024, 6, 30)
ON_DATE = dt.date(2024, 6, 3)
FROM_MONTH = dt.date(2023, 1, 1)
TO_MONTH = dt.date(2024, 12, 1)

# Rows kept per account by the payment rankings.
TOP_PAYMENTS = 10
# Lines kept per plan by the heaviest-users ranking.
TOP_LINES = 10
# First day of the three months for which churn is scored, and the quarters before it to learn from.
CHURN_AS_OF = dt.date(2024, 7, 1)
CHURN_QUARTERS = 4
# Usage from which plans are recommended.
ADVICE_FROM = dt.date(2024, 7, 1)
ADVICE_TO = dt.date(2024, 12, 31)
# First day of the three months for which cells' traffic is forecast, and the quarters before it to learn from.
FORECAST_FROM = dt.date(2024, 10, 1)
FORECAST_QUARTERS = 6
