"""Default dates for the reporting period ending January 2025."""

from datetime import datetime

from settlebook.plans.incremental import FINAL_CUTOFF

# Reference timestamp for recency and open item ageing.
AS_OF = datetime(2025, 2, 1)

# The last three months are held out from model training, and the forecast covers the last month.
TRAIN_BEFORE = datetime(2024, 11, 1)
FORECAST_FROM = datetime(2025, 1, 1)

# Cutoffs for two monthly reconciliation runs and the final period-close run.
RUN_CUTOFFS = (datetime(2024, 12, 1), datetime(2025, 1, 1), FINAL_CUTOFF)
