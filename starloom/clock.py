"""Default load timestamp and reference dates for the built-in queries.

Every job takes its date or time as an argument instead of reading the system clock, so reruns are reproducible.
"""

from datetime import datetime

LOAD_TIME = datetime(2025, 6, 15, 12)
TODAY = LOAD_TIME.date()
# Customers are retained for three years after their last record or order.
RETENTION_CUTOFF = TODAY.replace(year=TODAY.year - 3)
