"""Default query parameters. Jobs never read the system clock."""

from datetime import date, datetime

RUN_DATE = date(2024, 3, 6)
MERGE_CUT_OFF = date(2024, 3, 1)
DELIVERY_CUT_OFF = datetime(2024, 3, 7, 6)
BRONZE_RETENTION_START = date(2024, 2, 1)
CLEAN_FROM = date(2024, 2, 15)
CLEANED_UNTIL = date(2024, 2, 20)
FORECAST_CUT_OFF = date(2024, 2, 21)
MIN_INVOICES = 25
REPLAY_BATCHES = 3
ROWS_PER_STEP = 10**10
