"""Business rules shared by all jobs."""

from datetime import date

# Orders dated before this day are recording errors.
START_DATE = date(2015, 3, 1)

# A returning customer is one who orders again within six months, defined as 180 days.
HORIZON_DAYS = 180
HORIZON_HOURS = HORIZON_DAYS * 24

# Sentinel for the null time gap before a first order or after a last order, used where a model needs a number.
MISSING_GAP_HOURS = 20_000

VALIDATION_SHARE = 0.2
SEED = 42
