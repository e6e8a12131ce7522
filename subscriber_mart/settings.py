"""Business constants and default job parameters."""

from datetime import date, timedelta

# Jobs never read the wall clock, so any date can be replayed. This is the default run date;
# the CLI always requires an explicit one.
RUN_DATE = date(2024, 1, 31)

# Time of day (HH:MM, UTC) after which a run stops waiting for new data.
DEADLINE = "15:00"

FIXED = "FIXED"
POSTPAID = "POSTPAID"
PREPAID = "PREPAID"
MARKETS = (FIXED, POSTPAID, PREPAID)
MOBILE_MARKETS = (POSTPAID, PREPAID)

# Age in days of each market's latest snapshot when it is delivered on time.
EXPECTED_LAG_DAYS = {FIXED: 2, POSTPAID: 1, PREPAID: 1}

LOW_BALANCE = "LOWBALANCE"
ADJUSTMENT = "ADJUSTMENT"
TOPUP = "TOPUP"
EVENT_KINDS = (LOW_BALANCE, ADJUSTMENT, TOPUP)

INACTIVITY_DAYS = 28
KEEP_DAYS = 7
SCORE_MAX_AGE_DAYS = 30
OFFERS_PER_SUBSCRIBER = 3
ALLOWED_LATENESS = timedelta(hours=72)
