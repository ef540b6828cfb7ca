"""Business constants of the activity datasets, kept in one place.

Every job takes these as parameter defaults, so a caller can override them.
"""

from __future__ import annotations

import datetime as dt

# Trailing windows, in days, for daily, weekly and monthly actives.
WINDOW_DAYS = 28
ACTIVITY_WINDOWS = {"mau": 28, "wau": 7, "dau": 1}

# Number of stable id buckets in every metric table.
ID_BUCKETS = 20

# Desktop engagement criterion: at least this many pages visited in a day.
VISITED_URI_THRESHOLD = 5

# Valid range of a per-ping counter; values outside add nothing.
COUNTER_MIN = 0
COUNTER_MAX = 100000

# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the valid profile-date range.
UNIX_DATE_MIN = -719162
UNIX_DATE_MAX = 2932896

# The canary client id that test devices send; it is never counted.
CANARY_CLIENT_ID = "c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0"

# Tier-1 markets as two-letter codes (the datasets use UK, not GB).
TIER1_CODES = ("US", "FR", "DE", "UK", "CA")

# Tier-1 markets as the account logs spell them, and the code each becomes.
TIER1_COUNTRY_NAMES = {
    "United States": "US",
    "France": "FR",
    "Germany": "DE",
    "United Kingdom": "UK",
    "Canada": "CA",
}

# Account event types that are not user activity (emails, marketing, repairs, password checks).
PASSIVE_EVENT_TYPES = (
    "fxa_email - bounced",
    "fxa_email - click",
    "fxa_email - sent",
    "fxa_reg - password_blocked",
    "fxa_reg - password_common",
    "fxa_reg - password_enrolled",
    "fxa_reg - password_missing",
    "fxa_sms - sent",
    "mktg - email_click",
    "mktg - email_open",
    "mktg - email_sent",
    "sync - repair_success",
    "sync - repair_triggered",
)

# Mobile apps reported as products, and the OSes they are reported for.
MOBILE_APPS = ("Fennec", "Focus", "Zerda", "FirefoxForFireTV", "FirefoxConnect")
MOBILE_APPS_WITH_OS_SUFFIX = ("Fennec", "Focus")
MOBILE_APP_RENAMES = {"Zerda": "Firefox Lite"}
MOBILE_OSES = ("Android", "iOS")

# Product-family date bounds.
MOBILE_SEED_DAY = dt.date(2017, 1, 1)
MOBILE_FIRST_REPORTED_DAY = dt.date(2017, 1, 28)
ACCOUNT_FIRST_REPORTED_DAY = dt.date(2017, 10, 28)
ACCOUNT_CUTOVER_DAY = dt.date(2019, 3, 28)
