"""Site configuration for the plans: watched packages, filters and reference dates."""

from datetime import UTC, date, datetime

from envtally.period import Period, start_of_day
from envtally.reports.panels import Selection

TODAY = date(2025, 6, 30)
LAST_30_DAYS = Period.last_days(30, start_of_day(TODAY))

KEY_PACKAGES = ("brisk_regrid", "quenbench", "quencore", "tolvar")
WHOLE_SITE = Selection(LAST_30_DAYS, key_packages=KEY_PACKAGES)
MAIN_ENVIRONMENT = Selection(LAST_30_DAYS, "meridian", KEY_PACKAGES)

SERVICE_ACCOUNT = "svc_nightly"
RETIRED_COLLECTOR = "/mnt/west/"
TRIAL_FILES = 50

LAST_LOG_SCAN_AT = datetime(2025, 6, 23, tzinfo=UTC)
LAST_SUMMARY_REFRESH_AT = datetime(2025, 6, 1, tzinfo=UTC)
ARCHIVE_BEFORE = datetime(2025, 1, 1, tzinfo=UTC)

RECOMMENDATION_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)
LAPSE_CUTOFF = date(2025, 6, 1)
FORECAST_START = date(2025, 6, 17)
