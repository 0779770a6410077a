"""Business settings shared by several jobs."""

from datetime import date, timedelta

# Local time has a fixed offset ahead of UTC, with no daylight saving.
LOCAL_OFFSET = timedelta(minutes=330)

# The default as-of date for reports. Reports never read the system clock,
# so reruns are deterministic.
REPORT_DATE = date(2026, 7, 30)

# The logical run date. Reports lag it by two days to allow for late-arriving data.
TODAY = REPORT_DATE + timedelta(days=2)

# Freight hubs in descending priority. A corridor's name starts with its higher-priority hub.
HUB_CITIES = ("Varnika", "Kesavati", "Mirapol", "Tulsagar", "Oranpet")
