"""Half-year close dates used by the predefined queries. Jobs take their dates as arguments."""

from datetime import date, datetime

FIRST_DAY = date(2026, 1, 1)
LAST_DAY = date(2026, 6, 30)
FIRST_PERIOD = 202601

# The month being closed, and the previous month, which is reopened for late-arriving data.
CLOSING_FROM = date(2026, 6, 1)
REOPENED_PERIOD = 202605
REOPENED_FROM = date(2026, 5, 1)

# Run date of the close: feeds land in the morning and the reporting cutoff is noon.
RUN_DAY = date(2026, 7, 1)
LOADED_AT = datetime(2026, 7, 1, 6)
AS_OF = datetime(2026, 7, 1, 12)
