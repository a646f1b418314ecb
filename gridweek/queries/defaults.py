"""Default dates for the predefined queries."""

from datetime import date

RUN_DATE = date(2025, 1, 21)
REPLAY_DATES = (date(2025, 1, 20), date(2025, 1, 21), date(2025, 1, 22))
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 1, 15)
SECOND_LOAD_FROM = date(2025, 1, 14)
# The first load of the readings archive ends one day after the second load starts.
ARCHIVE_LOADS_OVERLAP = (date(2025, 1, 20), date(2025, 1, 21))
# Start dates of the second and third loads of the incremental regression.
MODEL_UPDATE_DAYS = (date(2024, 4, 6), date(2024, 4, 7))
