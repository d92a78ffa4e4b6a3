"""Default run dates for jobs invoked without any. A scheduler always passes explicit dates."""

from datetime import date

from playtrail.sources.scope import day_range

DEFAULT_DAYS = day_range(date(2022, 4, 27), date(2022, 4, 30))
DEFAULT_MISSED_DAYS = day_range(date(2022, 4, 21), date(2022, 4, 30))
DEFAULT_BACKFILL_DAYS = day_range(date(2022, 4, 7), date(2022, 4, 13))
DEFAULT_DEVELOPMENT_START = date(2022, 4, 24)
DEFAULT_DORMANCY_CUT_OFF = date(2022, 4, 1)
