"""Day, week and quarter expressions for events, in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Events loaded more than this many days after their event date are considered late.
MAX_DELAY_DAYS = 7


def _event_day() -> Column:
    return F.floor(F.col("ts") / SECONDS_PER_DAY)


def is_on_time() -> Column:
    """Check that ``load_date`` is 0 to ``MAX_DELAY_DAYS`` days after the event date. Never null."""
    delay_days = F.unix_date("load_date") - _event_day()
    return F.coalesce(delay_days.between(0, MAX_DELAY_DAYS), F.lit(False))


def event_week() -> Column:
    """Return the Monday on or before the date of ``ts``."""
    return F.trunc(F.date_from_unix_date(_event_day().cast("int")), "week")


def week_number(ts: Column) -> Column:
    """Convert epoch seconds to a week index. Weeks start on Monday; week 0 contains 1970-01-01."""
    return F.floor((F.floor(ts / SECONDS_PER_DAY) + 3) / 7)


def load_quarter() -> Column:
    """Return the first day of the calendar quarter of ``load_date``."""
    return F.trunc("load_date", "quarter")
