"""Date arithmetic that is independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The range of full years that a nanosecond timestamp can represent. Dates outside it are treated as typos.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def iso_day_of_week(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def day_name(day_of_week: Column) -> Column:
    """Return the English day name for an ``iso_day_of_week`` value."""
    return F.try_element_at(F.lit(list(DAY_NAMES)), day_of_week)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return a timestamp's calendar attributes keyed by column name, for use with ``withColumns``."""
    return {
        "year": F.year(timestamp),
        "month_no": F.month(timestamp),
        "month_start": month_start(timestamp),
        "day_name": day_name(iso_day_of_week(timestamp)),
        "hour": F.hour(timestamp),
    }


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if it is invalid or the year is out of range."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(FIRST_YEAR, LAST_YEAR), midnight.cast("date"))


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age at ``as_of`` in 365-day years, rounded down; negative if ``birth_date`` is later."""
    return F.floor(F.datediff(F.lit(as_of), birth_date) / 365).cast("int")
