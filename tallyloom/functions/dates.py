"""Lenient date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day: each is optional spaces followed by a complete digit sequence with a value up to 9999.
_LEADING_DATE = r"^ *0*([0-9]{1,4})- *0*([0-9]{1,4})- *0*([0-9]{1,4})(?![0-9])"
# For strings with this prefix, Spark's built-in cast gives the same result whenever it succeeds.
_PLAIN_DATE = r"^[1-9][0-9]{3}-[0-9]+-[0-9]"


def parse_leading_date(text: Column) -> Column:
    """Parse the ``year-month-day`` date at the start of a string, or return null if there is none.

    Text after the day is ignored. The year is literal, so ``21`` is the year 21. Months and
    days roll over: ``2023-2-30`` is 2 March and ``2023-3-0`` is 28 February.
    """
    # Fast path: nearly all dates can be cast, which is several times faster than regex extraction.
    cast_date = F.when(text.rlike(_PLAIN_DATE), text.try_cast("date"))
    return F.coalesce(
        cast_date, F.when(text.rlike(_LEADING_DATE), _parse_date_with_rollover(text))
    )


def valid_date_or_null(date: Column) -> Column:
    """Return the date if its year is between 1 and 9999, otherwise null."""
    return F.when(date.between(iso_day("0001-01-01"), iso_day("9999-12-31")), date)


def iso_day(day: str) -> Column:
    """Convert an ISO date string such as ``2024-07-01`` to a date literal."""
    return F.lit(day).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.to_date(timestamp), "week")


def midnight(day: str) -> Column:
    """Return the start of an ISO date as a timestamp without time zone."""
    return F.lit(day).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to exact seconds since the Unix epoch."""
    return (timestamp - midnight("1970-01-01")).cast("decimal(20, 6)")


def _parse_date_with_rollover(text: Column) -> Column:
    year, month, day = (
        F.regexp_extract(text, _LEADING_DATE, group).cast("int") for group in (1, 2, 3)
    )
    return F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
    )
