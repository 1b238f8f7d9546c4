"""Date functions for timezone-naive timestamps. Results are independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from swipewatch import rules
from swipewatch.functions.literals import array_literal
from swipewatch.functions.numeric import bin_label, flag
from swipewatch.functions.text import parse_strictly

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAYS_PER_YEAR = 365.25


def day_of_week(timestamp: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def day_name(weekday: Column) -> Column:
    """Return the English name for a `day_of_week` number."""
    return F.element_at(array_literal(DAY_NAMES, "string"), weekday)


def month_name(month: Column) -> Column:
    """Return the English name for a month number."""
    return F.element_at(array_literal(MONTH_NAMES, "string"), month)


def is_weekend(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return flag(day_of_week(timestamp) >= 6)


def time_of_day(hour: Column) -> Column:
    """Return the label of the six-hour bin containing `hour`."""
    return bin_label(hour, rules.TIME_OF_DAY_BINS, "Unknown")


def date_key(timestamp: Column) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def date_key_of(day: date) -> int:
    """Return the `date_key` of a Python date, for filters that need predicate pushdown."""
    return day.year * 10_000 + day.month * 100 + day.day


def month_key(day_key: Column) -> Column:
    """Convert a `date_key` to a yyyyMM integer key."""
    return F.floor(day_key / 100).cast("int")


def age(dob: Column, as_of: date = rules.AGE_AS_OF) -> Column:
    """Return the age in whole years at `as_of`, or null if `dob` is not a valid yyyy-MM-dd date."""
    return (
        F.datediff(F.lit(as_of), parse_strictly(dob, DateType())) / DAYS_PER_YEAR
    ).cast("int")


def load_time() -> Column:
    """Return the current timestamp truncated to seconds, for audit columns."""
    return F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")
