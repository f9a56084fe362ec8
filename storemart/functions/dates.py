"""Date and duration expressions. Timestamps are TIMESTAMP_NTZ, and results do not depend on the session time zone."""

from collections.abc import Collection, Sequence
from datetime import date, datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemart.functions.columns import ColumnOrName, as_column
from storemart.functions.text import SPACE, map_lookup

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Default year for dates entered without one.
SHEET_YEAR = 2026

# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69


class DateFormat(Enum):
    """Supported input date formats, as regexes with one capture group per date component."""

    ISO = r"(\d{4})-(\d{2})-(\d{2})(?s:.*)"
    DAY_FIRST = r"(\d{2})/(\d{2})/(\d{4})"
    SHORT_YEAR = r"(\d{2})-(\d{2})-(\d{2})"
    MONTH_NAME = r"([A-Za-z]{3,9}) (\d{1,2})"


def _as_iso_text(
    text: Column, date_format: DateFormat, default_year: int | None
) -> Column:
    """Convert a date string to year-month-day, or return null if it does not match `date_format`."""
    pattern = rf"\A{SPACE}*+{date_format.value}{SPACE}*\z"

    def substitute(template: str) -> Column:
        return F.regexp_replace(text, pattern, template)

    if date_format is DateFormat.ISO:
        iso = substitute("$1-$2-$3")
    elif date_format is DateFormat.DAY_FIRST:
        iso = substitute("$3-$2-$1")
    elif date_format is DateFormat.SHORT_YEAR:
        iso = F.when(
            substitute("$3") >= str(CENTURY_PIVOT), substitute("19$3-$2-$1")
        ).otherwise(substitute("20$3-$2-$1"))
    else:
        months = {
            alias.lower(): f"-{number}-"
            for number, name in enumerate(MONTH_NAMES, start=1)
            for alias in (name, name[:3])
        }
        iso = F.concat(
            F.lit(default_year).cast("string"),
            map_lookup(F.lower(substitute("$1")), months),
            substitute("$2"),
        )
    return F.when(text.rlike(pattern), iso)


def parse_mixed_date(
    text: ColumnOrName,
    forms: Sequence[DateFormat] = tuple(DateFormat),
    default_year: int | None = SHEET_YEAR,
) -> Column:
    """Parse a date string in any of `forms`. Unrecognised text and invalid dates return null instead of raising."""
    iso = F.coalesce(
        *[
            _as_iso_text(as_column(text), date_format, default_year)
            for date_format in forms
        ]
    )
    # Spark accepts year 0, which is not a valid calendar year, so force the cast to return null for it.
    return F.replace(iso, F.lit("0000"), F.lit("none")).try_cast("date")


def date_literal(day: date | None) -> Column:
    """Return a date literal. `lit` fails on years below 1000, which sources use as placeholders."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)")


def timestamp_ntz_literal(timestamp: datetime | date) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed minutes, truncated toward zero. `timestamp_diff` would be affected by daylight saving time."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds, rounded down."""
    return F.floor((as_column(end) - as_column(start)).cast("decimal(24,6)")).cast(
        "long"
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return seconds_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, so 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "long"
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def sunday_week(day: ColumnOrName) -> Column:
    """Return the week of the year (0 to 53), with weeks starting on Sunday. Spark's `weekofyear` uses ISO weeks."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7)


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of dates from `start_date` to `end_date` inclusive; empty if `end_date` is earlier."""
    num_days = max((end_date - start_date).days + 1, 0)
    offsets = F.slice(F.sequence(F.lit(0), F.lit(num_days)), 1, num_days)
    return F.transform(offsets, lambda offset: F.date_add(F.lit(start_date), offset))


def on_days(day: ColumnOrName, days: Collection[date | None]) -> Column:
    """Check whether a date is in `days`, where `None` matches a null date. Never returns null."""
    day = as_column(day)
    is_in_days = day.isNotNull() & day.isin(
        [date_literal(value) for value in days if value is not None]
    )
    return is_in_days | day.isNull() if None in days else is_in_days
