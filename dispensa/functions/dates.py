"""Calendar expressions.

All of them are built-in Spark functions, so they stay inside whole-stage codegen.
Parsing never depends on the session time zone: dates are read as dates, and hourly
periods are assembled as zone-less timestamps from their date, hour and minute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispensa.schema import Grain

# How each declared period pattern reads: a regex the whole text must match, the
# separator of its date part, and the order of year (y), month (m) and day (d) in it.
# Month, day and hour take one or two digits, the year four digits and the minute two.
PERIOD_TEXT = {
    "M/d/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}\z", "/", "mdy"),
    "M/d/yyyy H:mm": (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z", "/", "mdy"),
    "yyyy-MM-dd": (r"^\d{4}-\d{1,2}-\d{1,2}\z", "-", "ymd"),
}


def _number(text: Column) -> Column:
    return text.try_cast("int")


def parse_pattern(text: Column, pattern: str) -> Column:
    """The date or zone-less timestamp `text` names in `pattern`, NULL if it names none.

    The text must match the whole pattern; impossible dates (2/30/2018), hours past
    23 and minutes past 59 are NULL.  One regular expression checks the shape; the
    numbers are then cut out with plain string splits and assembled with
    try_make_timestamp_ntz, which returns NULL for any impossible date or time.
    Nothing depends on the session time zone.
    """
    shape, sep, order = PERIOD_TEXT[pattern]
    timed = " " in pattern
    date_text = F.substring_index(text, " ", 1) if timed else text
    fields = dict(
        zip(
            order,
            (
                F.substring_index(date_text, sep, 1),
                F.substring_index(F.substring_index(date_text, sep, 2), sep, -1),
                F.substring_index(date_text, sep, -1),
            ),
        )
    )
    if timed:
        clock = F.substring_index(text, " ", -1)
        hour, minute = F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1)
    else:
        hour, minute = F.lit("0"), F.lit("0")
    stamp = F.try_make_timestamp_ntz(
        _number(fields["y"]), _number(fields["m"]), _number(fields["d"]), _number(hour), _number(minute), F.lit(0)
    )
    value = stamp if timed else stamp.cast("date")
    return F.when(text.rlike(shape), value)


def parse_period(text: Column, grain: Grain) -> Column:
    """Parse a raw `datum` with its grain's pattern; NULL marks a line to quarantine."""
    return parse_pattern(text, grain.pattern)


def week_ending_sunday(day: Column) -> Column:
    """Label of the Monday-to-Sunday week holding `day`: its Sunday."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def month_end(day: Column) -> Column:
    """Label of the calendar month holding `day`: its last day."""
    return F.last_day(day)


def month_start(day: Column) -> Column:
    """First day of the calendar month holding `day`."""
    return F.trunc(day, "month")


def weekday_number(day: Column) -> Column:
    """ISO weekday, 1 = Monday to 7 = Sunday."""
    return F.weekday(day) + 1


def weekday_name(day: Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(day, "EEEE")


def month_label(day: Column) -> Column:
    """The 'yyyy-MM' text key of a month."""
    return F.date_format(day, "yyyy-MM")


def month_full_name(month_number: Column) -> Column:
    """Full English month name ('September') for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMMM")


def date_parts(day: Column) -> dict[str, Column]:
    """year, month, three-letter month_name and quarter of a date or timestamp."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMM"),
        "quarter": F.quarter(day),
    }
