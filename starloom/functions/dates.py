"""Order and shipping time parsing, year-dependent rendering and date keys.

Parsing never depends on the session time zone: fields are pulled out with a
regular expression and assembled with ``try_make_timestamp_ntz``, which returns
NULL for impossible dates such as month 13 or 30 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute, month, day and hour with one or two digits.
EXPORT_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

# Mixed order date texts: two-digit fields, a two- or four-digit year.
MIXED_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}|[0-9]{4}) ([0-9]{2}):([0-9]{2})\z"

# Order of the date's fields per order year; any other year uses DEFAULT_YEAR_FIELDS.
YEAR_FIELDS = {2015: ("month", "day", "year"), 2016: ("month", "day", "short_year")}
DEFAULT_YEAR_FIELDS = ("day", "month", "year")


def _field(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).try_cast("int")


def try_parse_export_time(text: Column) -> Column:
    """Lenient ``M/d/yyyy H:mm`` parse to ``timestamp_ntz``; unreadable gives NULL.

    One pattern test validates the layout; one split yields the five fields.
    """
    f = F.split(text, "[/ :]")
    ts = F.try_make_timestamp_ntz(f[2].try_cast("int"), f[0].try_cast("int"), f[1].try_cast("int"),
                                  f[3].try_cast("int"), f[4].try_cast("int"), F.lit(0))
    return F.when(text.rlike(EXPORT_TIME), ts)


def parse_export_time(text: Column, what: str = "order_date") -> Column:
    """Strict ``M/d/yyyy H:mm`` parse: any unreadable value, NULL too, fails the job."""
    fail = F.raise_error(F.concat(F.lit(f"unreadable {what}: "), F.coalesce(text, F.lit("NULL"))))
    return F.coalesce(try_parse_export_time(text), fail.cast("timestamp_ntz"))


def format_by_year(ts: Column) -> Column:
    """Render a time as text whose format is chosen by its year, whatever the session's time zone is."""
    def padded(number: Column, width: int = 2) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    field = {"year": padded(F.year(ts), 4), "short_year": padded(F.year(ts) % 100), "month": padded(F.month(ts)),
             "day": padded(F.dayofmonth(ts))}
    date = F.concat_ws("/", *[field[f] for f in DEFAULT_YEAR_FIELDS])
    for year, fields in YEAR_FIELDS.items():
        date = F.when(F.year(ts) == year, F.concat_ws("/", *[field[f] for f in fields])).otherwise(date)
    return F.concat(date, F.lit(" "), padded(F.hour(ts)), F.lit(":"), padded(F.minute(ts)))


def normalize_mixed_date(text: Column) -> Column:
    """Invert :func:`format_by_year` to a date, choosing the layout from the year token.

    A two-digit year is ``MM/dd/yy`` in 2000 + yy; 2015 is ``MM/dd/yyyy``; any
    other four-digit year is ``dd/MM/yyyy``.  Layouts are never tried in turn.
    """
    a = _field(text, MIXED_TIME, 1)
    b = _field(text, MIXED_TIME, 2)
    ytok = F.regexp_extract(text, MIXED_TIME, 3)
    year = F.when(F.length(ytok) == 2, F.lit(2000) + ytok.try_cast("int")).otherwise(ytok.try_cast("int"))
    month_first = (F.length(ytok) == 2) | (year == 2015)
    month = F.when(month_first, a).otherwise(b)
    day = F.when(month_first, b).otherwise(a)
    ts = F.try_make_timestamp_ntz(year, month, day, _field(text, MIXED_TIME, 4),
                                  _field(text, MIXED_TIME, 5), F.lit(0))
    return F.when(text.rlike(MIXED_TIME), F.to_date(ts))


def date_key(ts: Column, missing: int = -1) -> Column:
    """``yyyyMMdd`` integer of the day of a time or date; ``missing`` when NULL."""
    key = F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)
    return F.coalesce(key.cast("int"), F.lit(missing))


def epoch_seconds(ts: Column) -> Column:
    """Seconds (with fraction) since 1970-01-01 00:00 of a wall-clock time, ignoring time zones.

    Built from the day number and the time-of-day fields, so a session time
    zone with daylight saving never shifts the result.
    """
    day = F.unix_date(F.to_date(ts)).cast("decimal(20,6)")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(20,6)")
    seconds = F.date_part(F.lit("SECOND"), ts).cast("decimal(20,6)")
    return day * 86400 + clock + seconds


def elapsed_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return ((epoch_seconds(end) - epoch_seconds(start)) / 3600).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    return ((epoch_seconds(end) - epoch_seconds(start)) / 86400).cast("bigint")
