"""Splitting a free-text street into street name and house number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip

# A house number is ASCII digits with an optional single letter; white space is Unicode.
LEADING_NUMBER = r"(?U)^([0-9]+[A-Za-z]?)\s+(.+)$"
TRAILING_NUMBER = r"(?U)^(.+?)\s+([0-9]+[A-Za-z]?)$"


def split_street(street: Column) -> Column:
    """Return ``struct(street_name, house_number)``.

    NULL or blank gives two empty strings.  Otherwise the stripped text is
    matched first against a leading house number, then against a trailing one;
    with neither, the whole text is the name and the number is empty.
    """
    s = strip(street)
    blank = s.isNull() | (s == "")
    lead = s.rlike(LEADING_NUMBER)
    trail = s.rlike(TRAILING_NUMBER)
    name = (
        F.when(blank, F.lit(""))
        .when(lead, strip(F.regexp_extract(s, LEADING_NUMBER, 2)))
        .when(trail, strip(F.regexp_extract(s, TRAILING_NUMBER, 1)))
        .otherwise(s)
    )
    number = (
        F.when(blank, F.lit(""))
        .when(lead, strip(F.regexp_extract(s, LEADING_NUMBER, 1)))
        .when(trail, strip(F.regexp_extract(s, TRAILING_NUMBER, 2)))
        .otherwise(F.lit(""))
    )
    return F.struct(name.alias("street_name"), number.alias("house_number"))
