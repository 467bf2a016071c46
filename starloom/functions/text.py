"""Text helpers: Unicode-aware stripping and customer name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Spark's trim only removes U+0020).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def name_key(first: Column, last: Column) -> Column:
    """``first_last``, each stripped and lower-cased; NULL when either is NULL."""
    return F.concat(F.lower(strip(first)), F.lit("_"), F.lower(strip(last)))


def name_token(name: Column, missing: str = "nan") -> Column:
    """Name as used inside a generated address: stripped, lower-cased, spaces removed.

    A missing name becomes ``missing``.
    """
    token = F.replace(F.lower(strip(name)), F.lit(" "), F.lit(""))
    return F.coalesce(token, F.lit(missing))
