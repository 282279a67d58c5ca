"""Strict text-to-type parsing for raw extracts.

Each parser returns NULL for anything that is not exactly the expected form,
empty text included, so dirty values never raise under ANSI mode and never
half-parse.  All of them are plain Spark expressions (whole-stage codegen).
Once its form is checked, a text is cast: casts are faster than patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.columns import as_col

# Accepted text forms.
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_FORM = r"^([+-]?[0-9]+)(?:\.[0-9]*)?$"
DECIMAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_date(c) -> Column:
    """ISO date ``yyyy-MM-dd``; impossible dates are NULL."""
    c = as_col(c)
    return F.when(c.rlike(DATE_FORM), c.try_cast("date"))


def parse_timestamp(c) -> Column:
    """ISO timestamp ``yyyy-MM-ddTHH:mm:ss`` without zone, read in the session zone (UTC)."""
    c = as_col(c)
    return F.when(c.rlike(TIMESTAMP_FORM), c.try_cast("timestamp"))


def parse_int(c) -> Column:
    """Integer; surrounding spaces ignored and a fractional part dropped ('12.5' -> 12)."""
    # Text of another form gives an empty text, which is no number.
    return F.regexp_extract(F.trim(as_col(c)), INTEGER_FORM, 1).try_cast("int")


def parse_double(c) -> Column:
    """Plain decimal number; thousands separators, letters and 'NaN' are NULL."""
    c = as_col(c)
    return F.when(c.rlike(DECIMAL_FORM), c.try_cast("double"))


def parse_bool(c) -> Column:
    """'1' is true, '0' is false, anything else NULL."""
    c = as_col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))
