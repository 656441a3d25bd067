"""Date parsing and calendar keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def strict_date(col: Column | str) -> Column:
    """DATE when the text is exactly yyyy-MM-dd naming a real day, else NULL.

    The shape is checked first, so other formats, a time of day or stray
    spaces give NULL, and ANSI mode never raises on bad input. A cast reads
    such text several times faster than a parser with a format does.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_PATTERN), c.try_cast("date"))


def in_window(date_col: Column, start: _dt.date, end: _dt.date) -> Column:
    """True when the date lies in [start, end]; NULL dates give False."""
    return F.coalesce(date_col.between(F.lit(start), F.lit(end)), F.lit(False))


def month_key(col: Column | str) -> Column:
    """yyyy-MM of a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")
