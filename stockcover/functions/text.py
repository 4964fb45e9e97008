"""Column expressions for cleaning report text: trimming, blanks, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing spaces only; tabs and other blanks stay."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing but spaces is left."""
    t = F.trim(c)
    return F.when(F.length(t) > 0, t)


def iso_date(c: Column) -> Column:
    """A ``yyyy-mm-dd`` text as a date; NULL for any other shape or an impossible date."""
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def date_shaped(c: Column) -> Column:
    """True when the text is ten characters with '-' as the 5th and 8th (any other characters)."""
    return (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")


def reschedule_date(c: Column, min_year: int) -> Column:
    """A real reschedule date, or NULL for blanks, invalid dates and placeholder years."""
    d = iso_date(F.trim(c))
    return F.when(F.year(d) >= min_year, d)


def fold_text(c: Column) -> Column:
    """Lower-case text with runs of white space collapsed to one space and trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
