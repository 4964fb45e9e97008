"""Signed report quantities: thousands commas and a trailing sign character.

The planning report prints ``1,234.500`` followed by a space for a positive and
by ``-`` for a negative figure.  The sign is read from the last character of the
untrimmed field; the magnitude is the leading number left after deleting every
comma and minus and trimming spaces.  A field that ends in anything else has no
readable sign and gives NULL; a field of spaces only is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QTY_TYPE = "decimal(20,6)"

# Leading number: optional '+', then as group 1 digits with optional point and fraction or a
# point and fraction, then an optional exponent.
LEADING_NUMBER = r"^\+?((?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE]\+?[0-9]+)?)"


def signed_quantity(field: Column) -> Column:
    """Exact signed value of a report quantity field, as decimal(20,6)."""
    last = F.substring(field, -1, 1)
    # The zero before the digits changes no number and stands for one where there are none.
    sign = F.when(last == " ", "0").when(last == "-", "-0")
    digits = F.regexp_extract(F.trim(F.translate(field, ",-", "")), LEADING_NUMBER, 1)
    return F.concat(sign, digits).try_cast(QTY_TYPE)
