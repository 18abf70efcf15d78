"""Value parsing.

Published cells hold numbers as text with junk mixed in (``85,3``, ``95%``,
``-``, ``NaN``, ``n/d``). Only plain decimal or scientific notation is a
number; everything else is no value. Stored values are rounded to four
decimals, halves away from zero, and must fit ``decimal(10,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelmart.constants import VALUE_TYPE
from panelmart.functions.text import _col, strip_unicode

# Optional sign, digits with an optional point and fraction (or a point and
# digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column | str) -> Column:
    """The number a cell text denotes, or null."""
    t = strip_unicode(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def stored_value(number: Column | str) -> Column:
    """Four-decimal stored form (halves away from zero); null when it overflows."""
    return _col(number).try_cast(VALUE_TYPE)
