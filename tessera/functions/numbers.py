"""Column expressions for numbers held as text and for guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits: the only text read as an integer count.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, digits, and an optional fractional part.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def text_to_int(c: Column | str) -> Column:
    """Read a count stored as text: trimmed sign-and-digits within int range, blank as 0, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return (F.when(t == "", F.lit(0))
             .when(t.rlike(INTEGER_TEXT), t.try_cast("int")))


def text_to_double(c: Column | str) -> Column:
    """Read a decimal numeral stored as text: blank as 0, malformed text as NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return (F.when(t == "", F.lit(0.0))
             .when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def percentage(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, NULL for a NULL or zero denominator."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0))) * 100
