"""Strict text parsing as column expressions.

Spark's own casts are lenient in places (a date cast accepts ``2024`` and a
double cast accepts ``1.5d``), so text is first matched against the exact
written form and only then converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A decimal number with optional sign, fraction and exponent, or NaN.
DECIMAL = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def iso_date(text: Column) -> Column:
    """The date written exactly ``YYYY-MM-DD`` in ``text``; NULL if not a real date."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_iso_date(text: Column) -> Column:
    return iso_date(text).isNotNull()


def is_decimal(text: Column) -> Column:
    """True when ``text`` trimmed of blanks is a decimal number or NaN."""
    return F.coalesce(F.trim(text).rlike(DECIMAL), F.lit(False))


def decimal_value(text: Column) -> Column:
    """The double written in ``text`` (blanks trimmed), NULL when not a decimal."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL), trimmed.try_cast("double"))


def blank(text: Column) -> Column:
    """NULL or the empty string."""
    return text.isNull() | (text == F.lit(""))
