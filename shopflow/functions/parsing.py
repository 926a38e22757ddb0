"""Lenient readers for the text fields of the exports, as Spark column expressions.

They behave the same whatever the session's ANSI and date-parser settings are:
every rule is a shape check with a regular expression followed by a ``try_``
conversion or plain arithmetic, so a bad value gives NULL instead of an error.
All of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finite decimal text: optional sign, digits with at most one decimal point,
# optional exponent. \z, unlike $, does not pass over a final line break.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole-number text: optional sign, digits, optionally a point and more digits.
WHOLE_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# The two accepted export date shapes.
ISO_DATE_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
DAY_FIRST_DATE_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces: a missing value, never a parse failure."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def _amount_ok(t: Column) -> Column:
    """Trimmed text is finite decimal text (never NULL)."""
    shaped = t.rlike(DECIMAL_TEXT) & (F.abs(t.try_cast("double")) < F.lit(float("inf")))
    return F.coalesce(shaped, F.lit(False))


def amount_value(c: Column | str) -> Column:
    """Double of finite decimal text (surrounding spaces ignored), else NULL."""
    t = F.trim(_col(c))
    return F.when(_amount_ok(t), t.try_cast("double"))


def amount_fails(c: Column | str) -> Column:
    """A present (non-blank) amount text that is not finite decimal text."""
    c = _col(c)
    return ~is_blank(c) & ~_amount_ok(F.trim(c))


def _whole_part(t: Column) -> Column:
    return F.regexp_extract(t, WHOLE_TEXT, 1).try_cast("int")


def _count_ok(t: Column) -> Column:
    """Trimmed text is whole-number text whose whole part fits an int."""
    return F.coalesce(t.rlike(WHOLE_TEXT) & _whole_part(t).isNotNull(), F.lit(False))


def count_value(c: Column | str) -> Column:
    """Signed whole part of whole-number text as a 32-bit int, else NULL.

    ``3.7`` gives 3, ``-3.7`` gives -3; values outside the int range give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_TEXT), _whole_part(t))


def count_fails(c: Column | str) -> Column:
    """A present (non-blank) quantity text that is not a whole number in range."""
    c = _col(c)
    return ~is_blank(c) & ~_count_ok(F.trim(c))


def amount_of_valid(c: Column | str) -> Column:
    """The double of amount text already known to pass its rule (or blank)."""
    return F.trim(_col(c)).try_cast("double")


def count_of_valid(c: Column | str) -> Column:
    """The int of quantity text already known to pass its rule (or blank):
    the part before the decimal point."""
    return F.substring_index(F.trim(_col(c)), ".", 1).try_cast("int")


def plain_number(c: Column | str) -> Column:
    """Number text without surrounding spaces, a leading dollar sign or thousands commas.

    Commas go if a decimal point follows the last one or exactly three digits follow
    each: ``$1,234.50`` becomes ``1234.50``, while ``12,50`` stays as it is.
    """
    t = F.regexp_replace(F.trim(_col(c)), r"^\$", "")
    grouped = F.substring_index(t, ",", -1).contains(".") | ~t.rlike(r",(?![0-9]{3}(?![0-9]))")
    return F.when(grouped, F.replace(t, F.lit(","), F.lit(""))).otherwise(t)


def parse_failed(raw: Column | str, value: Column) -> Column:
    """A present (non-blank) value whose reading gave NULL."""
    return ~is_blank(raw) & value.isNull()


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of year/month/day when it is a real calendar day, else NULL."""
    first = F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
    valid = first.isNotNull() & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.date_add(first, day - 1))


def _int_at(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text with nothing else around it, as a date."""
    c = _col(c)
    return F.when(
        c.rlike(ISO_DATE_TEXT),
        _calendar_date(_int_at(c, 1, 4), _int_at(c, 6, 2), _int_at(c, 9, 2)),
    )


def day_first_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text with nothing else around it, as a date."""
    c = _col(c)
    return F.when(
        c.rlike(DAY_FIRST_DATE_TEXT),
        _calendar_date(_int_at(c, 7, 4), _int_at(c, 4, 2), _int_at(c, 1, 2)),
    )


def export_date(c: Column | str) -> Column:
    """Date under the two accepted export formats; anything else is NULL."""
    return F.coalesce(iso_date(c), day_first_date(c))


def date_shape(c: Column | str) -> Column:
    """Which of iso, day_first, missing or unparsed a raw date text is."""
    c = _col(c)
    return (
        F.when(is_blank(c), F.lit("missing"))
        .when(iso_date(c).isNotNull(), F.lit("iso"))
        .when(day_first_date(c).isNotNull(), F.lit("day_first"))
        .otherwise(F.lit("unparsed"))
    )
