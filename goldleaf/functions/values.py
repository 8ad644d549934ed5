"""Typed value parsers: prices and other numbers, dates and timestamps.

Each parser returns plain ``Column`` expressions so that a whole table is
standardised in one projection. Grades follow the cleansing vocabulary:
``OK``, ``WARN`` and ``NG`` with a reason code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions.text import FULLWIDTH_DIGITS, clean, col_of

# Reason codes written by the value parsers.
SOURCE_RAW_NOT_FOUND = "SOURCE_RAW_NOT_FOUND"
INVALID_TYPE_CAST = "INVALID_TYPE_CAST"

NUMBER_TYPE = "decimal(18,4)"
MASTER_NUMBER_TYPE = "decimal(12,2)"
MASTER_NUMBER_LIMIT = 10**10
ROUNDED_TYPE = "decimal(17,2)"

# A plain decimal number with an optional sign and exponent.
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_text(c: Column) -> Column:
    """Trimmed text with full-width digits and point folded, ¥ , % removed."""
    t = F.translate(clean(c), FULLWIDTH_DIGITS + "．¥,%", "0123456789.")
    return t


def parse_number(c: Column | str) -> Column:
    """Parse a display number into ``decimal(18,4)`` (rounded half up), or null.

    ``(12)`` and ``12-`` both mean -12. Values needing more than 14 integer
    digits do not fit and give null.
    """
    return number_of(number_text(col_of(c)))


def number_of(t: Column) -> Column:
    """The number in a text that ``number_text`` gave."""
    paren = t.rlike(r"^\(.*\)$")
    trailing = t.rlike(r"^.*-$") & ~paren
    body = (
        F.when(paren, t.substr(F.lit(2), F.length(t) - 2))
        .when(trailing, t.substr(F.lit(1), F.length(t) - 1))
        .otherwise(t)
    )
    ok = body.rlike(_NUMBER_RE)
    value = F.when(ok, body).try_cast(NUMBER_TYPE)
    return F.when(paren | trailing, -value).otherwise(value)


def number_grade(c: Column | str) -> tuple[Column, Column, Column]:
    """(value, grade, reason) for a numeric cell."""
    c = col_of(c)
    value = parse_number(c)
    blank = clean(c).isNull()
    grade = F.when(blank | value.isNull(), F.lit("NG")).otherwise(F.lit("OK"))
    reason = F.when(blank, F.lit(SOURCE_RAW_NOT_FOUND)).when(
        value.isNull(), F.lit(INVALID_TYPE_CAST)
    )
    return value, grade, reason


def master_price(value_num: Column) -> Column:
    """A parsed number as a master price: rounded half up to 2 places, null when that needs more than 10 digits before the point."""
    return value_num.try_cast(MASTER_NUMBER_TYPE)


def price_overflows(value_num: Column) -> Column:
    """Whether the rounded number is 10^10 or more."""
    return F.coalesce(value_num.cast(ROUNDED_TYPE) >= F.lit(MASTER_NUMBER_LIMIT), F.lit(False))


# Date layouts tried in order against the whole trimmed cell.
DATE_FORMATS = (
    "yyyy/M/d",
    "yyyy/M/d H:mm",
    "yyyy/M/d H:mm:ss",
    "yyyy-M-d",
    "yyyy-M-d H:mm",
    "yyyy-M-d H:mm:ss",
    "yyyyMMdd",
    "MM/dd/yyyy",
    "yyyy年M月d日",
    "yyyy/M",
)


def first_timestamp(text: Column, formats: tuple[str, ...]) -> Column:
    """First layout that parses the whole text, as ``timestamp_ntz``.

    A failed parse is slow, so only layouts with the text's own characters
    between its numbers are tried. Signs may belong to a number and do not count.
    """
    digits_and_signs = "0123456789+-"
    between = F.translate(text, digits_and_signs, "")
    own = {f: re.sub("[A-Za-z-]", "", f) for f in formats}
    return F.coalesce(*[F.when(between == own[f], F.try_to_timestamp(text, F.lit(f))).cast("timestamp_ntz") for f in formats])


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First layout that parses the whole trimmed cell, as ``timestamp_ntz``.

    Impossible dates such as 2025/02/30 do not parse.
    """
    return first_timestamp(clean(col_of(c)), formats)


def date_grade(c: Column | str) -> tuple[Column, Column, Column]:
    """(value, grade, reason) for a date cell."""
    c = col_of(c)
    value = parse_timestamp(c)
    blank = clean(c).isNull()
    grade = F.when(blank | value.isNull(), F.lit("NG")).otherwise(F.lit("OK"))
    reason = F.when(blank, F.lit(SOURCE_RAW_NOT_FOUND)).when(
        value.isNull(), F.lit(INVALID_TYPE_CAST)
    )
    return value, grade, reason


def text_grade(c: Column | str) -> tuple[Column, Column, Column]:
    """(value, grade, reason) for a free-text cell: trimmed, blank is NG."""
    value = clean(col_of(c))
    grade = F.when(value.isNull(), F.lit("NG")).otherwise(F.lit("OK"))
    reason = F.when(value.isNull(), F.lit(SOURCE_RAW_NOT_FOUND))
    return value, grade, reason
