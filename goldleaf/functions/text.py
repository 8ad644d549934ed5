"""Column expressions that standardise raw feed text.

Every function here takes and returns a ``Column`` and is built only from
built-in Spark functions, so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters stripped from both ends of a cell: tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space, en quad .. hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and the
# ideographic space U+3000 that Japanese feeds use for padding.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    "           "
    "    　"
)

# Full-width digits and their ASCII forms.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Full-width ASCII block U+FF01..U+FF5E maps one to one onto U+0021..U+007E.
FULLWIDTH_ASCII = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALFWIDTH_ASCII = "".join(chr(c) for c in range(0x21, 0x7F))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (U+3000 included)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clean(c: Column | str) -> Column:
    """Trimmed cell, with a blank (empty after trimming) cell as null."""
    return F.nullif(utrim(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the cell is null, empty or only white space."""
    return clean(c).isNull()


def blank_to_null(c: Column | str) -> Column:
    """The cell unchanged, or null when it is blank."""
    c = col_of(c)
    return F.when(~is_blank(c), c)


def fold_digits(c: Column | str) -> Column:
    """Fold full-width digits to ASCII digits."""
    return F.translate(col_of(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def fold_width(c: Column | str) -> Column:
    """Fold full-width ASCII to ASCII and U+3000 to a plain space."""
    return F.translate(col_of(c), FULLWIDTH_ASCII + "　", HALFWIDTH_ASCII + " ")


def upper_invariant(c: Column | str) -> Column:
    """Upper case by Unicode default rules, with no locale (so ß becomes SS)."""
    return F.upper(col_of(c))


def product_code(c: Column | str) -> Column:
    """A company's product code: trimmed, full-width digits folded, blank as null."""
    return fold_digits(clean(c))


def reformat_date(c: Column | str, pattern: str) -> Column:
    """Reformat a cell holding a date in ``pattern`` as ``yyyy-MM-dd`` text.

    The whole trimmed cell must match the pattern and name a real date;
    anything else is returned unchanged, and null stays null.
    """
    c = col_of(c)
    parsed = F.try_to_timestamp(utrim(c), F.lit(pattern))
    return F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), c)


# Column standardisation steps by name; each maps (column, argument) to a column.
STEP_FUNCTIONS = {
    "trim": lambda c, arg: utrim(c),
    "upper": lambda c, arg: upper_invariant(c),
    "blank_to_null": lambda c, arg: blank_to_null(c),
    "reformat_date": lambda c, arg: reformat_date(c, arg),
}


def standardize(c: Column | str, steps: list[tuple[str, str | None]] | None) -> Column:
    """Apply configured steps to a cell left to right; no steps means trim.

    Steps are rule data, ``(name, argument)`` pairs; an unknown step name is a
    configuration error. Null stays null through every step.
    """
    out = col_of(c)
    if not steps:
        return utrim(out)
    for name, arg in steps:
        if name not in STEP_FUNCTIONS:
            raise ValueError(f"unknown standardisation step: {name}")
        out = STEP_FUNCTIONS[name](out, arg)
    return out


def embedded_code(c: Column | str, kind: str) -> Column:
    """The code held in a cell that may be a JSON object, else the trimmed cell.

    A JSON object yields its ``g_<kind>_cd`` member, else its ``<kind>_cd``
    member (null when it has neither); plain text passes through trimmed.
    """
    v = clean(c)
    return F.when(
        v.startswith("{"),
        F.coalesce(F.get_json_object(v, f"$.g_{kind}_cd"), F.get_json_object(v, f"$.{kind}_cd")),
    ).otherwise(v)
