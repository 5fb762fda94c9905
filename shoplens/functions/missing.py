"""Missing-value rules.

"Missing" takes four forms in these tables: SQL NULL, floating NaN, the empty string and text
tokens that a CSV reader treats as not-available. Every rule here is a plain Column expression,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens a CSV export uses for "no value"; matched exactly, without trimming.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-nan", "NULL", "null", "None", "<NA>", "#N/A")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, with NaN turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_present_number(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN (never NULL itself)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing_text(c: str | Column) -> Column:
    """True when a text field is NULL or one of the not-available tokens (never NULL)."""
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def text_or_null(c: str | Column) -> Column:
    """The text, or NULL when it is missing by the CSV rules."""
    c = _col(c)
    return F.when(~is_missing_text(c), c)


DECIMAL_NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def text_to_double(c: str | Column) -> Column:
    """A number read from text after trimming spaces; NULL when missing or unreadable.

    A number that reads as NaN is treated as missing too.
    """
    c = _col(c)
    return F.when(~is_missing_text(c), nan_to_null(decimal_number(c)))


def decimal_number(c: str | Column) -> Column:
    """The decimal number that a trimmed text spells, else NULL. A plain cast would also read forms
    such as ``12d`` and ``0x1p3``."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
