"""Tokenizers, strict number parsing, byte measures and row rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters for whitespace tokenizing: everything except the five ASCII
# separators space, tab, LF, CR and form feed.  The vertical tab and the
# no-break space are word characters.
_WORD = r"[^ \t\n\r\f]+"

# An optionally signed run of ASCII digits and nothing else.  ``\z`` anchors at
# the very end, so a trailing line break does not match.
_INTEGER = r"^[+-]?[0-9]+\z"

# A decimal number without exponent: 5, 4.5, -0.5, .5 or 5.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_whitespace(c: Column | str) -> Column:
    """Maximal runs of non-separator characters; never an empty token.

    A blank or all-separator string gives an empty array.
    """
    return F.regexp_extract_all(_col(c), F.lit(_WORD), 0)


def split_on_space(c: Column | str) -> Column:
    """Split at every single space (U+0020), keeping leading and inner empty
    tokens and dropping trailing ones.

    ``'a  b  '`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``, the
    empty string gives ``['']`` and an all-space string gives ``[]``.
    """
    c = _col(c)
    trimmed = F.rtrim(c)  # removes trailing U+0020 only
    return (
        F.when((F.length(c) > 0) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Read an optionally signed decimal integer, else NULL.

    Only ASCII digits with an optional leading sign are accepted, with no
    surrounding white space; values outside the target type's range are NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast(type_name))


def parse_decimal(c: Column | str) -> Column:
    """Read an optionally signed decimal number as a finite double, else NULL.

    Exponents, type suffixes, ``NaN`` and surrounding white space are not
    accepted.
    """
    c = _col(c)
    number = F.when(c.rlike(_DECIMAL), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def byte_length(c: Column | str) -> Column:
    """Length of the string in UTF-8 bytes."""
    return F.octet_length(_col(c))


def byte_find(c: Column | str, s: str) -> Column:
    """0-based UTF-8 byte offset of the first occurrence of ``s``, or -1."""
    c = _col(c)
    return F.when(
        F.instr(c, s) > 0, F.octet_length(F.substring_index(c, s, 1))
    ).otherwise(F.lit(-1))


def render_fields(cols: list[Column | str], sep: str = ",", open_: str = "[", close: str = "]") -> Column:
    """Render values as one text line, e.g. ``[1,tom,null]``.

    Numbers print in plain decimal, strings unchanged and NULL as ``null``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit(open_), F.concat_ws(sep, *parts), F.lit(close))
