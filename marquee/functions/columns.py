"""Scalar column functions.

Each function returns a Column built from Spark's native expressions, so it
stays inside whole-stage code generation and never calls back into Python.
Conversions that may meet dirty text use `try_cast` behind a pattern test:
bad input gives null instead of failing the job, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number written in decimal, with an optional sign.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def whole_number(text: Column | str, to: str = "bigint") -> Column:
    """Text with surrounding white space removed, read as a whole number.

    Null when the text is null, is not made of decimal digits (after an
    optional sign) or does not fit the target type.
    """
    t = strip_space(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast(to))


def decimal_number(text: Column | str, to: str = "double") -> Column:
    """Stripped text read as a decimal number, such as -1.5 or 2e3; null when it is anything else."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast(to))


def external_key(imdb_id: Column | str) -> Column:
    """'tt' followed by the id written with at least seven digits.

    Eight-digit ids stay whole; a null or non-numeric id gives null, never
    the text 'null'.
    """
    n = whole_number(imdb_id)
    return F.when(n.isNotNull(), F.format_string("tt%07d", n))


def release_year(release_date: Column | str) -> Column:
    """Year as the whole number before the first '-' of a date text."""
    return whole_number(F.substring_index(_col(release_date), "-", 1), "int")


def utf8_text(raw: Column | str) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def delimited_field(parts: Column, index: int, to: str) -> Column:
    """Field `index` (0-based) of a split line, trimmed and typed.

    Missing fields and values that are not valid numbers of the type give null.
    """
    field = strip_space(F.get(parts, index))
    if to in ("int", "bigint", "smallint", "tinyint"):
        return F.when(field.rlike(WHOLE_NUMBER_PATTERN), field.try_cast(to))
    return decimal_number(field, to)


def hash_bucket(seed: int | str, *keys: Column | str, buckets: int = 10000) -> Column:
    """Repeatable bucket of a row: MD5 of 'seed|key1|key2...' read as unsigned.

    The first eight hex digits of the digest are read as an unsigned 32-bit
    number and reduced modulo `buckets`. The value depends only on the keys,
    never on row order or partitioning, so splits built on it are stable.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def centered_rating(rating: Column | str, centre: float = 2.5) -> Column:
    """Rating minus the scale's centre; null stays null."""
    return _col(rating) - F.lit(centre)


def relevance_flag(rating: Column | str, centre: float = 2.5) -> Column:
    """1.0 when the rating lies above the centre, else 0.0; null stays null."""
    return (_col(rating) - F.lit(centre) > 0).cast("double")
