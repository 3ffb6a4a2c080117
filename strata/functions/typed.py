"""Strict parsers that convert raw strings to typed values.

A plain cast accepts some malformed values ("2024-1-1", "1d", "NaN") and fails the job on others.
These parsers accept one format per type, ignore surrounding whitespace, and return null for anything else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}*+"
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = _INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_BOOLEAN = r"(?i:true|false|1|0)"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"


def _match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null.

    Returning null rather than an empty string avoids a failed cast, which costs an exception per row.
    Most values have no padding, so they take a match-only fast path that is much cheaper than regex extraction.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.get(
        F.regexp_extract_all(text, F.lit(rf"\A{_SPACE}({pattern}){_SPACE}\z")), 0
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), text).otherwise(trimmed)


def as_int(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return _match_or_null(text, _INTEGER).try_cast("int")


def as_bigint(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _match_or_null(text, _INTEGER).try_cast("bigint")


def as_double(text: Column | str) -> Column:
    """Parse a number with an optional fraction and exponent as a double; null on overflow."""
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return F.nanvl(
        _match_or_null(text, _NUMBER).try_cast("double") % math.inf, F.lit(None)
    )


def as_money(text: Column | str) -> Column:
    """Parse a number as an exact ``decimal(10,4)``, rounded half up."""
    return _match_or_null(text, _NUMBER).try_cast("decimal(10,4)")


def as_flag(text: Column | str) -> Column:
    """Parse ``true``, ``false``, ``1`` or ``0`` (case-insensitive) as a boolean."""
    return _match_or_null(text, _BOOLEAN).try_cast("boolean")


def as_timestamp(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    return F.concat(_match_or_null(text, _TIMESTAMP), F.lit("Z")).try_cast("timestamp")


def is_not_blank(text: Column | str) -> Column:
    """Return true if the text contains a non-whitespace character; null for null input."""
    return F.rlike(text, F.lit(r"\P{IsWhite_Space}"))
