"""String normalization for names, codes and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(text: Column | str) -> Column:
    """Trim, collapse repeated spaces and capitalize each space-separated word."""
    trimmed = F.trim(text)
    return F.initcap(
        F.when(trimmed.contains("  "), F.regexp_replace(trimmed, " +", " ")).otherwise(
            trimmed
        )
    )


def normalize_code(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def join_parts(*parts: Column | str, separator: str = " | ") -> Column:
    """Concatenate the non-null parts with ``separator``; return an empty string if all are null."""
    return F.concat_ws(separator, *parts)


def digits_only(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")
