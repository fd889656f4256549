"""Normalization and validation of personal identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

# A well-formed email: no whitespace, exactly one @, a non-empty local part, and a dot inside the domain.
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name, collapse runs of ASCII whitespace to one space, and trim it. Accents are preserved."""
    return trim(regexp_replace(upper(name), r"\s+", " "))


def normalized_name_sql(name: str) -> str:
    """Return the SQL equivalent of ``normalize_name``, for use in views and SQL functions."""
    return rf"trim(regexp_replace(upper({name}), r'\s+', ' '))"


def digits_only(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def real_national_id(national_id: Column) -> Column:
    """Return the national id, or null if it is a placeholder (empty or all zeros)."""
    return when(replace(national_id, lit("0")) != "", national_id)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Anchoring with ``$`` would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
