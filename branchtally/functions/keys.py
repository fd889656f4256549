"""Hashed keys, which any executor can compute without coordination."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, expr, md5
from pyspark.sql.types import TimestampType

from branchtally.functions.dates import instant_text


def surrogate_key(*parts: Column) -> Column:
    """Return the lowercase hex MD5 of the parts cast to strings and joined with ``|``, treating null as empty."""
    return md5(_concat_key_parts(part.cast("string") for part in parts))


def serialize_row(df: DataFrame, *columns: str) -> Column:
    """Serialize the given columns to a session-independent string, joined as in ``surrogate_key``."""
    schema = df.schema
    return _concat_key_parts(
        (
            instant_text(column)
            if isinstance(schema[column].dataType, TimestampType)
            else expr(f"string({column})")
        )
        for column in columns
    )


def _concat_key_parts(parts: Iterable[Column]) -> Column:
    return array_join(array(*parts), "|", "")
