"""Cast and validate incoming rows against their declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, length, lit, struct, trim, when

from branchtally.functions.text import empty_as_null, is_full_match
from branchtally.sources.schemas import DATE_TYPE, ID_TYPE, MONEY_TYPE, Field, TableSpec

# Required format for each type in a text extract. Spark's casts alone are too permissive.
TEXT_PATTERNS = {
    ID_TYPE: "[0-9]{1,18}",
    MONEY_TYPE: r"[0-9]+(\.[0-9]+)?",
    DATE_TYPE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select only the declared columns and cast them to their declared types."""
    return df.select(
        *(
            col(field.name).cast(field.data_type).alias(field.name)
            for field in spec.fields
        )
    )


def parse_text(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse string columns into their declared types without raising on invalid values.

    A field that fails validation is set to null and listed in ``bad_columns``. ``accepted`` is true if all fields
    are valid, and ``original`` preserves the raw values.
    """
    parsed_df = raw_df.withColumn("original", struct(*spec.columns)).withColumns(
        {field.name: _parse_field(field) for field in spec.fields}
    )

    def is_invalid(field: Field) -> Column:
        expects_value = (
            lit(True) if field.required else trim(f"original.{field.name}") != ""
        )
        return col(field.name).isNull() & expects_value

    bad_columns = concat_ws(
        ",", *(when(is_invalid(field), field.name) for field in spec.fields)
    )
    return parsed_df.withColumn("bad_columns", bad_columns).withColumn(
        "accepted", col("bad_columns") == ""
    )


def _parse_field(field: Field) -> Column:
    text = empty_as_null(trim(field.name))
    is_valid = lit(True)
    if field.data_type in TEXT_PATTERNS:
        is_valid &= is_full_match(text, TEXT_PATTERNS[field.data_type])
    if field.max_length:
        is_valid &= length(text) <= field.max_length
    if field.allowed:
        is_valid &= text.isin(*field.allowed)
    return when(is_valid, text.try_cast(field.data_type))
