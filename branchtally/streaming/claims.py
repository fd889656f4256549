"""Strictly parse the stream of raw claim messages, quarantine invalid ones and upsert the rest into the claims table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from branchtally.functions.text import is_full_match
from branchtally.operators.merge import (
    LayeredTable,
    deduplicate_new_rows,
    latest_per_key,
)
from branchtally.sources.schemas import (
    CLAIM_MESSAGES,
    CLAIMS,
    ID_TYPE,
    TIMESTAMP_TYPE,
    MONEY_TYPE,
    Field,
)
from branchtally.sources.scratch import stash
from branchtally.sources.store import StoreSnapshot, Transaction
from branchtally.streaming.job import StreamJob

MESSAGE_ID_COLUMN = CLAIM_MESSAGES.id_column
PAYLOAD_FIELDS = CLAIMS.operational().fields[1:]

# Required payload formats for amounts and timestamps, which are both JSON strings. IDs are JSON integers.
STRING_PATTERNS = {
    MONEY_TYPE: r"[0-9]{1,12}\.[0-9]{2}",
    TIMESTAMP_TYPE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})",
}

# Only these types need a JSON type check, because their JSON type is ambiguous once cast to a string.
JSON_TYPES = {ID_TYPE: "BIGINT", MONEY_TYPE: "STRING"}

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into typed claim columns and add a rejection ``reason``, which is null for valid messages.

    Spark's JSON parser rejects values nested more than 1,000 levels deep and numbers with more than 1,000 digits. A
    payload containing such a value, even in an ignored field, is rejected as ``not_an_object``.
    """
    typed_df = _parse_payload_object(messages_df).withColumns(
        {field.name: _extract_typed_field(field) for field in PAYLOAD_FIELDS}
    )
    reason = when(col("claim_id").isNull(), "missing_claim_id").when(
        col("_object").isNull(), "not_an_object"
    )
    for field in PAYLOAD_FIELDS:
        expects_value = (
            lit(True) if field.required else col("_object")[field.name].isNotNull()
        )
        reason = reason.when(
            col(field.name).isNull() & expects_value, f"bad_{field.name}"
        )
    return typed_df.withColumn("reason", reason).drop("_object")


def _parse_payload_object(messages_df: DataFrame) -> DataFrame:
    """Add an ``_object`` struct of the payload fields, which is null unless the payload is exactly one JSON object.

    Variants preserve JSON types, which distinguishes a number from a numeric string. Other fields are read as strings,
    which never fails, so an invalid value cannot be mistaken for a missing one. Spark's parser ignores trailing content
    after a complete value, so the payload is wrapped in an array that must end with the payload's hash as a sentinel.
    """
    fields_ddl = ", ".join(
        f"{f.name}: {'variant' if f.data_type in JSON_TYPES else 'string'}"
        for f in PAYLOAD_FIELDS
    )
    sentinel = xxhash64("payload")
    wrapped_json = concat(lit("["), "payload", lit(', {"_end": '), sentinel, lit("}]"))
    is_single_object = (size("_values") == 2) & (
        get("_values", 1)["_end"].try_cast("long") == sentinel
    )
    return (
        messages_df.withColumn(
            "_values",
            from_json(
                wrapped_json,
                f"array<struct<{fields_ddl}, _end: variant>>",
                STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("_object", when(is_single_object, get("_values", 0)))
        .drop("_values")
    )


def _extract_typed_field(field: Field) -> Column:
    value = col("_object")[field.name]
    text = value.try_cast("string")
    is_valid = lit(True)
    if field.data_type in JSON_TYPES:
        is_valid &= schema_of_variant(value) == JSON_TYPES[field.data_type]
    if field.data_type in STRING_PATTERNS:
        is_valid &= is_full_match(text, STRING_PATTERNS[field.data_type])
    if field.allowed:
        is_valid &= text.isin(*field.allowed)
    return when(is_valid, text.try_cast(field.data_type))


class LandClaims(StreamJob):
    """Maintains a copy of the landing claims table, upserting the latest valid message for each claim."""

    CURRENT = LayeredTable(
        "claims_by_message", keys=("claim_id",), order=(MESSAGE_ID_COLUMN,)
    )
    QUARANTINE = "claim_message_quarantine"
    SCHEMA = CLAIMS.operational().schema.add(MESSAGE_ID_COLUMN, ID_TYPE)

    name = "land_claims"
    feed = CLAIM_MESSAGES
    tables = {CURRENT.name: CURRENT.keys, QUARANTINE: (MESSAGE_ID_COLUMN,)}

    def prepare(self, txn: Transaction) -> None:
        if self.CURRENT.name not in txn:
            txn.adopt(
                self.CURRENT.name,
                self.warehouse.landing.paths(CLAIMS.name),
                self.SCHEMA,
            )

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        is_invalid = col("reason").isNotNull()
        messages_df = stash(
            parse_messages(batch_df).withColumn(
                "payload", when(is_invalid, col("payload"))
            )
        )
        invalid_df = messages_df.where(is_invalid).select(*self.feed.columns, "reason")
        txn.append(
            self.QUARANTINE,
            deduplicate_new_rows(txn, [self.QUARANTINE], invalid_df, MESSAGE_ID_COLUMN),
        )
        claims_df = latest_per_key(
            messages_df.where(~is_invalid).select(*self.SCHEMA.names),
            CLAIMS.key,
            [MESSAGE_ID_COLUMN],
        )
        self.CURRENT.add(txn, claims_df)

    def result(self, snapshot: StoreSnapshot) -> DataFrame:
        return self.CURRENT.read(snapshot)
