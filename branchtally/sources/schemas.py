"""Table specs, from which read schemas, load constraints and data quality checks are all derived."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_TYPE = LongType()
TEXT_TYPE = StringType()
BOOLEAN_TYPE = BooleanType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampType()
MONEY_TYPE = DecimalType(14, 2)

LENDING = "lending_core"
INSURANCE = "insurance_core"


@dataclass(frozen=True)
class Field:
    """A column and its source-declared constraints. ``references`` names the parent table of a foreign key."""

    name: str
    data_type: DataType
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    references: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. The first field is the record ID.

    Each load appends a full copy of the source to a ``snapshot`` table; other tables have one row per ID.
    ``source_table`` is the table's name in the operational system.
    """

    name: str
    system: str
    fields: tuple[Field, ...]
    source_table: str | None = None
    snapshot: bool = False
    version: str = "1.0.0"

    def __post_init__(self) -> None:
        if not (self.name and self.system and self.fields and self.version):
            raise ValueError(
                f"the declaration of {self.name!r} needs a system, a table, columns and a version"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def key(self) -> list[str]:
        return [self.id_column, LOADED_AT.name] if self.snapshot else [self.id_column]

    @property
    def money_column(self) -> str | None:
        return next(
            (field.name for field in self.fields if field.data_type == MONEY_TYPE), None
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def operational(self) -> TableSpec:
        """Return the spec of the source table, which has no load timestamp and one row per ID."""
        id_field, *other_fields = (field for field in self.fields if field != LOADED_AT)
        return replace(
            self, fields=(replace(id_field, unique=True), *other_fields), snapshot=False
        )


LOADED_AT = Field("loaded_at", TIMESTAMP_TYPE)

_PERSON_FIELDS = (
    Field("national_id", TEXT_TYPE, required=False, max_length=32),
    Field("phone_number", TEXT_TYPE, max_length=32),
    Field("full_name", TEXT_TYPE, max_length=200),
    Field("email", TEXT_TYPE, required=False, max_length=200),
)


def _status_field(*allowed: str) -> Field:
    return Field("status", TEXT_TYPE, max_length=32, allowed=allowed)


BRANCHES = TableSpec(
    "lending_branches",
    LENDING,
    source_table="branches",
    snapshot=True,
    fields=(
        Field("branch_id", ID_TYPE),
        Field("branch_name", TEXT_TYPE, max_length=120),
        Field("city", TEXT_TYPE, max_length=100),
        Field("opened_at", TIMESTAMP_TYPE),
        LOADED_AT,
    ),
)

CUSTOMERS = TableSpec(
    "lending_customers",
    LENDING,
    source_table="customers",
    snapshot=True,
    fields=(
        Field("customer_id", ID_TYPE),
        *_PERSON_FIELDS,
        Field("primary_branch_id", ID_TYPE, references=BRANCHES.name),
        Field("created_at", TIMESTAMP_TYPE),
        LOADED_AT,
    ),
)

HOLDERS = TableSpec(
    "insurance_policy_holders",
    INSURANCE,
    source_table="policy_holders",
    snapshot=True,
    fields=(
        Field("policy_holder_id", ID_TYPE),
        *_PERSON_FIELDS,
        Field("created_at", TIMESTAMP_TYPE),
        LOADED_AT,
    ),
)

APPLICATIONS = TableSpec(
    "lending_loan_applications",
    LENDING,
    source_table="loan_applications",
    fields=(
        Field("application_id", ID_TYPE, unique=True),
        Field("customer_id", ID_TYPE, references=CUSTOMERS.name),
        Field("branch_id", ID_TYPE, references=BRANCHES.name),
        Field("amount_requested", MONEY_TYPE),
        _status_field("pending", "approved", "rejected"),
        Field("applied_at", TIMESTAMP_TYPE),
        LOADED_AT,
    ),
)

LOANS = TableSpec(
    "lending_loans",
    LENDING,
    source_table="loans",
    fields=(
        Field("loan_id", ID_TYPE, unique=True),
        Field("application_id", ID_TYPE, required=False, references=APPLICATIONS.name),
        Field("customer_id", ID_TYPE, references=CUSTOMERS.name),
        Field("branch_id", ID_TYPE, references=BRANCHES.name),
        Field("principal_amount", MONEY_TYPE),
        _status_field("active", "closed", "defaulted"),
        Field("disbursement_date", DATE_TYPE),
        Field("created_at", TIMESTAMP_TYPE),
        LOADED_AT,
    ),
)

REPAYMENTS = TableSpec(
    "lending_repayments",
    LENDING,
    source_table="repayments",
    fields=(
        Field("repayment_id", ID_TYPE, unique=True),
        Field("loan_id", ID_TYPE, references=LOANS.name),
        Field("amount", MONEY_TYPE),
        Field("paid_at", TIMESTAMP_TYPE),
        _status_field("completed", "failed"),
        LOADED_AT,
    ),
)

POLICIES = TableSpec(
    "insurance_policies",
    INSURANCE,
    source_table="policies",
    fields=(
        Field("policy_id", ID_TYPE, unique=True),
        Field("policy_holder_id", ID_TYPE, references=HOLDERS.name),
        Field("policy_number", TEXT_TYPE, unique=True, max_length=64),
        Field("product_type", TEXT_TYPE, max_length=64),
        Field("premium_amount", MONEY_TYPE),
        Field("coverage_start_date", DATE_TYPE),
        Field("coverage_end_date", DATE_TYPE),
        _status_field("active", "lapsed", "cancelled"),
        LOADED_AT,
    ),
)

CLAIMS = TableSpec(
    "insurance_claims",
    INSURANCE,
    source_table="claims",
    fields=(
        Field("claim_id", ID_TYPE, unique=True),
        Field("policy_id", ID_TYPE, references=POLICIES.name),
        Field("claim_amount", MONEY_TYPE),
        _status_field("open", "approved", "denied", "closed"),
        Field("filed_at", TIMESTAMP_TYPE),
        Field("settled_at", TIMESTAMP_TYPE, required=False),
        LOADED_AT,
    ),
)


def _strip_constraints(
    fields: tuple[Field, ...], data_type: DataType | None = None
) -> tuple[Field, ...]:
    """Return nullable, unconstrained copies of the fields for a raw feed, optionally overriding their type."""
    return tuple(
        Field(field.name, data_type or field.data_type, required=False)
        for field in fields
    )


LOAN_CHANGES = TableSpec(
    "loan_changes",
    LENDING,
    fields=(
        Field("change_id", ID_TYPE),
        Field("loan_id", ID_TYPE),
        Field("is_deleted", BOOLEAN_TYPE),
        *_strip_constraints(LOANS.operational().fields[1:]),
        Field("committed_at", TIMESTAMP_TYPE),
        LOADED_AT,
    ),
)

REPAYMENT_EVENTS = TableSpec(
    "repayment_events",
    LENDING,
    fields=(
        Field("event_id", ID_TYPE),
        *_strip_constraints(REPAYMENTS.operational().fields),
        Field("published_at", TIMESTAMP_TYPE),
    ),
)

CLAIM_MESSAGES = TableSpec(
    "claim_messages",
    INSURANCE,
    fields=(
        Field("message_id", ID_TYPE),
        Field("claim_id", ID_TYPE, required=False),
        Field("payload", TEXT_TYPE, required=False),
        Field("published_at", TIMESTAMP_TYPE),
    ),
)

POLICY_EXTRACT = TableSpec(
    "policy_extract",
    INSURANCE,
    fields=(
        Field("line_id", ID_TYPE, unique=True),
        *_strip_constraints(POLICIES.operational().fields, TEXT_TYPE),
    ),
)

LANDING_SPECS = {
    spec.name: spec
    for spec in (
        BRANCHES,
        CUSTOMERS,
        HOLDERS,
        APPLICATIONS,
        LOANS,
        REPAYMENTS,
        POLICIES,
        CLAIMS,
    )
}
OPERATIONAL_SPECS = {name: spec.operational() for name, spec in LANDING_SPECS.items()}
# Operational tables that have been exported to the landing directory but not yet ingested.
EXPORT_SPECS = {
    f"source_{spec.name}": spec.operational()
    for spec in (CUSTOMERS, HOLDERS, LOANS, REPAYMENTS)
}
FEED_SPECS = {
    spec.name: spec
    for spec in (LOAN_CHANGES, REPAYMENT_EVENTS, CLAIM_MESSAGES, POLICY_EXTRACT)
}
