"""Append loads to a table with an evolving data contract, and read all versions as one table.

Each load is stored with its own contract's schema and never rewritten. The store retains every accepted contract, and
rows are migrated through the later versions on read, using projections that Spark collapses into the scan. A view over
the same projections exposes the table to SQL users under the name in its contract.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from branchtally.jobs.loads import row_hash
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.operators.observed import ObservedMetrics
from branchtally.sources.catalog import (
    ViewName,
    register_external_table,
    literal,
    quoted,
    swap_views,
)
from branchtally.sources.contract_files import Contract, ContractViolation
from branchtally.sources.schemas import Field, TableSpec
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import StoreSnapshot, TableStore

VERSION_COLUMN = "contract_version"
REASON, AS_GIVEN = "quarantine_reason", "as_given"
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class LoadResult:
    table: str
    landed_rows: int
    quarantined_rows: int
    is_repeat: bool


def land_load(
    load_df: DataFrame, contract_file: str | Path, store: TableStore
) -> LoadResult:
    """Append rows that satisfy the contract to its table and the rest to its quarantine table, in one commit.

    Raises ``ContractViolation`` before writing if the contract's version bump does not reflect its changes since the
    last accepted contract, or if the load is missing a required column. Undeclared columns are ignored. Replaying an
    identical load under the same version is a no-op, even after later versions have been accepted.
    """
    contract = Contract.read(contract_file)
    if reserved_cols := {VERSION_COLUMN, REASON, AS_GIVEN} & set(contract.spec.columns):
        raise ValueError(f"{', '.join(reserved_cols)} cannot be declared as a column")
    if missing_cols := [
        f.name
        for f in contract.spec.fields
        if f.required and f.name not in load_df.columns
    ]:
        raise ContractViolation(
            f"the load lacks {', '.join(missing_cols)}, which {contract.table} requires"
        )
    with scratch_scope(store.spark), store.transaction() as txn:
        accepted_contracts = get_accepted_contracts(txn, contract.table)
        if accepted_contracts and contract not in accepted_contracts:
            contract.require_to_follow(accepted_contracts[-1])

        validated_df = _cast_and_validate(load_df, contract.spec)
        checksum = F.sum(row_hash(validated_df).cast("decimal(38,0)"))
        observation = ObservedMetrics(
            validated_df, {"quarantined": count(REASON), "checksum": checksum}
        )
        staged_df = stash(observation.rows, "load")
        metrics = observation.figures()
        fingerprint = (
            f"{contract.spec.version} {metrics['row_count']} {metrics['checksum']}"
        )
        loads_key = f"{contract.table} loads"
        is_repeat = fingerprint in txn.notes.get(loads_key, ())
        if not is_repeat:
            if accepted_contracts:
                contract.require_to_follow(accepted_contracts[-1])
            txn.append(
                _stored_table_name(contract),
                staged_df.where(col(REASON).isNull()).drop(REASON, AS_GIVEN),
            )
            txn.append(
                _stored_table_name(contract, quarantine=True),
                staged_df.dropna(subset=REASON),
            )
            txn.notes[loads_key] = [*txn.notes.get(loads_key, ()), fingerprint]
            earlier_texts = [
                accepted.text
                for accepted in accepted_contracts
                if accepted.version < contract.version
            ]
            txn.notes[f"{contract.table} contracts"] = [*earlier_texts, contract.text]
    return LoadResult(
        contract.table,
        metrics["row_count"] - metrics["quarantined"],
        metrics["quarantined"],
        is_repeat,
    )


def get_accepted_contracts(snapshot: StoreSnapshot, table: str) -> list[Contract]:
    """Return the contracts under which ``schema.table`` has been loaded, oldest first."""
    return [
        Contract.parse(text) for text in snapshot.notes.get(f"{table} contracts", ())
    ]


def read_table(
    snapshot: StoreSnapshot,
    table: str,
    version: str | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Read all landed rows in the latest contract's schema, with each load's ``contract_version`` as the first column.

    Columns missing from a load's contract are null, as are values that cannot be cast to a later type. Pass ``version``
    to read the table as of that contract, which keeps such values accessible. With ``quarantine``, read the rejected
    rows instead, with their ``quarantine_reason`` and their raw values as JSON in ``as_given``.
    """
    projections = _build_projections(snapshot, table, version, quarantine).items()
    return union_by_name(
        reduce(lambda df, exprs: df.selectExpr(*exprs), steps, snapshot.read(name))
        for name, steps in projections
    )


def register_table(snapshot: StoreSnapshot, table: str) -> None:
    """Register the ``read_table`` result as the view ``schema.table``, and its quarantine as ``schema.table_quarantine``.

    Each view has one scan per contract version, regardless of the number of loads. Both are pinned to this commit.
    """

    def build_view_sql(quarantine: bool) -> str:
        return " UNION ALL ".join(
            reduce(
                lambda sql, exprs: f"SELECT {', '.join(exprs)} FROM ({sql})",
                steps,
                register_external_table(snapshot, name),
            )
            for name, steps in _build_projections(
                snapshot, table, None, quarantine
            ).items()
        )

    schema, _, name = table.partition(".")
    views = {
        ViewName(schema, name): build_view_sql(False),
        ViewName(schema, f"{name}_quarantine"): build_view_sql(True),
    }
    swap_views(snapshot.spark, views)


def _build_projections(
    snapshot: StoreSnapshot, table: str, version: str | None, quarantine: bool
) -> dict[str, list[list[str]]]:
    """Map each contract's stored table, up to ``version``, to the projections that migrate it to the final schema."""
    contracts = get_accepted_contracts(snapshot, table)
    versions = [contract.spec.version for contract in contracts]
    if not contracts or version not in (None, *versions):
        raise ValueError(f"{table} has no loads under {version or 'any contract'}")
    contracts = contracts[: versions.index(version) + 1] if version else contracts
    migrations = [
        [
            _build_cast_sql(old.spec.schema, new.origin_of(field.name, old), field)
            for field in new.spec.fields
        ]
        + ([REASON, AS_GIVEN] if quarantine else [])
        for old, new in pairwise(contracts)
    ]
    return {
        _stored_table_name(contract, quarantine): [
            *migrations[i:],
            [f"{literal(versions[i])} AS {VERSION_COLUMN}", "*"],
        ]
        for i, contract in enumerate(contracts)
    }


def _stored_table_name(contract: Contract, quarantine: bool = False) -> str:
    return (
        f"{contract.table}{'_quarantine' if quarantine else ''}-{contract.spec.version}"
    )


def _build_cast_sql(schema: StructType, source_col: str | None, field: Field) -> str:
    """Build the SQL expression that casts ``source_col`` to the field's type.

    Casting via string allows conversion between any two types and avoids truncating fractions to integers.
    """
    if source_col in schema.names and schema[source_col].dataType == field.data_type:
        return f"{quoted(source_col)} AS {quoted(field.name)}"
    string_expr = (
        f"CAST({quoted(source_col)} AS string)"
        if source_col in schema.names
        else "NULL"
    )
    return f"TRY_CAST({string_expr} AS {field.data_type.simpleString()}) AS {quoted(field.name)}"


def _cast_and_validate(load_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the load to its declared types, and flag each invalid row with its first violation and offending column."""
    present_cols = [name for name in spec.columns if name in load_df.columns]
    cast_exprs = (
        expr(_build_cast_sql(load_df.schema, field.name, field))
        for field in spec.fields
    )
    typed_df = flagged_df = load_df.select(
        *cast_exprs, struct(*present_cols).alias(AS_GIVEN)
    )
    for name in (field.name for field in spec.fields if field.unique):
        duplicates_df = (
            typed_df.groupBy(name)
            .agg((count("*") > 1).alias(f"_repeats_{name}"))
            .where(f"_repeats_{name}")
        )
        flagged_df = lookup_join(
            flagged_df, stash(duplicates_df, "repeated-values"), name, "left"
        )
    violations = {
        "wrong_type": {
            name: col(name).isNull() & col(AS_GIVEN)[name].isNotNull()
            for name in present_cols
        },
        "missing_value": {
            f.name: col(f.name).isNull() for f in spec.fields if f.required
        },
        "unlisted_value": {
            f.name: ~col(f.name).cast("string").isin(*f.allowed)
            for f in spec.fields
            if f.allowed
        },
        "too_long": {
            f.name: length(f.name) > f.max_length for f in spec.fields if f.max_length
        },
        "repeated_value": {
            f.name: col(f"_repeats_{f.name}") for f in spec.fields if f.unique
        },
    }
    reasons = (
        when(check, f"{rule}: {name}")
        for rule, checks in violations.items()
        for name, check in checks.items()
    )
    return (
        flagged_df.withColumn(REASON, coalesce(*reasons, lit(None).cast("string")))
        .withColumn(
            AS_GIVEN,
            when(col(REASON).isNotNull(), to_json(AS_GIVEN, LOSSLESS_JSON_OPTIONS)),
        )
        .select(*spec.columns, REASON, AS_GIVEN)
    )
