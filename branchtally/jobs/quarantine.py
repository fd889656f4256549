"""Ingest operational rows that satisfy their data contracts, and quarantine the rest with a rejection reason."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, when

from branchtally.clock import LogicalDate, load_stamp
from branchtally.jobs.ingest import land
from branchtally.operators.conform import conform_to_schema
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.session import map_concurrently
from branchtally.sources.files import TableSource
from branchtally.sources.schemas import LANDING_SPECS, OPERATIONAL_SPECS, TableSpec
from branchtally.sources.scratch import scratch_scope, stash
from branchtally.sources.store import TableStore

QUARANTINES = {name: f"{name}_quarantine" for name in LANDING_SPECS}

# Takes a table's rows, its spec and the previously validated tables, and adds a ``reason`` that is null for valid rows.
RowValidator = Callable[[DataFrame, TableSpec, Mapping[str, DataFrame]], DataFrame]


def incomplete_rows(
    rows: DataFrame, spec: TableSpec, _: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply lenient validation: flag only rows with a null in a required column."""
    has_missing_value = _any_of(
        col(field.name).isNull() for field in spec.fields if field.required
    )
    return rows.withColumn("reason", when(has_missing_value, "missing_value"))


def broken_contracts(
    rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply strict validation so the landing tables pass all source tests. Each row gets the first matching reason.

    Among duplicates in a unique column, only the row with the lowest id can pass. Rows sharing an id are all rejected.
    """
    id_field, *other_fields = spec.fields
    unique_cols = [field.name for field in other_fields if field.unique]
    foreign_keys = [field for field in other_fields if field.references]
    flagged_df = incomplete_rows(rows, spec, parents)
    duplicate_ids_df = (
        rows.groupBy(id_field.name)
        .agg(count("*").alias("_copies"))
        .where("_copies > 1")
    )
    flagged_df = lookup_join(
        flagged_df, stash(duplicate_ids_df, "repeated-ids"), id_field.name, "left"
    )
    for col_name in unique_cols:
        min_ids_df = rows.groupBy(col_name).agg(
            F.min(id_field.name).alias(f"_first_{col_name}")
        )
        flagged_df = lookup_join(flagged_df, min_ids_df, col_name, "left")
    for fk in foreign_keys:
        parent_by_id = parents[fk.references].groupBy(
            col(OPERATIONAL_SPECS[fk.references].id_column).alias(fk.name)
        )
        flagged_df = lookup_join(
            flagged_df,
            parent_by_id.agg(count("reason").alias(f"_faults_{fk.name}")),
            fk.name,
            "left",
        )
    violations = {
        "too_long": (
            length(field.name) > field.max_length
            for field in other_fields
            if field.max_length
        ),
        "unlisted_status": (
            ~col(field.name).isin(*field.allowed)
            for field in other_fields
            if field.allowed
        ),
        "repeated_number": (
            col(f"_first_{col_name}") < col(id_field.name) for col_name in unique_cols
        ),
        "repeated_id": [col("_copies").isNotNull()],
        "unknown_parent": (
            expr(f"{fk.name} IS NOT NULL AND _faults_{fk.name} IS NULL")
            for fk in foreign_keys
        ),
        "quarantined_parent": (col(f"_faults_{fk.name}") > 0 for fk in foreign_keys),
    }
    reason = coalesce(
        "reason",
        *(when(_any_of(conditions), name) for name, conditions in violations.items()),
    )
    return flagged_df.select(*spec.columns, reason.alias("reason"))


def ingest_screened(
    sources: TableSource,
    landing: TableStore,
    logical_date: LogicalDate = None,
    validator: RowValidator = broken_contracts,
) -> datetime:
    """Like ``ingest``, but write rejected rows to each table's quarantine with their values and rejection reason.

    Landing and quarantine tables are updated in one commit. A rerun with the same load timestamp overwrites that load.
    """
    load_ts = load_stamp(logical_date)
    with scratch_scope(landing.spark), landing.transaction() as txn:
        validated_dfs: dict[str, DataFrame] = {}
        # Parent tables are declared before their children.
        for name, spec in OPERATIONAL_SPECS.items():
            validated_dfs[name] = stash(
                validator(
                    conform_to_schema(sources.read(name), spec), spec, validated_dfs
                ),
                name,
            )

        def write_quarantine(name: str) -> None:
            rejected_df = (
                validated_dfs[name]
                .dropna(subset="reason")
                .withColumn("loaded_at", lit(load_ts))
            )
            txn.replace_where(
                QUARANTINES[name], col("loaded_at") == lit(load_ts), rejected_df
            )

        land(
            txn,
            lambda name: validated_dfs[name].where("reason IS NULL"),
            list(LANDING_SPECS.values()),
            load_ts,
        )
        map_concurrently(landing.spark, write_quarantine, LANDING_SPECS)
    return load_ts


def get_row_destinations(landing: TableSource, stamp: datetime) -> DataFrame:
    """Return each source row's destination (``landing`` or ``quarantine``) and reason for a validated load."""
    return union_by_name(
        landing.read(table)
        .where(col("loaded_at") == lit(stamp))
        .selectExpr(
            f"'{name}' AS table_name",
            f"{spec.id_column} AS record_id",
            f"'{destination}' AS destination",
            reason_expr,
        )
        for name, spec in LANDING_SPECS.items()
        for table, destination, reason_expr in (
            (name, "landing", "string(NULL) AS reason"),
            (QUARANTINES[name], "quarantine", "reason"),
        )
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
