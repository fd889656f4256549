"""Detect stale months in a stored fact table or the daily cashflow without recomputing the model.

Each row depends on its staged events and on the lookup tables they join to. Events are compared by monthly checksum.
The lookup tables are much smaller, so they are diffed row by row against the previous build, and only events that could
join to a changed row are shuffled. Only month-level results are collected to the driver.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from copy import copy
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, count, lit

from branchtally.clock import Calendar
from branchtally.functions.dates import (
    in_calendar,
    instant_in_calendar,
    month_start,
    utc_midnight,
    utc_month,
)
from branchtally.jobs.loads import row_hash
from branchtally.operators.deltas import difference
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import (
    SPAN_END,
    SPAN_START,
    KeySet,
    asof_join,
    lookup_join,
    version_spans,
)
from branchtally.plans.identity import CUSTOMER_ID, HOLDER_ID
from branchtally.plans.staging import model_name
from branchtally.plans.warehouse import Warehouse
from branchtally.sources.schemas import (
    CLAIMS,
    TIMESTAMP_TYPE,
    LOANS,
    POLICIES,
    REPAYMENTS,
    TableSpec,
)
from branchtally.sources.scratch import stash
from branchtally.sources.store import StoreSnapshot, Transaction


@dataclass(frozen=True)
class TimeColumn:
    """A date or timestamp column."""

    name: str
    is_day: bool = False

    def instant(self) -> Column:
        return utc_midnight(self.name) if self.is_day else col(self.name)

    def month(self) -> Column:
        return month_start(self.name) if self.is_day else utc_month(self.name)

    def within(self, date_range: Calendar) -> Column:
        return (in_calendar if self.is_day else instant_in_calendar)(
            col(self.name), date_range
        )

    def in_months(self, months: Collection[date]) -> Column:
        """Return a filter for ``months``. The date range check is redundant but enables predicate pushdown."""
        if not months:
            return lit(False)
        last_month = max(months)
        date_range = Calendar(
            min(months),
            last_month.replace(day=monthrange(last_month.year, last_month.month)[1]),
        )
        return self.within(date_range) & self.month().isin(*months)


@dataclass(frozen=True)
class DimensionLookup:
    """A point-in-time lookup that joins the event column ``by`` to the ``key`` column of ``dimension``."""

    dimension: str
    surrogate: str
    key: str
    by: str

    def changed_spans(self, previous: StoreSnapshot, current: Warehouse) -> DataFrame:
        """Return validity intervals of versions present in only one build. Outside them, both builds' lookups agree."""
        dim_dfs = previous.read(self.dimension), current.read(self.dimension)
        changed_versions = stash(
            difference(*dim_dfs, self.key, self.surrogate), "changed-versions"
        )
        changed_keys = KeySet(changed_versions, self.key)
        spans = union_by_name(
            version_spans(changed_keys.pick(dim_df), self.key, [self.surrogate])
            for dim_df in dim_dfs
        )
        matched_spans = spans.join(
            changed_versions, [self.key, self.surrogate], "left_semi"
        )
        return matched_spans.drop(self.surrogate).withColumnRenamed(self.key, self.by)


@dataclass(frozen=True)
class ParentModel:
    """A stored ``model`` that events join to on ``key``. Its ``columns`` are the join keys for dimension lookups."""

    model: str
    key: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class FactInputs:
    """A model's source ``events``, its event ``time``, and the columns that must be in the calendar (``in_calendar``)."""

    events: TableSpec
    time: TimeColumn
    in_calendar: tuple[TimeColumn, ...]
    lookups: tuple[DimensionLookup, ...]
    parent: ParentModel | None = None


BRANCH_LOOKUP = DimensionLookup("dim_branch", "branch_key", "branch_id", by="branch_id")
BORROWER_LOOKUP = DimensionLookup(
    "dim_customer", "customer_key", CUSTOMER_ID, by=CUSTOMER_ID
)
HOLDER_LOOKUP = DimensionLookup(
    "dim_customer", "customer_key", HOLDER_ID, by="policy_holder_id"
)
LOAN_PARENT = ParentModel(model_name(LOANS), "loan_id", ("branch_id", CUSTOMER_ID))
POLICY_PARENT = ParentModel("policy_claim_summary", "policy_id", ("policy_holder_id",))
DISBURSED = TimeColumn("disbursement_date", is_day=True)
PAID = TimeColumn("paid_at")
FILED = TimeColumn("filed_at")
COVERED_FROM = TimeColumn("coverage_start_date", is_day=True)
COVERED_TO = TimeColumn("coverage_end_date", is_day=True)

FACT_INPUTS = {
    "fact_disbursement": FactInputs(
        LOANS, DISBURSED, (DISBURSED,), (BRANCH_LOOKUP, BORROWER_LOOKUP)
    ),
    "fact_repayment": FactInputs(
        REPAYMENTS, PAID, (PAID,), (BRANCH_LOOKUP, BORROWER_LOOKUP), LOAN_PARENT
    ),
    "fact_policy": FactInputs(
        POLICIES, COVERED_FROM, (COVERED_FROM, COVERED_TO), (HOLDER_LOOKUP,)
    ),
    "fact_claim": FactInputs(CLAIMS, FILED, (FILED,), (HOLDER_LOOKUP,), POLICY_PARENT),
    "daily_loan_cashflow": FactInputs(REPAYMENTS, PAID, (), (), LOAN_PARENT),
}


def find_stale_months(
    txn: Transaction, model: str, current: Warehouse, previous: StoreSnapshot | None
) -> list[date] | None:
    """Return the months to rewrite since the ``previous`` build, or ``None`` if a full rebuild is needed.

    Records the monthly checksums in ``txn`` for the next comparison.
    """
    inputs = FACT_INPUTS[model]
    metadata_key = f"{model}_month_checksums"
    events = current.read(model_name(inputs.events)).drop("loaded_at")
    for time_col in inputs.in_calendar:
        events = events.where(time_col.within(current.calendar))
    checksum_rows = (
        events.groupBy(inputs.time.month())
        .agg(count("*"), bit_xor(row_hash(events)))
        .collect()
    )
    txn.notes[metadata_key] = new_checksums = {
        str(month): checksum for month, *checksum in checksum_rows
    }
    old_checksums = previous.notes.get(metadata_key) if previous else None
    # Events with a null event time have no month to overwrite, so they force a full rebuild.
    if old_checksums is None or str(None) in old_checksums | new_checksums:
        return None
    changed_months = {
        date.fromisoformat(month)
        for month in old_checksums | new_checksums
        if old_checksums.get(month) != new_checksums.get(month)
    }
    if new_checksums.keys() <= set(map(str, changed_months)):
        return sorted(changed_months)
    rekeyed_df = _find_rekeyed_events(
        inputs, events.where(~inputs.time.in_months(changed_months)), previous, current
    )
    return sorted(
        changed_months
        | {
            month
            for (month,) in rekeyed_df.select(inputs.time.month()).distinct().collect()
        }
    )


def compute_rows_for_months(
    warehouse: Warehouse, model: str, months: Collection[date] | None
) -> DataFrame:
    """Compute a model's rows for ``months`` using only the events in those months. ``None`` means all months."""
    if months is None:
        return warehouse.read(model)
    staging_model = model_name(FACT_INPUTS[model].events)
    filtered_warehouse = copy(warehouse)
    filtered_warehouse.pin(
        staging_model,
        warehouse.read(staging_model).where(FACT_INPUTS[model].time.in_months(months)),
    )
    return filtered_warehouse.read(model)


def _find_rekeyed_events(
    inputs: FactInputs, events: DataFrame, previous: StoreSnapshot, current: Warehouse
) -> DataFrame:
    """Return the events whose parent row or dimension version has changed since the previous build."""
    spans_by_key = {
        lookup.by: lookup.changed_spans(previous, current) for lookup in inputs.lookups
    }
    if parent := inputs.parent:
        parent_df = current.read(parent.model)
        unbounded_span = dict.fromkeys(
            (SPAN_START, SPAN_END), lit(None).cast(TIMESTAMP_TYPE)
        )
        changed_parents = difference(
            previous.read(parent.model), parent_df, parent.key, *parent.columns
        ).withColumns(unbounded_span)
        affected_parents = (
            lookup_join(parent_df, spans, join_key)
            for join_key, spans in spans_by_key.items()
        )
        spans_by_key = {
            parent.key: union_by_name(
                df.select(parent.key, *unbounded_span)
                for df in (changed_parents, *affected_parents)
            )
        }
    materialized_spans = {
        key: stash(spans, "changed-spans") for key, spans in spans_by_key.items()
    }
    events_with_ts = events.withColumn("_at", inputs.time.instant())
    return union_by_name(
        asof_join(
            KeySet(spans, key).pick(events_with_ts), spans, key, "_at", "left_semi"
        )
        for key, spans in materialized_spans.items()
    )
