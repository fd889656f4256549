"""Semantic layer definitions: metrics, and the entities, dimensions and links used to group and filter them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from branchtally.plans.warehouse import MART
from branchtally.sources.files import TableSource


@dataclass(frozen=True, eq=False)
class Entity:
    """A model with one row per ``key``, optionally filtered to rows where the ``only`` column is true.

    ``time`` is the time column and ``finest_grain`` its granularity. ``links`` maps each related entity to its
    foreign key column; all links are many-to-one. Entities loaded from YAML also have ``expressions``, which maps
    each column name to its SQL expression.
    """

    name: str
    model: str
    key: str
    time: str
    dimensions: tuple[str, ...]
    links: Mapping[str, str] = field(default_factory=dict)
    finest_grain: str = "day"
    only: str | None = None
    expressions: Mapping[str, str] | None = None

    @property
    def attributes(self) -> tuple[str, ...]:
        return (self.key, self.time, *self.dimensions, *self.links.values())

    def rows(self, tables: TableSource) -> DataFrame:
        df = tables.read(self.model)
        if self.expressions:
            df = df.select(
                *(expr(sql).alias(name) for name, sql in self.expressions.items())
            )
        return df.where(col(self.only)) if self.only else df


@dataclass(frozen=True)
class AggregateMetric:
    """The sum of a column over an entity's rows, or the row count if no column is given.

    ``aggregate`` can also be ``count``, ``count_distinct``, ``min`` or ``max``. ``where`` is an optional SQL predicate
    on the entity's own attributes; only matching rows are aggregated.
    """

    name: str
    entity: Entity
    column: str | None = None
    is_money: bool = False
    aggregate: str = "sum"
    where: str | None = None


@dataclass(frozen=True)
class RatioMetric:
    """The ratio of two metrics, computed after aggregation, not as a mean of ratios. Null if the denominator is 0."""

    name: str
    numerator: Metric
    denominator: Metric


@dataclass(frozen=True)
class DerivedMetric:
    """A SQL expression over the metrics aliased in ``inputs``. Inputs are cast to double if it contains a division."""

    name: str
    sql: str
    inputs: Mapping[str, Metric]


Metric = AggregateMetric | RatioMetric | DerivedMetric


def get_base_aggregates(metric: Metric) -> list[AggregateMetric]:
    """Recursively collect the base aggregates that a metric depends on."""
    if isinstance(metric, AggregateMetric):
        return [metric]
    inputs = (
        metric.inputs.values()
        if isinstance(metric, DerivedMetric)
        else (metric.numerator, metric.denominator)
    )
    return [agg for input_metric in inputs for agg in get_base_aggregates(input_metric)]


@dataclass(frozen=True, eq=False)
class SemanticLayer:
    """The entities and metrics that requests can reference by name."""

    entities: Mapping[str, Entity]
    metrics: Mapping[str, Metric]


CALENDAR_DAY = Entity(
    "calendar_day",
    model="dim_date",
    key="date_key",
    time="date_day",
    dimensions=(
        "iso_day_of_week",
        "month_name",
        "year_number",
        "month_number",
        "year_month_label",
        "month_start_date",
        "is_weekend",
    ),
)
BRANCH = Entity(
    "branch",
    model="dim_branch",
    key="branch_key",
    time="valid_from_ts",
    dimensions=("branch_id", "branch_name", "city", "is_current", "version_number"),
)
CURRENT_BRANCH = Entity(
    "current_branch",
    model="dim_branch",
    key="branch_id",
    time="valid_from_ts",
    dimensions=("branch_name", "city"),
    only="is_current",
)
CUSTOMER = Entity(
    "customer",
    model="dim_customer",
    key="customer_key",
    time="valid_from_ts",
    dimensions=(
        "master_customer_id",
        "match_method",
        "primary_branch_id",
        "is_current",
    ),
)
LOAN = Entity(
    "loan",
    model="fact_disbursement",
    key="loan_id",
    time="disbursement_date",
    dimensions=("loan_status",),
    links={
        "customer": "customer_key",
        "branch": "branch_key",
        "calendar_day": "disbursement_date_key",
    },
)
REPAYMENT = Entity(
    "repayment",
    model="fact_repayment",
    key="repayment_id",
    time="paid_at",
    dimensions=("repayment_status",),
    links={
        "loan": "loan_id",
        "customer": "customer_key",
        "branch": "branch_key",
        "calendar_day": "payment_date_key",
    },
)
POLICY = Entity(
    "policy",
    model="fact_policy",
    key="policy_id",
    time="coverage_start_date",
    dimensions=("coverage_end_date", "product_type", "policy_status"),
    links={"customer": "customer_key", "calendar_day": "coverage_start_date_key"},
)
CLAIM = Entity(
    "claim",
    model="fact_claim",
    key="claim_id",
    time="filed_at",
    dimensions=("claim_status",),
    links={
        "policy": "policy_id",
        "customer": "customer_key",
        "calendar_day": "filed_date_key",
    },
)
BRANCH_MONTH = Entity(
    "branch_month",
    model=MART,
    key="branch_month_sk",
    time="month_start_date",
    dimensions=("branch_id",),
    links={"current_branch": "branch_id"},
    finest_grain="month",
)

ENTITIES = {
    entity.name: entity
    for entity in (
        CALENDAR_DAY,
        BRANCH,
        CURRENT_BRANCH,
        CUSTOMER,
        LOAN,
        REPAYMENT,
        POLICY,
        CLAIM,
        BRANCH_MONTH,
    )
}

# Policies and customers are counted once per branch-month, so sums across branches or months are not distinct counts.
TOTAL_DISBURSED = AggregateMetric(
    "total_loan_disbursement_amount",
    BRANCH_MONTH,
    "loan_disbursement_amount",
    is_money=True,
)
TOTAL_REPAID = AggregateMetric(
    "total_repayment_amount", BRANCH_MONTH, "repayment_amount", is_money=True
)
ACTIVE_POLICY_COUNT = AggregateMetric(
    "total_active_policies", BRANCH_MONTH, "active_policy_count"
)
LOAN_COUNT = AggregateMetric("total_number_of_loans", BRANCH_MONTH, "number_of_loans")
TOTAL_CLAIMED = AggregateMetric(
    "total_claim_amount", BRANCH_MONTH, "claim_amount", is_money=True
)
CROSS_SELL_CUSTOMER_COUNT = AggregateMetric(
    "total_cross_sell_customers", BRANCH_MONTH, "cross_sell_customer_count"
)
COVERAGE_RATIO = RatioMetric("repayment_coverage_ratio", TOTAL_REPAID, TOTAL_DISBURSED)
CLAIM_RATIO = RatioMetric("claim_to_disbursement_ratio", TOTAL_CLAIMED, TOTAL_DISBURSED)
AVERAGE_LOAN = RatioMetric("avg_disbursement_per_loan", TOTAL_DISBURSED, LOAN_COUNT)
CROSS_SELL_RATIO = RatioMetric(
    "cross_sell_per_loan_ratio", CROSS_SELL_CUSTOMER_COUNT, LOAN_COUNT
)

MART_METRICS = (
    TOTAL_DISBURSED,
    TOTAL_REPAID,
    ACTIVE_POLICY_COUNT,
    LOAN_COUNT,
    TOTAL_CLAIMED,
    CROSS_SELL_CUSTOMER_COUNT,
    COVERAGE_RATIO,
    CLAIM_RATIO,
    AVERAGE_LOAN,
    CROSS_SELL_RATIO,
)

# These count dimension rows (one per version), not distinct branches or customers.
DIMENSION_ROW_METRICS = (
    AggregateMetric("calendar_rows", CALENDAR_DAY),
    AggregateMetric("branch_dimension_rows", BRANCH),
    AggregateMetric("customer_dimension_rows", CUSTOMER),
)

# Unlike the mart metrics, these cover every status, including failed payments.
FACT_DISBURSED = AggregateMetric(
    "fct_total_loan_disbursement_amount",
    LOAN,
    "loan_disbursement_amount",
    is_money=True,
)
FACT_REPAID = AggregateMetric(
    "fct_total_repayment_amount", REPAYMENT, "repayment_amount", is_money=True
)
FACT_PREMIUMS = AggregateMetric(
    "fct_total_premium_amount", POLICY, "premium_amount", is_money=True
)
FACT_CLAIMED = AggregateMetric(
    "fct_total_claim_amount", CLAIM, "claim_amount", is_money=True
)
FACT_REPAYMENT_RATIO = RatioMetric(
    "fct_repayment_to_disbursement_ratio", FACT_REPAID, FACT_DISBURSED
)

FACT_TOTALS = (FACT_DISBURSED, FACT_REPAID, FACT_PREMIUMS, FACT_CLAIMED)

METRICS: dict[str, Metric] = {
    metric.name: metric
    for metric in (
        *MART_METRICS,
        *DIMENSION_ROW_METRICS,
        *FACT_TOTALS,
        FACT_REPAYMENT_RATIO,
    )
}

DEFAULT_SEMANTIC_LAYER = SemanticLayer(ENTITIES, METRICS)
