"""Dependency graph of the twenty warehouse models."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from branchtally.clock import DEFAULT_RUN_DATE, Calendar
from branchtally.functions.sql import register_functions
from branchtally.operators.frames import max_timestamp, union_by_name
from branchtally.operators.joins import AsOfJoin, asof_join
from branchtally.operators.time_bins import binned_asof_join
from branchtally.plans import dimensions, facts, identity, mart, rollups, staging
from branchtally.sources import schemas
from branchtally.sources.files import FileTableSource, ParquetTableSource
from branchtally.sources.scratch import stash

STAGING_SPECS = {
    staging.model_name(spec): spec for spec in schemas.LANDING_SPECS.values()
}
FACTS = ("fact_disbursement", "fact_repayment", "fact_policy", "fact_claim")
MART = "branch_monthly_performance"

# Up to this many versions per key, comparing an event with every version is cheaper than a time-binned join.
LONG_HISTORY_THRESHOLD = 256

LAYERS = {
    "staging": tuple(STAGING_SPECS),
    "intermediate": (
        "identity_resolution",
        "customer_360",
        "daily_loan_cashflow",
        "policy_claim_summary",
    ),
    "marts": ("dim_date", "dim_branch", "dim_customer", *FACTS, MART),
}
LAYER_BY_MODEL = {model: layer for layer, models in LAYERS.items() for model in models}

# Prefixed aliases that declaration files can use to refer to models.
MODEL_ALIASES = {
    "int_customer_identity_resolution": "identity_resolution",
    "int_customer_360": "customer_360",
    "int_daily_loan_cashflow": "daily_loan_cashflow",
    "int_policy_claim_summary": "policy_claim_summary",
    "fct_loan_disbursement": "fact_disbursement",
    "fct_repayment": "fact_repayment",
    "fct_policy": "fact_policy",
    "fct_claim": "fact_claim",
    "mart_branch_monthly_performance": MART,
}


def _staged_property(spec: schemas.TableSpec) -> property:
    return property(
        lambda warehouse: warehouse.read(staging.model_name(spec)),
        doc=f"Staged {spec.name}.",
    )


class Warehouse:
    """Warehouse models for a single landing area and run date.

    Each model is a lazy plan over its upstream models. ``pin`` replaces a model with its materialized table, which
    all models planned afterwards read. ``loads`` is a predicate on ``loaded_at`` that filters the landing tables.
    """

    branches = _staged_property(schemas.BRANCHES)
    customers = _staged_property(schemas.CUSTOMERS)
    holders = _staged_property(schemas.HOLDERS)
    applications = _staged_property(schemas.APPLICATIONS)
    loans = _staged_property(schemas.LOANS)
    repayments = _staged_property(schemas.REPAYMENTS)
    policies = _staged_property(schemas.POLICIES)
    claims = _staged_property(schemas.CLAIMS)

    def __init__(
        self, landing: FileTableSource, run_date: date, loads: Column | None = None
    ):
        self.spark = landing.spark
        self.landing = landing
        self.run_date = run_date
        self.calendar = Calendar.around(run_date)
        self.loads = loads
        self.asof: AsOfJoin = asof_join
        self.cashflow_plan = rollups.daily_loan_cashflow

    @classmethod
    def over_folder(
        cls, spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
    ) -> Warehouse:
        return cls(ParquetTableSource(spark, data_dir), run_date)

    def read(self, name: str) -> DataFrame:
        """A model by its name, alone or after its layer: ``dim_branch`` or ``marts.dim_branch``."""
        layer, _, model = name.rpartition(".")
        if model not in LAYER_BY_MODEL or layer not in ("", LAYER_BY_MODEL[model]):
            raise KeyError(f"unknown model {name!r}")
        if model in STAGING_SPECS and model not in vars(self):
            staged_df = staging.stage_table(
                self.landing.read(STAGING_SPECS[model].name), STAGING_SPECS[model]
            )
            self.pin(
                model, staged_df if self.loads is None else staged_df.where(self.loads)
            )
        return getattr(self, model)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL after registering the models as temp views and the ``functions.sql`` functions in the session."""
        register_functions(self.spark)
        for model in LAYER_BY_MODEL:
            self.read(model).createOrReplaceTempView(model)
        return self.spark.sql(statement)

    def pin(self, model: str, df: DataFrame) -> None:
        """Override a model's plan by setting its ``cached_property`` value to ``df``."""
        vars(self)[model] = df

    def resolve_identities_once(self) -> Warehouse:
        """Materialize identity resolution so that it is not recomputed for each fact or measure."""
        digest = stash(
            dimensions.customer_digest(self.customer_trail), "customer-digest"
        )
        self.pin("customer_versions", dimensions.CUSTOMER_HISTORY.keyed_starts(digest))
        self.pin("customer_links", digest.where(identity.is_matched()))
        return self

    def suit_joins_to_history(self) -> Warehouse:
        """Use time-binned as-of joins for facts if a stored dimension key exceeds ``LONG_HISTORY_THRESHOLD`` versions."""
        version_numbers = union_by_name(
            dimension.select("version_number")
            for dimension in (self.dim_branch, self.dim_customer)
        )
        self.asof = (
            asof_join
            if version_numbers.where(
                col("version_number") > LONG_HISTORY_THRESHOLD
            ).isEmpty()
            else binned_asof_join
        )
        return self

    def keep_newest_people(self) -> Warehouse:
        """Filter customers and holders to the load timestamp of the latest customer snapshot."""
        is_latest_snapshot = col("loaded_at") == lit(max_timestamp(self.customers))
        for model in map(staging.model_name, (schemas.CUSTOMERS, schemas.HOLDERS)):
            self.pin(model, self.read(model).where(is_latest_snapshot))
        return self

    @cached_property
    def customer_360(self) -> DataFrame:
        return identity.customer_360(self.customers, self.holders)

    @cached_property
    def identity_resolution(self) -> DataFrame:
        return identity.resolved_identities(self.customer_360)

    @cached_property
    def daily_loan_cashflow(self) -> DataFrame:
        return self.cashflow_plan(self.repayments, self.loans)

    @cached_property
    def policy_claim_summary(self) -> DataFrame:
        return rollups.policy_claim_summary(self.policies, self.claims)

    @cached_property
    def dim_date(self) -> DataFrame:
        run_date_df = self.spark.range(0, 1, 1, 1).select(
            lit(self.run_date).alias("run_date")
        )
        return dimensions.calendar_days(run_date_df)

    @cached_property
    def dim_branch(self) -> DataFrame:
        return dimensions.BRANCH_HISTORY.build(self.branches)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.CUSTOMER_HISTORY.build(self.customer_360)

    @cached_property
    def customer_trail(self) -> DataFrame:
        return dimensions.customer_trail(self.customer_360)

    @cached_property
    def customer_versions(self) -> DataFrame:
        """Lookup table that facts use to resolve their customer key."""
        return self.dim_customer

    @cached_property
    def customer_links(self) -> DataFrame:
        """Lookup table that the mart uses to map a policy holder to the matching lending customer."""
        return self.customer_360.where(identity.is_matched()).withColumn(
            "snapshot_count", lit(1)
        )

    @cached_property
    def fact_disbursement(self) -> DataFrame:
        return facts.build_disbursements(
            self.loans,
            self.dim_branch,
            self.customer_versions,
            self.calendar,
            asof=self.asof,
        )

    @cached_property
    def fact_disbursement_backdated(self) -> DataFrame:
        return facts.build_disbursements(
            self.loans,
            self.dim_branch,
            self.customer_versions,
            self.calendar,
            backdate=True,
            asof=self.asof,
        )

    @cached_property
    def fact_repayment(self) -> DataFrame:
        return facts.repayments(
            self.repayments,
            self.loans,
            self.dim_branch,
            self.customer_versions,
            self.calendar,
            self.asof,
        )

    @cached_property
    def fact_policy(self) -> DataFrame:
        return facts.policies(
            self.policies, self.customer_versions, self.calendar, self.asof
        )

    @cached_property
    def fact_claim(self) -> DataFrame:
        return facts.claims(
            self.claims, self.policies, self.customer_versions, self.calendar, self.asof
        )

    @cached_property
    def monthly_disbursements(self) -> DataFrame:
        return mart.monthly_disbursements(self.fact_disbursement)

    @cached_property
    def monthly_repayments(self) -> DataFrame:
        return mart.monthly_repayments(self.repayments, self.loans).drop(
            "repayment_count"
        )

    @cached_property
    def monthly_active_policies(self) -> DataFrame:
        return mart.monthly_active_policies(
            self.policies, self.customer_links, self.calendar
        )

    @cached_property
    def monthly_claims(self) -> DataFrame:
        return mart.monthly_claims(self.claims, self.policies, self.customer_links)

    @cached_property
    def monthly_cross_sell(self) -> DataFrame:
        return mart.monthly_cross_sell(
            self.loans, self.policies, self.customer_links, self.calendar
        )

    @cached_property
    def branch_monthly_performance(self) -> DataFrame:
        return self._mart(self.monthly_disbursements, self.monthly_claims)

    @cached_property
    def branch_monthly_performance_adjusted(self) -> DataFrame:
        """Mart variant that includes loans predating the first snapshot and counts each claim once."""
        return self._mart(
            mart.monthly_disbursements(self.fact_disbursement_backdated),
            mart.monthly_claims_as_of_filing(
                self.claims, self.policies, self.customer_trail
            ),
        )

    def _mart(self, disbursements: DataFrame, claims: DataFrame) -> DataFrame:
        return mart.assemble_mart(
            disbursements,
            self.monthly_repayments,
            self.monthly_active_policies,
            claims,
            self.monthly_cross_sell,
        )


class TableCatalog:
    """Resolves table names in declaration files to warehouse models or to any table in the landing area."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse

    def read(self, name: str) -> DataFrame:
        name = MODEL_ALIASES.get(name, name)
        return (
            self._warehouse.read(name)
            if name in LAYER_BY_MODEL
            else self._warehouse.landing.read(name)
        )
