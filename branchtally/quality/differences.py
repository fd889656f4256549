"""Row-level diffs between landing tables and their sources, and between two warehouse builds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when, zeroifnull

from branchtally.functions.amounts import TOTAL_TYPE
from branchtally.jobs.loads import row_hash
from branchtally.operators.frames import max_timestamp, union_by_name
from branchtally.operators.history import VALID_FROM
from branchtally.operators.joins import clustered_join
from branchtally.plans.identity import MASTER_ID
from branchtally.plans.mart import GRAIN
from branchtally.plans.warehouse import LAYER_BY_MODEL, MART
from branchtally.session import get_target_parallelism
from branchtally.sources.files import TableSource
from branchtally.sources.schemas import LANDING_SPECS
from branchtally.sources.store import StoreSnapshot

MODEL_KEYS = {
    "identity_resolution": (MASTER_ID, "loaded_at"),
    "customer_360": (MASTER_ID, "loaded_at"),
    "daily_loan_cashflow": ("loan_id", "cashflow_date"),
    "policy_claim_summary": ("policy_id",),
    "dim_date": ("date_key",),
    "dim_branch": ("branch_id", VALID_FROM),
    "dim_customer": (MASTER_ID, VALID_FROM),
    "fact_disbursement": ("loan_id",),
    "fact_repayment": ("repayment_id",),
    "fact_policy": ("policy_id",),
    "fact_claim": ("claim_id",),
    MART: GRAIN,
}


def old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, packing each side's values into the structs ``old`` and ``new``.

    Both structs use the non-key columns of ``new``. A struct is null if its side has no row for the key.
    """
    value_struct = struct(*(column for column in new.columns if column not in keys))
    old, new = old.select(*keys, value_struct.alias("old")), new.select(
        *keys, value_struct.alias("new")
    )
    if "loaded_at" in keys[1:]:
        return clustered_join(
            old, new, keys, "full", get_target_parallelism(new.sparkSession)
        )
    return old.join(new, list(keys), "full")


def diff_landing_against_sources(
    landing: TableSource, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the records that differ between the operational tables and their latest landed state.

    ``sources`` is keyed by landing table name. A table's ``amount_difference`` values sum to its source total minus
    its landing total.
    """

    def diff_table(name: str) -> DataFrame:
        spec = LANDING_SPECS[name]
        landing_df = landing.read(name)
        if spec.snapshot:
            landing_df = landing_df.where(
                col("loaded_at") == lit(max_timestamp(landing_df))
            )
        id_column, *value_columns = spec.operational().columns
        old, new = col("old"), col("new")
        unmatched_status = when(old.isNull(), "only_in_source").when(
            new.isNull(), "only_in_landing"
        )
        changed_columns = concat_ws(
            ",",
            *(
                when(~old[column].eqNullSafe(new[column]), column)
                for column in value_columns
            ),
        )
        amount_column = spec.money_column
        difference = (
            zeroifnull(new[amount_column]) - zeroifnull(old[amount_column])
            if amount_column
            else lit(None)
        )
        return (
            old_and_new(
                landing_df, sources[name].select(id_column, *value_columns), [id_column]
            )
            .where(~old.eqNullSafe(new))
            .select(
                lit(name).alias("table_name"),
                col(id_column).alias("record_id"),
                unmatched_status.otherwise("changed").alias("finding"),
                when(unmatched_status.isNull(), changed_columns).alias(
                    "changed_columns"
                ),
                difference.cast(TOTAL_TYPE).alias("amount_difference"),
            )
        )

    return union_by_name(map(diff_table, sources))


def diff_models(
    before: TableSource,
    after: TableSource,
    commits: tuple[StoreSnapshot, StoreSnapshot] | None = None,
) -> DataFrame:
    """Count the inserted, updated, deleted and unchanged rows of each intermediate and mart model between two builds.

    If the store ``commits`` of both builds are given, only the rewritten monthly partitions of a fact are compared.
    """

    def count_changes(model: str) -> DataFrame:
        if commits and all(
            model in commit and commit.partitions(model) for commit in commits
        ):
            return diff_partitions(*commits, model)
        return _diff_rows(before.read(model), after.read(model), model)

    return union_by_name(map(count_changes, MODEL_KEYS))


def diff_partitions(
    before: StoreSnapshot, after: StoreSnapshot, model: str
) -> DataFrame:
    """Count row changes in a partitioned model. Partitions shared by both commits are counted but not shuffled."""
    old_paths, new_paths = (
        set(commit.partitions(model).values()) for commit in (before, after)
    )
    diff_counts = _diff_rows(
        before.read(model, sorted(old_paths - new_paths)),
        after.read(model, sorted(new_paths - old_paths)),
        model,
    )
    unchanged_counts = after.read(model, sorted(old_paths & new_paths)).agg(
        count("*").alias("unchanged_rows")
    )
    sums = (
        zeroifnull(F.sum(name)).alias(name)
        for name in diff_counts.drop("model").columns
    )
    return union_by_name([diff_counts, unchanged_counts]).agg(
        lit(model).alias("model"), *sums
    )


def _diff_rows(old: DataFrame, new: DataFrame, model: str) -> DataFrame:
    """Count row changes, shuffling only keys and row hashes unless a column type change would alter the hashes."""
    ignored_columns = ["loaded_at"] if LAYER_BY_MODEL[model] == "marts" else []
    keys = MODEL_KEYS[model]
    new = new.drop(*ignored_columns)
    if old.select(new.columns).dtypes == new.dtypes:
        digest = row_hash(new.drop(*keys)).alias("digest")
        old = old.select(*keys, digest)
        new = new.select(*keys, digest)
    return old_and_new(old, new, keys).selectExpr(
        f"'{model}' AS model",
        "count_if(old IS NULL) AS inserted_rows",
        "count_if(old != new) AS updated_rows",
        "count_if(new IS NULL) AS deleted_rows",
        "count_if(old = new) AS unchanged_rows",
    )
