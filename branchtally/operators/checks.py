"""Data quality checks, and a runner that scans each table once for row-level checks and once for key checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get
from pyspark.sql.types import IntegralType, TimestampType

from branchtally.clock import EPOCH, MICROSECOND
from branchtally.functions.amounts import TOTAL_TYPE, total
from branchtally.operators.frames import literal_structs, union_by_name
from branchtally.operators.history import VALID_FROM, VALID_TO, with_next_start
from branchtally.sources.catalog import literal

TableReader = Callable[[str], DataFrame]
# A table name and an optional SQL filter condition.
TableSelection = tuple[str, str | None]


class ChecksFailed(Exception):
    """Raised when a blocking data quality check fails."""


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness constraint on ``columns`` or, if ``parent`` is set, a foreign key to its ``parent_columns``."""

    columns: tuple[str, ...]
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()
    ignores_null: bool = True


@dataclass(frozen=True)
class Rule:
    """A table metric that passes if it is at least ``at_least`` and less than ``below``.

    The metric is one of: the SQL aggregate ``measure``, the number of violations of the ``key`` constraint, or the
    number of rows returned by ``violations``.
    """

    measure: str = "0"
    key: KeyRule | None = None
    violations: Callable[[DataFrame], DataFrame] | None = None
    at_least: float | None = None
    below: float | None = 1

    @property
    def takes_one_pass(self) -> bool:
        """Whether the metric can be computed without a shuffle."""
        return not (
            self.key or self.violations or self.measure.startswith("count(DISTINCT")
        )


@dataclass(frozen=True)
class Check:
    """A rule applied to a table, optionally filtered by ``where``, with the names used in the report."""

    table: str
    name: str
    column: str
    rule: Rule
    where: str | None = None


def no_rows_where(condition: str) -> Rule:
    """Build a rule that counts rows matching a SQL condition."""
    return Rule(f"count_if({condition})")


def not_null(column: str) -> Rule:
    return no_rows_where(f"{column} IS NULL")


def listed_rows(column: str, allowed: Sequence[str]) -> Rule:
    """Build a rule that counts rows whose value, cast to string, is not in ``allowed``. Nulls pass."""
    return no_rows_where(_not_in_condition(column, allowed))


def accepted_values(column: str, allowed: Sequence[str]) -> Rule:
    """Like ``listed_rows``, but count distinct invalid values instead of rows."""
    return Rule(
        f"count(DISTINCT if({_not_in_condition(column, allowed)}, {column}, NULL))"
    )


def matches_pattern(column: str, pattern: str) -> Rule:
    return no_rows_where(f"{column} NOT RLIKE " + literal(rf"\A(?:{pattern})\z"))


def max_length(column: str, max_code_points: int) -> Rule:
    return no_rows_where(f"length(string({column})) > {max_code_points}")


def minimum(column: str, lower_bound: float) -> Rule:
    return Rule(f"min({column})", at_least=lower_bound, below=None)


def fresh(column: str, as_of: datetime, max_age: timedelta) -> Rule:
    """Build a freshness rule that measures the age of the latest timestamp in seconds, rounded down."""
    as_of_micros = (as_of - EPOCH) // MICROSECOND
    return Rule(
        f"unix_seconds(timestamp_micros({as_of_micros} - unix_micros(max({column}))))",
        below=max_age.total_seconds(),
    )


def unique(column: str) -> Rule:
    """Build a rule that counts duplicated non-null values. Each counts once, regardless of its row count."""
    return Rule(key=KeyRule((column,)))


def unique_combination(*columns: str) -> Rule:
    """Build a rule that counts duplicated composite keys. Nulls compare as equal."""
    return Rule(key=KeyRule(columns, ignores_null=False))


def references(column: str, parent_table: str, parent_column: str) -> Rule:
    """Build a rule that counts rows whose non-null foreign key is missing from the parent table."""
    return Rule(key=KeyRule((column,), parent_table, (parent_column,)))


def no_overlap(
    key: str, valid_from: str = VALID_FROM, valid_to: str = VALID_TO
) -> Rule:
    """Build a rule that counts versions ending after the key's next version starts. Open-ended versions are ignored."""
    select_exprs = (key, f"{valid_from} AS {VALID_FROM}", f"{valid_to} AS {VALID_TO}")
    overlap_condition = f"{VALID_TO} > next_valid_from_ts"
    return Rule(
        violations=lambda df: with_next_start(df.selectExpr(*select_exprs), key).where(
            overlap_condition
        )
    )


def _not_in_condition(column: str, allowed: Sequence[str]) -> str:
    return f"string({column}) NOT IN ({', '.join(map(literal, allowed))})"


def run_checks(read_table: TableReader, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in a single query plan without stopping on failures.

    Returns ``table_name``, ``check_name``, ``column_name``, ``rows_tested``, ``observed`` and ``passed``. A
    check fails if its metric is null, such as the minimum of an empty table.
    """

    @cache
    def read_selection(selection: TableSelection) -> DataFrame:
        table, condition = selection
        return (
            read_table(table)
            if condition is None
            else read_table(table).where(condition)
        )

    rules_by_table: dict[TableSelection, dict[int, Rule]] = defaultdict(dict)
    for check_index, check in enumerate(checks):
        rules_by_table[check.table, check.where][check_index] = check.rule
    metric_dfs = [
        df
        for table, rules in rules_by_table.items()
        for df in _compute_observations(read_selection(table), rules)
    ]
    return evaluate_observations(
        union_by_name(
            [*metric_dfs, *_compute_key_observations(read_selection, checks)]
        ),
        checks,
    )


def evaluate_observations(
    observations: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Build the ``run_checks`` report from rows of check ``number``, ``rows_tested`` and partial ``observed`` value."""
    check_metadata = literal_structs(
        [
            {
                "table_name": check.table,
                "check_name": check.name,
                "column_name": check.column,
                "at_least": check.rule.at_least,
                "below": check.rule.below,
            }
            for check in checks
        ],
        "table_name: string, check_name: string, column_name: string, at_least: double, below: double",
    )
    observed = col("observed")
    out_of_bounds = (observed < col("check.at_least")) | (
        observed >= col("check.below")
    )
    return (
        observations.groupBy("number")
        .agg(
            F.max("rows_tested").alias("rows_tested"),
            total("observed").alias("observed"),
        )
        .withColumn("check", get(check_metadata, "number"))
        .select(
            "check.table_name",
            "check.check_name",
            "check.column_name",
            "rows_tested",
            observed,
            (observed.isNotNull() & ~out_of_bounds.eqNullSafe(True)).alias("passed"),
        )
    )


def _compute_observations(df: DataFrame, rules: dict[int, Rule]) -> list[DataFrame]:
    """Return DataFrames whose ``observed`` values sum to each check's metric by ``number``, excluding key rules."""
    stack_args = ", ".join(
        f"{check_index}, CAST({rule.measure} AS {TOTAL_TYPE})"
        for check_index, rule in rules.items()
    )
    return [
        df.selectExpr(
            "count(*) AS rows_tested",
            f"stack({len(rules)}, {stack_args}) AS (number, observed)",
        ),
        *(
            rule.violations(df).selectExpr(f"{check_index} AS number", "1 AS observed")
            for check_index, rule in rules.items()
            if rule.violations
        ),
    ]


def _compute_key_observations(
    read_selection: Callable[[TableSelection], DataFrame], checks: Sequence[Check]
) -> list[DataFrame]:
    """Compute the metrics for all uniqueness and foreign key rules from a single count by key value.

    A *domain* identifies a table's key. Role 0 is the key itself, and each foreign key referencing it gets another role.
    A value is a duplicate if role 0 has more than one row, and an orphan if role 0 has none.
    """
    domains: dict[
        tuple[TableSelection, tuple[str, ...]],
        list[tuple[TableSelection, tuple[str, ...]]],
    ] = {}
    measures = []
    for check_index, check in enumerate(checks):
        if key_rule := check.rule.key:
            checked_key = ((check.table, check.where), key_rule.columns)
            domain_key = (
                ((key_rule.parent, None), key_rule.parent_columns)
                if key_rule.parent
                else checked_key
            )
            roles = domains.setdefault(domain_key, [domain_key])
            condition = f"domain = {list(domains).index(domain_key)}"
            if key_rule.ignores_null:
                condition += " AND (id IS NOT NULL OR text IS NOT NULL)"
            if key_rule.parent:
                measures.append(
                    f"{check_index}, sum(if({condition} AND role_0 = 0, role_{len(roles)}, 0))"
                )
                roles.append(checked_key)
            else:
                measures.append(f"{check_index}, count_if({condition} AND role_0 > 1)")
    if not measures:
        return []
    key_exprs_by_table = defaultdict(list)
    for domain, roles in enumerate(domains.values()):
        has_integer_prefix = all(
            isinstance(read_selection(table).schema[columns[0]].dataType, IntegralType)
            for table, columns in roles
        )
        for role, (table, columns) in enumerate(roles):
            key_exprs_by_table[table].append(
                f"{domain}, {role}, {_encode_key(read_selection(table), columns, has_integer_prefix)}"
            )
    key_values = union_by_name(
        read_selection(table).selectExpr(
            f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (domain, role, id, text)"
        )
        for table, key_exprs in key_exprs_by_table.items()
    )
    role_counts = (
        expr(f"count_if(role = {role}) AS role_{role}")
        for role in range(max(map(len, domains.values())))
    )
    candidate_violations = (
        key_values.groupBy("domain", "id", "text")
        .agg(*role_counts)
        .where("role_0 != 1")
    )
    return [
        candidate_violations.selectExpr(
            f"stack({len(measures)}, {', '.join(measures)}) AS (number, observed)"
        )
    ]


def _encode_key(df: DataFrame, columns: Sequence[str], has_integer_prefix: bool) -> str:
    """Return SQL that encodes a key as a (bigint, string) pair, so that all keys can share one shuffle.

    Only a leading integer column is encoded as the bigint.
    """
    id_expr, string_columns = (
        (columns[0], columns[1:]) if has_integer_prefix else ("NULL", columns)
    )
    string_exprs = [
        (
            f"string(unix_micros({name}))"
            if df.schema[name].dataType == TimestampType()
            else f"string({name})"
        )
        for name in string_columns
    ] or ["string(NULL)"]
    return f"bigint({id_expr}), " + (
        string_exprs[0]
        if len(string_exprs) == 1
        else f"to_json(array({', '.join(string_exprs)}))"
    )


def count_failures(report: DataFrame) -> int:
    """Count the report rows where ``passed`` is false."""
    return report.where(~col("passed")).count()


def require_passed(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` listing the failures if any check in the report failed."""
    failures = report.where(~col("passed")).drop("passed").collect()
    if failures:
        lines = (
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in failures
        )
        raise ChecksFailed(f"{len(failures)} failed:\n" + "\n".join(sorted(lines)))
