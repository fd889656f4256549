"""Many-to-few joins: lookup joins and point-in-time (as-of) joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    when,
)

SPAN_START = "span_start"
SPAN_END = "span_end"

MAX_BROADCAST_KEYS = 2_000_000

# A function with the same signature as ``asof_join``.
AsOfJoin = Callable[..., DataFrame]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join potentially skewed rows to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE) splits the skewed
    partition across tasks, but only if both sides come directly from the join's own shuffle. A lookup that was
    just grouped or windowed by the join key would skip that shuffle and disable skew handling. Wrapping the key
    in ``greatest(key, key)`` preserves its value but hides the existing partitioning from the optimizer.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``where`` is an additional join condition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    value_columns = [f"`{column}`" for column in lookup.columns if column not in keys]
    aliased_lookup = lookup.selectExpr(
        *(f"greatest({key}, {key}) AS _lookup_{key}" for key in keys), *value_columns
    )
    condition = expr(" AND ".join(f"{key} = _lookup_{key}" for key in keys))
    joined = rows.join(
        aliased_lookup, condition if where is None else condition & where, how
    )
    return joined.drop(*(f"_lookup_{key}" for key in keys))


def clustered_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, parts: int
) -> DataFrame:
    """Equi-join in ``parts`` partitions, hashed on the first key only, so that rows sharing that key are contiguous.

    Intended for a record's snapshots, which are few and nearly identical. Clustering them greatly improves
    compression, both in files and in later shuffles.
    """
    partition_id = pmod(F.hash(keys[0]), lit(parts))
    left, right = (
        df.withColumn("_part", partition_id).repartitionById(parts, "_part")
        for df in (left, right)
    )
    return (
        left.join(right, ["_part", *keys], how)
        .sortWithinPartitions("_part", *keys)
        .drop("_part")
    )


class KeySet:
    """The values of an integer key column in stored rows, used to filter large tables with a semi-join.

    The large table is only scanned within the key range. Up to ``MAX_BROADCAST_KEYS`` rows, the keys are broadcast;
    above that, the large table is shuffled.
    """

    def __init__(self, rows: DataFrame, key: str):
        key_count, *bounds = rows.agg(count(key), F.min(key), F.max(key)).first()
        self._key = key
        self._in_range = col(key).between(*bounds)
        self._values = (
            broadcast(rows.select(key))
            if key_count <= MAX_BROADCAST_KEYS
            else rows.select(key).distinct()
        )

    def pick(self, table: DataFrame) -> DataFrame:
        return lookup_join(
            table.where(self._in_range), self._values, self._key, "left_semi"
        )


def version_spans(
    versions: DataFrame,
    key: str,
    values: Sequence[str | Column],
    start: str = "valid_from_ts",
    backdate: bool = False,
) -> DataFrame:
    """Compute the time span during which each version is the latest for its ``key``.

    A span ends when the next version with the same ``key`` starts. The dimension's own end dates cannot be
    used: they are based on its business key and can overlap when joining on another column. With
    ``backdate``, each key's first span has no lower bound.
    """
    window = Window.partitionBy(key).orderBy(start)
    span_start = (
        when(row_number().over(window) > 1, col(start)) if backdate else col(start)
    )
    return versions.where(col(key).isNotNull()).select(
        key,
        *values,
        span_start.alias(SPAN_START),
        lead(start).over(window).alias(SPAN_END),
    )


def asof_join(
    events: DataFrame, spans: DataFrame, key: str, at: str, how: str = "inner"
) -> DataFrame:
    """Join each event to the ``version_spans`` row that is valid at the timestamp in column ``at``.

    A key's spans never overlap, so the join cannot fan out. Unmatched events are dropped by an ``inner``
    join and get nulls from a ``left`` join. Events are never sorted by time or grouped by key, but each
    is compared with every span for its key. For long histories, use ``time_bins.binned_asof_join``.
    """
    return lookup_join(events, spans, key, how, in_span(at)).drop(SPAN_START, SPAN_END)


def in_span(at: str) -> Column:
    return expr(
        f"{at} >= coalesce({SPAN_START}, {at}) AND ({at} < {SPAN_END} OR {SPAN_END} IS NULL)"
    )
