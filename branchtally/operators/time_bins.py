"""As-of joins over arbitrarily long histories, implemented as a range join on time bins.

``joins.asof_join`` compares an event with every version of its key. Here each span of a long history is assigned to
bins whose width in microseconds is the smallest power of eight that is at least the span's length. A span therefore
overlaps at most two bins, and since a key's spans never overlap, a bin holds at most nine. An event probes one bin for
each width that its key uses. It is thus compared with only a few versions, even if thousands fall within one minute
of an otherwise sparse history, and the events of a hot key are distributed across its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from branchtally.operators.joins import SPAN_END, SPAN_START, in_span, lookup_join
from branchtally.operators.merge import latest_per_key
from branchtally.operators.sequences import with_next_timestamp
from branchtally.sources.scratch import stash

MAX_SHORT_HISTORY = 16

# Level n has bins of 8^n microseconds. The top level has a single bin, used for short histories and open-ended spans.
_MAX_LEVEL = 21
_LEVEL_EXPR = f"int(coalesce(ceil(log(8, unix_micros({SPAN_END}) - unix_micros({SPAN_START}))), {_MAX_LEVEL}))"


def change_spans(
    changes: DataFrame, key: str, at: str, position_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build spans like ``joins.version_spans``, for a change log where one key may be too large to sort in one task.

    Changes with the same key and timestamp are deduplicated, keeping the highest ``position_col``. Changes with a
    null key or timestamp are dropped.
    """
    valid_changes = changes.select(
        *dict.fromkeys([key, at, position_col, *value_cols])
    ).dropna(subset=[key, at])
    deduplicated = stash(
        latest_per_key(valid_changes, [key, at], [position_col]), "standing-changes"
    )
    spans = with_next_timestamp(deduplicated, key, at).selectExpr(
        key, *value_cols, f"{at} {SPAN_START}", f"next_start {SPAN_END}"
    )
    return stash(spans, "change-spans")


def binned_asof_join(
    events: DataFrame, spans: DataFrame, key: str, at: str, how: str = "inner"
) -> DataFrame:
    """Return the same result as ``joins.asof_join``, at a per-event cost that does not grow with history length.

    Each key's spans must be contiguous, and the last must be open-ended. ``spans`` is read more than once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an as-of join is inner or left, not {how}")
    probes, binned_spans = build_probes_and_bins(events, spans, key, at)
    joined = lookup_join(
        probes,
        binned_spans.withColumn("_found", lit(True)),
        [key, "_level", "_bin"],
        how,
        in_span(at),
    )
    return joined.where("_found OR _only_probe").drop(
        SPAN_START, SPAN_END, "_level", "_bin", "_found", "_only_probe"
    )


def build_probes_and_bins(
    events: DataFrame, spans: DataFrame, key: str, at: str
) -> tuple[DataFrame, DataFrame]:
    """Return the event probes and the binned spans, each with the join columns ``_level`` and ``_bin``.

    An event is exploded into multiple probes only if it is guaranteed to match a span. An event that may have no
    match gets a single probe, flagged ``_only_probe``.
    """
    spans_with_level = spans.withColumn("_level", expr(_LEVEL_EXPR))
    long_histories = stash(
        spans_with_level.groupBy(key)
        .agg(
            count("*").alias("versions"),
            expr("bit_or(shiftleft(1, _level)) AS used"),
            expr(
                f"if(every({SPAN_START} IS NOT NULL), min({SPAN_START}), NULL) AS _since"
            ),
        )
        .where(col("versions") > MAX_SHORT_HISTORY)
        .selectExpr(
            key,
            "_since",
            f"filter(sequence(0, {_MAX_LEVEL}), level -> getbit(used, level) = 1) AS _levels",
        ),
        "long-histories",
    )
    first_bin = _bin(f"unix_micros({SPAN_START})")
    last_bin = _bin(f"unix_micros({SPAN_END}) - 1")
    binned_spans = (
        lookup_join(spans_with_level, long_histories, key, "left")
        .withColumn("_level", expr(f"if(_levels IS NULL, {_MAX_LEVEL}, _level)"))
        .selectExpr(
            *spans.columns,
            "_level",
            f"explode(sequence({first_bin}, {last_bin})) AS _bin",
        )
    )
    probes = (
        lookup_join(events, long_histories, key, "left")
        .withColumn(
            "_only_probe",
            expr(f"_levels IS NULL OR ({at} >= coalesce(_since, {at})) IS NOT TRUE"),
        )
        .withColumn(
            "_level", expr(f"explode(if(_only_probe, array({_MAX_LEVEL}), _levels))")
        )
        .withColumn("_bin", expr(_bin(f"unix_micros({at})")))
        .drop("_since", "_levels")
    )
    return probes, binned_spans


def _bin(micros_expr: str) -> str:
    return f"if(_level = {_MAX_LEVEL}, 0, shiftright({micros_expr}, 3 * _level))"
