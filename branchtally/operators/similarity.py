"""An exact similarity join for strings within edit distance two, without comparing all pairs.

Each string is split into six segments. Two edits affect at most two segments, so the other four also occur in the
edited string, shifted by at most two positions. Each right string gets a signature for every pair of skipped
segments, and each left string probes those signatures at every possible shift. If a signature group still has several
strings on both sides, the skipped segments are split recursively until they are no longer than the edit limit. Strings
with a long common substring are thus separated by their remaining characters, and edit distance is computed only for
pairs that share a final signature.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    inline,
    least,
    length,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from branchtally.operators.frames import literal_structs, union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.session import get_target_parallelism
from branchtally.sources.scratch import stash

MAX_EDITS = 2
SEGMENTS = 6

_LAYOUT_FIELDS = "skip_1: int, skip_2: int, shift_1: int, shift_2: int"
_GROUP_KEYS = ["block", "signature"]


def find_near_pairs(
    left: DataFrame, right: DataFrame, block_col: str, text_col: str
) -> DataFrame:
    """Return all ``(block_col, left_text, right_text, distance)`` rows within Levenshtein distance ``MAX_EDITS``.

    Distance is measured in code points. Each input must be unique on ``(block_col, text_col)`` and is read twice.
    """
    distance = levenshtein("left_text", "right_text", MAX_EDITS)
    return (
        candidate_pairs(left, right, block_col, text_col)
        .withColumn("distance", distance)
        .where("distance >= 0")
        .distinct()
    )


def candidate_pairs(
    left: DataFrame, right: DataFrame, block_col: str, text_col: str
) -> DataFrame:
    """Return the candidate pairs that ``find_near_pairs`` compares, with one row per shared signature."""
    df = union_by_name(
        side.selectExpr(
            f"{block_col} AS block",
            f"{text_col} AS text",
            f"{text_col} AS open",
            f"{is_left} AS is_left",
        )
        for side, is_left in ((left, True), (right, False))
    )
    df = df.dropna().withColumn("signature", lit(0).cast("long"))
    is_left = col("is_left")
    is_final = col("is_final")
    min_side_count = least(count_if(is_left), count_if(~is_left))
    is_fully_split = F.max(when(~is_left, length("open"))) <= MAX_EDITS
    final_dfs = []
    while True:
        groups = df.groupBy(*_GROUP_KEYS).agg(
            min_side_count.alias("smaller_side"),
            ((min_side_count == 1) | is_fully_split).alias("is_final"),
        )
        matched_df = stash(
            lookup_join(df, groups.where("smaller_side > 0"), _GROUP_KEYS), "signatures"
        )
        final_dfs.append(matched_df.where(is_final))
        if matched_df.where(~is_final).isEmpty():
            break
        df = _refine_signatures(matched_df.where(~is_final))
    left_candidates, right_candidates = (
        union_by_name(final_dfs)
        .where(side_filter)
        .select(*_GROUP_KEYS, col("text").alias(name))
        for side_filter, name in ((is_left, "left_text"), (~is_left, "right_text"))
    )
    return left_candidates.join(right_candidates, _GROUP_KEYS).select(
        col("block").alias(block_col), "left_text", "right_text"
    )


def _segment_layouts() -> list[dict]:
    """List each pair of skipped segments with the shifts that one edit in each can cause in the following text.

    Adjacent segments have no text between them, so they need only one value for the first shift. Their layouts also
    cover two edits in the same segment.
    """
    layouts = {}
    for first, second in combinations(range(SEGMENTS), 2):
        for shift in (0, -1, 1):
            for total_shift in (shift - 1, shift, shift + 1):
                dedup_key = (
                    first,
                    second,
                    total_shift,
                    shift if second > first + 1 else None,
                )
                layout = {
                    "skip_1": first,
                    "skip_2": second,
                    "shift_1": shift,
                    "shift_2": total_shift,
                }
                layouts.setdefault(dedup_key, layout)
    return list(layouts.values())


def _refine_signatures(df: DataFrame) -> DataFrame:
    """For each layout, hash the retained segments of ``open`` into the signature and leave the rest in ``open``."""
    layouts = _segment_layouts()
    unshifted = [
        layout for layout in layouts if layout["shift_1"] == layout["shift_2"] == 0
    ]
    side_layouts = when(
        col("is_left"), literal_structs(layouts, _LAYOUT_FIELDS)
    ).otherwise(literal_structs(unshifted, _LAYOUT_FIELDS))
    # End offsets of the retained and skipped substrings. Adjacent skipped segments merge, ignoring the shift between them.
    end_offsets = {
        "end_1": f"unedited * skip_1 div {SEGMENTS}",
        "end_2": f"if(skip_2 > skip_1 + 1, unedited * (skip_1 + 1) div {SEGMENTS} + shift_1, end_1)",
        "end_3": f"if(skip_2 > skip_1 + 1, unedited * skip_2 div {SEGMENTS} + shift_1, end_1)",
        "end_4": f"unedited * (skip_2 + 1) div {SEGMENTS} + shift_2",
    }
    substrings = [
        expr(f"substring(open, {start} + 1, {end} - {start})")
        for start, end in pairwise([0, *end_offsets, "size"])
    ]
    # Fix the partition count, or Spark would size tasks by the small input rather than the exploded signatures.
    segmented_df = (
        df.repartition(get_target_parallelism(df.sparkSession), "block", "text")
        .withColumn("size", length("open"))
        .select("*", inline(side_layouts))
        .selectExpr(
            "*",
            "size - shift_2 AS unedited",
            *(f"int({end}) AS {name}" for name, end in end_offsets.items()),
        )
    )
    signature = xxhash64(
        "signature", "unedited", "skip_1", "skip_2", *substrings[::2]
    ).alias("signature")
    return segmented_df.select(
        "block", "text", concat(*substrings[1::2]).alias("open"), "is_left", signature
    )
