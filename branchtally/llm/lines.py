"""Remove exact and near-duplicate lines by joining on deletion neighbourhoods.

Two lines are within ``k`` edits if and only if deleting ``k`` cells at the same positions in both yields the same
variant. A cell is an alignment position: it holds one character, or is empty where the other line has an insertion.
A variant's key is a hash of the remaining text and the deleted positions, so all lines sharing a key are within the
edit threshold of each other, and each only needs to be compared with the earliest.

Enumerating every variant of every line would be quadratic in line length, so variants are generated coarse to fine.
The first pass masks a large block around each cell. Later passes refine only the variants whose key is shared with
another line, shrinking the blocks down to a single cell. This pruning never drops a shared variant, and the cost per
character does not grow with line length. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from branchtally.llm.corpus import (
    pack_row,
    join_by_id,
    deduplicate_by_id,
    materialize,
    as_text,
    unpack_row,
)
from branchtally.operators.joins import lookup_join

BLOCKS_PER_STEP = 8


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 0
) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from ``text``, and add ``n_lines``, ``n_exact`` and ``n_near``.

    Texts without duplicate lines, including null texts, are unchanged. A text becomes empty if all its lines are
    removed. Texts and lines are never truncated for comparison. Rows with a null ``doc_id`` are dropped, and rows that
    share a ``doc_id`` are deduplicated by keeping the greatest text. Other columns are preserved unless an output
    column has the same name. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    removals_df = (
        _find_repeated_lines(docs, max_edits, min_near_chars)
        .groupBy("doc_id")
        .agg(
            collect_list("line_no").alias("removed"),
            count_if(col("edits") > 0).alias("n_near"),
        )
    )
    joined_df = join_by_id(docs.select("doc_id", pack_row(docs)), removals_df, "left")
    # Explode a one-element array so the split runs once. A later filter would otherwise inline it and rerun it per line.
    joined_df = joined_df.withColumn(
        "lines", explode(array(split(as_text("row.text"), "\n")))
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    output_columns = {
        "text": when(col("removed").isNull(), col("row.text")).otherwise(
            deduplicated_text
        ),
        "n_lines": size("lines").cast("long"),
        "n_exact": coalesce(size("removed") - col("n_near"), lit(0)),
        "n_near": coalesce("n_near", lit(0)),
    }
    return unpack_row(joined_df, output_columns)


def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 0
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each line within ``max_edits`` of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` and position. An earlier line counts as a match even if it
    is itself a duplicate. ``earlier`` is the location of the line's first exact occurrence, or otherwise of its first
    near match, and ``edits`` is the Levenshtein distance to that line. Blank lines never match. Lines shorter than
    ``min_near_chars`` only match exactly. Null and duplicate ids are handled as in ``remove_repeated_lines``.
    """
    return _find_repeated_lines(deduplicate_by_id(docs), max_edits, min_near_chars)


def restore_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and its ``text`` from before line deduplication.

    Use the text with the same id in ``originals`` if it contains all of the document's lines. Otherwise, keep the
    current text.
    """
    originals_df = deduplicate_by_id(originals).select(
        "doc_id", col("text").alias("original")
    )
    joined_df = (
        deduplicate_by_id(docs)
        .select("doc_id", "text")
        .join(originals_df.hint("merge"), "doc_id", "left")
    )
    current_lines, original_lines = (
        split(as_text(col_name), "\n") for col_name in ("text", "original")
    )
    has_removed_lines = (col("text") != col("original")) & (
        size(array_except(current_lines, original_lines)) == 0
    )
    return joined_df.select(
        "doc_id",
        when(has_removed_lines, col("original")).otherwise(col("text")).alias("text"),
    )


def _find_repeated_lines(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts_df = docs.select("doc_id", as_text().alias("text"))
    lines_df = texts_df.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines_df = lines_df.where(col("line").rlike(r"\S")).withColumn(
        "line_hash", xxhash64("line")
    )
    # Exact duplicates are the zero-deletion case. The 128-bit key makes collisions negligible, so skip verification.
    hash_keys = ["line_hash", "second_hash"]
    locations_df = lines_df.select(
        _place(), "line_hash", xxhash64(lit(1), "line").alias("second_hash")
    )
    locations_df = materialize(locations_df, "line-places")
    line_counts_df = locations_df.groupBy(*hash_keys).agg(
        F.min("place").alias("earlier"), count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        locations_df, line_counts_df.where("copies > 1"), hash_keys
    ).where(col("place") != col("earlier"))
    duplicates_df = duplicates_df.select("place", "earlier", lit(0).alias("edits"))
    if max_edits:
        candidates_df = _find_candidate_hashes(
            lines_df.where(length("line") >= min_near_chars), max_edits
        )
        first_seen_df = (
            lookup_join(locations_df, candidates_df, "line_hash")
            .groupBy(*hash_keys)
            .agg(F.min("place").alias("place"))
        )
        duplicates_df = duplicates_df.unionByName(
            _find_near_duplicate_lines(
                _fetch_lines(texts_df, materialize(first_seen_df, "suspects")),
                max_edits,
            )
        )
    return materialize(
        duplicates_df.select("place.*", "earlier", "edits"), "repeated-lines"
    )


def _place() -> Column:
    return struct("doc_id", "line_no").alias("place")


def _find_candidate_hashes(lines_df: DataFrame, num_cells: int) -> DataFrame:
    """Return the hashes of lines that share a coarsest-level variant with another line, without shuffling any text."""
    variants_df = _refine_variants(
        _build_initial_variants(lines_df, num_cells), num_cells, num_cells + 1
    ).select("key", "line_hash")
    return materialize(
        _filter_shared_variants(materialize(variants_df, "coarse-variants"))
        .select("line_hash")
        .distinct(),
        "suspect-hashes",
    )


def _fetch_lines(texts_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    line_nos_df = locations_df.groupBy("place.doc_id").agg(
        collect_list("place.line_no").alias("numbers")
    )
    split_df = join_by_id(texts_df, line_nos_df).select(
        "doc_id", "numbers", explode(array(split("text", "\n")))
    )
    selected_lines = transform(
        "numbers",
        lambda line_no: struct(
            line_no.alias("line_no"), col("col")[line_no].alias("line")
        ),
    )
    lines_df = split_df.select("doc_id", inline(selected_lines))
    return materialize(
        lines_df.select(_place(), "line", xxhash64("line").alias("line_hash")),
        "suspect-lines",
    )


def _find_near_duplicate_lines(lines_df: DataFrame, num_cells: int) -> DataFrame:
    """Given distinct lines, return ``place``, ``earlier`` and ``edits`` for each near duplicate of an earlier line."""
    variants_df = _build_initial_variants(lines_df, num_cells)
    block_width = (lines_df.agg(F.max(length("line"))).first()[0] or 0) + num_cells
    while block_width > 1:
        variants_df = materialize(
            _filter_shared_variants(
                _refine_variants(variants_df, num_cells, BLOCKS_PER_STEP)
            ),
            "variants",
        )
        block_width = -(-block_width // BLOCKS_PER_STEP)
    pairs_df = (
        lookup_join(
            variants_df,
            variants_df.groupBy("key").agg(F.min("place").alias("earlier")),
            "key",
        )
        .where(col("place") != col("earlier"))
        .groupBy("place", "earlier")
        .agg(F.min(struct("head", "tail")).alias("same"))
        .join(lines_df, "place")
    )
    pairs_df = lookup_join(
        pairs_df,
        lines_df.select(col("place").alias("earlier"), col("line").alias("other")),
        "earlier",
    )
    prefix_len = col("same.head").cast("int")
    suffix_len = col("same.tail").cast("int")
    affixes = [
        concat(left(line, prefix_len), right(line, suffix_len))
        for line in ("line", "other")
    ]
    middles = [
        substring(line, prefix_len + 1, length(line) - prefix_len - suffix_len)
        for line in ("line", "other")
    ]
    verified_df = (
        pairs_df.where(affixes[0] == affixes[1])
        .withColumn("edits", levenshtein(*middles, num_cells))
        .where("edits >= 0")
    )
    return (
        verified_df.groupBy("place")
        .agg(F.min(struct("earlier", "edits")).alias("best"))
        .select("place", "best.*")
    )


def _build_initial_variants(lines_df: DataFrame, num_cells: int) -> DataFrame:
    """Return one fully masked variant per line for each combination of empty and non-empty cells.

    ``open`` holds the masked text. Cell ``i`` lies between offsets ``from_i`` and ``to_i`` in it, with each empty cell
    counting as one position. ``head`` and ``tail`` are the lengths of the unmasked prefix and suffix.
    """
    for cell in range(num_cells):
        lines_df = lines_df.withColumn(f"empty_{cell}", explode(lit([0, 1])))
    width = sum(
        (col(f"empty_{cell}") for cell in range(num_cells)), length("line").cast("long")
    )
    zero = lit(0).cast("long")
    columns = {"key": xxhash64(width), "head": zero, "tail": zero}
    for cell in range(num_cells):
        columns |= {f"from_{cell}": zero, f"to_{cell}": width}
    return lines_df.withColumns(columns).withColumnRenamed("line", "open")


def _refine_variants(
    variants_df: DataFrame, num_cells: int, num_blocks: int
) -> DataFrame:
    """Split each cell's block into sub-blocks, and emit a variant for every ordered assignment of cells to them."""
    starts = [col(f"start_{cell}") for cell in range(num_cells)]
    ends = [col(f"end_{cell}") for cell in range(num_cells)]
    refined_df = variants_df
    for cell in range(num_cells):
        start, width = f"from_{cell}", f"(to_{cell} - from_{cell})"
        refined_df = refined_df.withColumn(
            "block", explode(lit(list(range(num_blocks))))
        ).withColumns(
            {
                f"start_{cell}": expr(f"{start} + {width} * block div {num_blocks}"),
                f"end_{cell}": expr(
                    f"{start} + {width} * (block + 1) div {num_blocks}"
                ),
            }
        )
    order_checks = [
        start <= next_start for start, next_start in zip(starts, starts[1:])
    ]
    capacity_checks = [
        sum((other_start == start).cast("int") for other_start in starts) <= end - start
        for start, end in zip(starts, ends)
    ]
    refined_df = refined_df.where(
        reduce(Column.__and__, order_checks + capacity_checks)
    )

    def to_char_offset(position: Column) -> Column:
        empty_flags = (
            when(end <= position, col(f"empty_{cell}")).otherwise(0)
            for cell, end in enumerate(ends)
        )
        return (position - sum(empty_flags)).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substring(
            "open",
            to_char_offset(start) + 1,
            to_char_offset(end) - to_char_offset(start),
        )

    mask_end = col(f"to_{num_cells - 1}")
    previous_ends = [lit(0), *ends]
    unmasked_segments = [
        slice_text(start, end) for start, end in zip(previous_ends, [*starts, mask_end])
    ]
    # When several cells share a block, only the first appends it to the masked text.
    masked_ranges = [
        (greatest(start, previous_end), end)
        for start, end, previous_end in zip(starts, ends, previous_ends)
    ]
    columns = {
        "key": xxhash64("key", *starts, *unmasked_segments),
        "open": concat(*(slice_text(start, end) for start, end in masked_ranges)),
        "head": col("head") + starts[0],
        "tail": col("tail") + mask_end - ends[-1],
    }
    for cell in range(num_cells):
        end_offset = sum(end - start for start, end in masked_ranges[: cell + 1])
        columns |= {
            f"from_{cell}": end_offset - ends[cell] + starts[cell],
            f"to_{cell}": end_offset,
        }
    return refined_df.withColumns(columns).select(variants_df.columns)


def _filter_shared_variants(variants_df: DataFrame) -> DataFrame:
    """Keep the variants whose key is shared by at least two distinct lines."""
    keys_df = variants_df.groupBy("key").agg(
        (F.min("line_hash") < F.max("line_hash")).alias("shared")
    )
    return lookup_join(
        variants_df, keys_df.where("shared").select("key"), "key", "left_semi"
    )
