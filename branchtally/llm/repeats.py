"""Exact substring deduplication across documents, using merged Burrows-Wheeler transforms (BWT).

A single corpus-wide merge would shuffle the whole corpus once per byte of match length. Instead, Spark first partitions
the sliding windows so that equal windows are always colocated and adjacent ones mostly stay together:

1. A window's *anchor* is its minimizer: the minimum hash of its half-length substrings. Equal windows have equal
   anchors and also share a *flank*, the quarter window before or after the anchor. A window can only be a duplicate if
   another document matches both. Anchors alone are too short: chance matches increase as the corpus grows.
2. Each remaining anchor is assigned to a *group* (the ``home`` column), keyed by the text region where it first occurs.
   A document's consecutive windows in one group form a *fragment*, and identical fragments are deduplicated.
3. Groups are hashed into buckets of bounded size. ``bwt`` transforms and merges each bucket's shards. Each interval of
   the merged suffix order whose common prefix covers a full window is one repeated string.

A heavily duplicated text would skew its group. Its anchors are flagged as *hot* (the ``crowded`` field), and adjacent
windows with hot anchors form a single fragment, so an exact copy costs one row. The distinct hot fragments are split by
anchor, and the pieces are searched like any other fragment. A group that is still oversized is split again using longer
anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from branchtally.llm import bwt
from branchtally.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    iter_chunk_slices,
    eight_byte_windows,
    find_sorted_indices,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
    run_offsets,
)
from branchtally.llm.corpus import (
    Batches,
    as_bytes,
    pack_row,
    join_by_id,
    deduplicate_by_id,
    configure_python_workers,
    materialize,
    unpack_row,
)
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.session import get_target_parallelism

TEXT_BYTES_PER_ANCHOR_BUCKET = 8 << 20
MIN_TEXT_BYTES_PER_BUCKET = 1 << 20
BUCKETS_PER_TASK = 4
FRAGMENT_BYTES_PER_TASK = 32 << 20
SPLIT_BYTES = 1 << 18
# Processing needs several intermediate values per byte. These sizes keep the working set in the CPU cache.
SCAN_BYTES = 1 << 15
MERGE_BYTES = 1 << 16
SHARD_BYTES = 1 << 14
TARGET_GROUP_BYTES = 2048
# An anchor with more occurrences than this is hot and gets a negative group key. Regular group keys are non-negative.
MAX_GROUP_MEMBERS = 64

# A run is a sequence of consecutive windows in one document that share an anchor, at most ``SCAN_BYTES`` of them.
_LOCATION_FIELDS = [("doc_id", "i8"), ("start", "i4"), ("windows", "u2")]
_RUN_DTYPE = np.dtype(
    [
        ("crowded", "?"),
        *_LOCATION_FIELDS,
        ("anchor", "u8"),
        ("before", "u2"),
        ("after", "u2"),
    ]
)
_SHARED_RUN_DTYPE = np.dtype([*_LOCATION_FIELDS, ("home", "i8")])
_PRIME, _MULTIPLIER = (1 << 31) - 1, 950_706_376
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class _SearchLimits(NamedTuple):
    """Window width, maximum group size, and the anchor lengths still available for splitting oversized groups."""

    width: int
    home_bytes: int
    anchor_lengths: tuple[int, ...]


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, max_home_bytes: int = 2 << 20
) -> DataFrame:
    """Add each text's remaining bytes (``kept``) and removed ``spans`` (zero-based ``start`` and ``end`` byte offsets).

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document
    with a smaller ``doc_id``. Matches are computed on the original input, never cross documents, and may split a
    multi-byte character. Spans are maximal and sorted. Groups larger than ``max_home_bytes`` are split, which bounds
    task memory without affecting the result.

    Null text is treated as empty, and texts are never truncated. Rows with a null ``doc_id`` are dropped, and duplicate
    IDs keep the row with the greatest text. Input columns are preserved unless they share a name with an output column.
    Empty input returns an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    configure_python_workers(docs.sparkSession)
    docs = deduplicate_by_id(docs)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, as_bytes("text").alias("text"))
    anchor_length = max(8, min_bytes // 2 + 1)
    fragments = _candidate_fragments(texts, min_bytes, anchor_length)
    limits = _SearchLimits(
        min_bytes,
        max_home_bytes,
        (anchor_length, (anchor_length + min_bytes) // 2, min_bytes),
    )
    spans = materialize(
        _collect_spans(
            _find_repeated_spans(materialize(fragments, "fragments"), limits), "doc_id"
        ),
        "repeated-spans",
    )
    joined = join_by_id(docs.select(doc_id, pack_row(docs)), spans, "left")
    remove_spans_udf = arrow_udf(_remove_spans, f"kept binary, spans {_SPANS_TYPE}")
    joined = joined.withColumn(
        "cut", remove_spans_udf(as_bytes("row.text"), coalesce("spans", F.array()))
    )
    return unpack_row(joined, {"kept": col("cut.kept"), "spans": col("cut.spans")})


def _candidate_fragments(texts: DataFrame, width: int, anchor_length: int) -> DataFrame:
    """Return the fragments of each document whose windows may occur elsewhere, with their group keys.

    There is one run every few bytes of text, so runs are packed into binary rows for both shuffles: by anchor, then
    back by document. Each bucket sends a packed row to every other bucket, so the bucket count scales with the text
    size and not just with the task count.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    buckets_for_parallelism = min(
        BUCKETS_PER_TASK * get_target_parallelism(spark),
        total_bytes // MIN_TEXT_BYTES_PER_BUCKET,
    )
    buckets = max(
        total_bytes // TEXT_BYTES_PER_ANCHOR_BUCKET,
        buckets_for_parallelism,
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(
        buckets // BUCKETS_PER_TASK, min(buckets, get_target_parallelism(spark))
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        bucketed = df.withColumn("bucket", col("bucket").cast("int"))
        return bucketed.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def find_shared_runs(bucket: pa.Table) -> pa.Table:
        shared_runs = _assign_groups(_unpack_runs(bucket, _RUN_DTYPE))
        return pa.table(
            _pack_runs(shared_runs, _text_bucket(shared_runs["doc_id"], buckets))
        )

    def extract_bucket_fragments(
        bucket_texts: pa.Table, packed_runs: pa.Table
    ) -> pa.Table:
        return _extract_fragments(
            bucket_texts, _unpack_runs(packed_runs, _SHARED_RUN_DTYPE), width
        )

    partition_runs = partial(
        _partition_runs, width=width, anchor_length=anchor_length, buckets=buckets
    )
    # Hot-anchor detection depends on row order, so sort to keep task retries deterministic.
    runs = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_runs, "bucket long, runs binary"
    )
    # The runs use twice as much disk as the texts. Materializing the few shared ones frees it before the text shuffle.
    shared_runs = group_by_bucket(
        materialize(
            group_by_bucket(runs).applyInArrow(find_shared_runs, runs.schema),
            "shared-runs",
        )
    )
    cogrouped = group_by_bucket(
        texts.withColumn("bucket", _text_bucket(col("doc_id"), buckets))
    ).cogroup(shared_runs)
    return cogrouped.applyInArrow(
        extract_bucket_fragments, "doc_id long, start int, home long, fragment binary"
    )


def _text_bucket(ids: Column | np.ndarray, buckets: int) -> Column | np.ndarray:
    """Hash IDs to buckets, with identical results for a Spark column and a NumPy array."""
    return (ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % buckets


def _pack_runs(runs: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize ``runs`` into one row per target ``bucket``, preserving their order within each bucket."""
    sort_keys = np.sort(bucket_ids << 32 | np.arange(len(runs)))
    boundaries = run_offsets(sort_keys >> 32)
    packed = binary_array(
        runs.take(sort_keys & 0xFFFFFFFF).view(np.uint8), boundaries * runs.itemsize
    )
    return pa.record_batch({"bucket": sort_keys[boundaries[:-1]] >> 32, "runs": packed})


def _unpack_runs(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    return to_byte_buffer(table["runs"].combine_chunks())[0].view(dtype)


def _compute_anchors(
    data: np.ndarray, width: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``anchor_length``-byte substring and the anchor position of every full window."""
    byte_windows = eight_byte_windows(data).copy()
    num_substrings = len(data) - anchor_length + 1
    hashes = np.zeros(num_substrings, np.uint64)
    for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += byte_windows[offset : offset + num_substrings]
        hashes *= GOLDEN_RATIO_64
    position_mask = (1 << (SCAN_BYTES + width).bit_length()) - 1
    min_keys = hashes.view(np.int64) & ~position_mask | np.arange(num_substrings)
    covered = 1
    num_candidates = width - anchor_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return hashes, min_keys & position_mask


def _runs(
    ids: np.ndarray, texts: pa.Array, width: int, anchor_length: int
) -> Iterator[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    start_limits = offsets[1:] - width + 1
    flank_length = (width - anchor_length + 1) // 2
    doc_breaks = np.concatenate([offsets, start_limits])
    for chunk_start in range(0, len(data) - width + 1, SCAN_BYTES):
        hashes, positions = _compute_anchors(
            data[chunk_start : chunk_start + SCAN_BYTES + width - 1],
            width,
            anchor_length,
        )
        anchors = hashes.take(positions)
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[
            doc_breaks[
                (doc_breaks > chunk_start) & (doc_breaks < chunk_start + len(anchors))
            ]
            - chunk_start
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, anchor_positions = (
            chunk_start + boundaries[:-1],
            positions[boundaries[:-1]],
        )
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        runs = np.zeros(len(starts), _RUN_DTYPE)
        runs["anchor"], runs["doc_id"] = (
            mix64(hashes[anchor_positions]),
            ids[doc_indices],
        )
        runs["start"], runs["windows"] = starts - offsets[doc_indices], np.diff(
            boundaries
        )
        # A flank that extends past this chunk or its document is in none of the run's windows, so any value is safe.
        runs["before"], runs["after"] = (
            hashes.take(anchor_positions + shift, mode="clip") >> 48
            for shift in (-flank_length, flank_length)
        )
        # An anchor that repeats within a run has no unique flank pair. Flag it so none of its runs are filtered out.
        runs["crowded"] = anchor_positions != positions[boundaries[1:] - 1]
        yield runs.compress(starts < start_limits[doc_indices])


def _partition_runs(
    batches: Batches, width: int, anchor_length: int, buckets: int
) -> Batches:
    """Partition runs into buckets by anchor and pack them.

    An anchor that is already hot in this chunk sends only one run to its bucket, to propagate the flag. Its other runs
    need no matching, so they are salted across all buckets to avoid skew.
    """
    for batch in batches:
        for chunk in iter_chunk_slices(
            batch["text"], TEXT_BYTES_PER_ANCHOR_BUCKET // 2
        ):
            run_arrays = _runs(
                batch["doc_id"][chunk].to_numpy(),
                batch["text"][chunk],
                width,
                anchor_length,
            )
            runs = np.concatenate(
                [np.empty(0, np.uint8), *(array.view(np.uint8) for array in run_arrays)]
            ).view(_RUN_DTYPE)
            anchors = runs["anchor"].astype(np.int64)
            sorted_anchors = np.sort(anchors)
            hot_anchors = sorted_anchors[MAX_GROUP_MEMBERS:][
                sorted_anchors[MAX_GROUP_MEMBERS:]
                == sorted_anchors[:-MAX_GROUP_MEMBERS]
            ]
            runs["crowded"] = (
                find_sorted_indices(
                    np.union1d(hot_anchors, anchors[runs["crowded"]]), anchors
                )
                >= 0
            )
            hot_indices = np.flatnonzero(runs["crowded"])
            bucket_ids = anchors % buckets
            salted_indices = np.delete(
                hot_indices, np.unique(anchors[hot_indices], return_index=True)[1]
            )
            bucket_ids[salted_indices] = (
                bucket_ids[salted_indices] + salted_indices
            ) % buckets
            yield _pack_runs(runs, bucket_ids)


def _assign_groups(runs: np.ndarray) -> np.ndarray:
    """Filter an anchor bucket to the runs that may share a window with another document, and assign group keys."""
    runs = runs.take(np.argsort(runs["anchor"]))
    boundaries = run_offsets(runs["anchor"])
    counts = np.diff(boundaries)
    is_hot = np.logical_or.reduceat(runs["crowded"], boundaries[:-1])
    runs["crowded"] = is_hot.repeat(counts)
    runs = runs.compress((is_hot | (counts > 1)).repeat(counts))
    shares_before, shares_after = (
        _in_multiple_documents(runs["anchor"] + runs[side], runs["doc_id"])
        for side in ("before", "after")
    )
    runs = runs.compress(runs["crowded"] | shares_before | shares_after)

    boundaries = run_offsets(runs["anchor"])
    first_indices = boundaries[:-1]
    counts = np.diff(boundaries)
    first_doc = np.minimum.reduceat(runs["doc_id"], first_indices)
    first_doc_starts = np.where(
        runs["doc_id"] == first_doc.repeat(counts),
        runs["start"],
        np.iinfo(np.int32).max,
    )
    region_ids = (
        np.minimum.reduceat(first_doc_starts, first_indices) // TARGET_GROUP_BYTES
    )
    region_hashes = mix64(
        mix64(first_doc.view(np.uint64)) + region_ids.astype(np.uint64)
    )
    is_hot = (counts > MAX_GROUP_MEMBERS) | runs["crowded"][first_indices]
    shared_runs = np.empty(len(runs), _SHARED_RUN_DTYPE)
    shared_runs["home"] = np.where(
        is_hot,
        ~_to_group_key(runs["anchor"][first_indices]),
        _to_group_key(region_hashes),
    ).repeat(counts)
    for name, _ in _LOCATION_FIELDS:
        shared_runs[name] = runs[name]
    return shared_runs


def _in_multiple_documents(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    boundaries, doc_ids = run_offsets(keys[order]), doc_ids[order]
    is_shared = np.empty(len(keys), bool)
    min_doc, max_doc = (
        ufunc.reduceat(doc_ids, boundaries[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    is_shared[order] = (min_doc < max_doc).repeat(np.diff(boundaries))
    return is_shared


def _to_group_key(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(1)).view(np.int64)


def _extract_fragments(texts: pa.Table, runs: np.ndarray, width: int) -> pa.Table:
    texts = texts.sort_by("doc_id")
    data, offsets = to_byte_buffer(texts["text"].combine_chunks())
    positions = (
        offsets[texts["doc_id"].to_numpy().searchsorted(runs["doc_id"])] + runs["start"]
    )
    order = np.argsort(positions)
    runs, positions = runs.take(order), positions[order]
    window_offsets = lengths_to_offsets(runs["windows"])
    # Gaps and islands: the number of skipped windows stays constant across adjacent runs.
    boundaries = run_offsets(
        runs["doc_id"], np.maximum(runs["home"], -1), positions - window_offsets[:-1]
    )
    first_indices = boundaries[:-1]
    lengths = np.diff(window_offsets[boundaries]) + width - 1
    fragment_offsets = lengths_to_offsets(lengths)
    content = np.empty(fragment_offsets[-1], np.uint8)
    for low, high in pairwise(run_offsets(fragment_offsets[:-1] // SPLIT_BYTES)):
        content[fragment_offsets[low] : fragment_offsets[high]] = data[
            concat_ranges(positions[first_indices[low:high]], lengths[low:high])
        ]
    columns = {name: runs[name][first_indices] for name in ("doc_id", "start")}
    group_keys = np.minimum.reduceat(runs["home"], first_indices)
    return pa.table(
        columns
        | {"home": group_keys, "fragment": binary_array(content, fragment_offsets)}
    )


def _find_repeated_spans(fragments: DataFrame, limits: _SearchLimits) -> DataFrame:
    """Return ``start`` and ``end`` for each repeated span in the materialized fragments, plus their other columns."""
    distinct_fragments = fragments.groupBy("home", "fragment").agg(
        F.min("doc_id").alias("first_doc")
    )
    fragment_spans = _resolve_fragment_spans(
        materialize(distinct_fragments, "distinct-fragments"), limits
    )
    passthrough_cols = [
        name for name in fragments.columns if name not in ("start", "home", "fragment")
    ]
    occurrences = fragments.select(
        *passthrough_cols,
        col("start").alias("base"),
        length("fragment").alias("length"),
        _fragment_digest(),
    )
    full_span = F.array(struct(lit(0).alias("start"), col("length").alias("end")))
    occurrence_spans = when(col("doc_id") > col("first_doc"), full_span).otherwise(
        col("spans")
    )
    spans = lookup_join(occurrences, fragment_spans, "identity").select(
        *passthrough_cols, "base", inline(occurrence_spans)
    )
    return spans.selectExpr(
        *passthrough_cols, "base + start AS start", "base + end AS end"
    )


def _fragment_digest() -> Column:
    return unhex(substring(sha2("fragment", 256), 1, 32)).alias("identity")


def _collect_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Collect ``spans`` per key. A row with a null start adds no span but keeps its key in the result."""
    span = when(col("start").isNotNull(), struct("start", "end"))
    return spans.groupBy(*key_cols).agg(collect_list(span).alias("spans"))


def _resolve_fragment_spans(
    distinct_fragments: DataFrame, limits: _SearchLimits
) -> DataFrame:
    """Return each distinct fragment's ``spans`` that are duplicates even in ``first_doc``, keyed by ``identity``."""
    if not limits.anchor_lengths:
        return _search_fragments(distinct_fragments, limits.width)
    group_sizes = distinct_fragments.groupBy("home").agg(
        F.sum(length("fragment")).alias("size")
    )
    skewed_groups = materialize(
        group_sizes.where((col("home") < 0) | (col("size") > limits.home_bytes)),
        "unfit-homes",
    )
    if not (skewed_bytes := skewed_groups.agg(F.sum("size")).first()[0]):
        return _search_fragments(distinct_fragments, limits.width)
    to_split, to_search = (
        lookup_join(distinct_fragments, skewed_groups.drop("size"), "home", how)
        for how in ("semi", "anti")
    )

    # A hot fragment is keyed by its minimum anchor, so this ordering colocates fragments of the same text.
    num_partitions = max(
        skewed_bytes // FRAGMENT_BYTES_PER_TASK,
        distinct_fragments.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_fragments = to_split.repartitionByRange(
        num_partitions, "home", "first_doc"
    ).sortWithinPartitions("home")
    pieces = sorted_fragments.select(
        _fragment_digest().alias("parent"), "first_doc", "fragment"
    ).mapInArrow(
        partial(
            _split_fragment_batches,
            width=limits.width,
            anchor_length=limits.anchor_lengths[0],
        ),
        "parent binary, doc_id long, start int, end int, home long, fragment binary",
    )
    pieces = materialize(pieces, "pieces")
    next_limits = limits._replace(anchor_lengths=limits.anchor_lengths[1:])
    piece_spans = _find_repeated_spans(
        pieces.dropna(subset="home").drop("end"), next_limits
    )
    parent_keys = pieces.where("start = 0").select("parent", "doc_id")
    spans = union_by_name([parent_keys, pieces.where("home IS NULL"), piece_spans])
    parent_spans = materialize(
        _collect_spans(spans, "parent", "doc_id").toDF(
            "identity", "first_doc", "spans"
        ),
        "verdicts",
    )
    return union_by_name([parent_spans, _search_fragments(to_search, limits.width)])


def _search_fragments(distinct_fragments: DataFrame, width: int) -> DataFrame:
    total_bytes = distinct_fragments.agg(F.sum(length("fragment"))).first()[0] or 0
    num_partitions = max(
        total_bytes // FRAGMENT_BYTES_PER_TASK,
        get_target_parallelism(distinct_fragments.sparkSession),
    )

    def search(bucket: pa.Table) -> pa.Table:
        return _search_bucket(bucket, width)

    bucket = pmod("home", max(total_bytes // MERGE_BYTES, num_partitions)).alias(
        "bucket"
    )
    fragment_spans = (
        distinct_fragments.select(bucket, _fragment_digest(), "first_doc", "fragment")
        # Merging costs far more per byte than reading, so fix the partition count to prevent size-based coalescing.
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(search, f"identity binary, first_doc long, spans {_SPANS_TYPE}")
    )
    return materialize(fragment_spans, "verdicts")


def _split_fragment_batches(
    batches: Batches, width: int, anchor_length: int
) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["fragment"], SPLIT_BYTES):
            yield from _split_fragments(batch[chunk], width, anchor_length)


def _split_fragments(
    parents: pa.RecordBatch, width: int, anchor_length: int
) -> Batches:
    """Split fragments into pieces of at most ``width`` windows that share an anchor, which becomes their group key.

    A piece that also occurs in an earlier document in this batch is a known duplicate. These pieces skip the search
    and are merged into spans with a null ``home``.
    """
    data, offsets = to_byte_buffer(parents["fragment"])
    runs = np.concatenate(
        list(_runs(np.arange(len(parents)), parents["fragment"], width, anchor_length))
    )
    piece_counts = -(-runs["windows"].astype(np.int64) // width)
    runs = runs.repeat(piece_counts)
    offsets_in_run = width * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = offsets[runs["doc_id"]] + runs["start"] + offsets_in_run
    lengths = np.minimum(runs["windows"] - offsets_in_run, width) + width - 1
    lookahead = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, 2 * width)), 2 * width
    )
    contents = binary_array(
        lookahead[starts][np.arange(2 * width) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )

    content_ids = contents.dictionary_encode().indices.to_numpy()
    doc_ids = parents["first_doc"].to_numpy()[runs["doc_id"]]
    min_doc_ids = np.full(len(content_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_new = doc_ids == min_doc_ids[content_ids]
    ends = starts + lengths

    def build_batch(
        span_starts: np.ndarray,
        span_ends: np.ndarray,
        group_keys: pa.Array,
        pieces: pa.Array,
    ) -> pa.RecordBatch:
        parent_indices = np.searchsorted(offsets, span_starts, side="right") - 1
        bounds = [
            (bound - offsets[parent_indices]).astype(np.int32)
            for bound in (span_starts, span_ends)
        ]
        columns = [
            parents["parent"].take(parent_indices),
            parents["first_doc"].take(parent_indices),
            *bounds,
            group_keys,
            pieces,
        ]
        return pa.record_batch(
            columns, ["parent", "doc_id", "start", "end", "home", "fragment"]
        )

    yield build_batch(
        starts[is_new],
        ends[is_new],
        pa.array(_to_group_key(runs["anchor"][is_new])),
        contents.filter(is_new),
    )
    merged_starts, merged_ends = _merge_spans(starts[~is_new], ends[~is_new], offsets)
    yield build_batch(
        merged_starts,
        merged_ends,
        pa.nulls(len(merged_ends), pa.int64()),
        pa.nulls(len(merged_ends), pa.binary()),
    )


def _search_bucket(bucket: pa.Table, width: int) -> pa.Table:
    """Return each fragment's spans of windows that also occur in a fragment of an earlier document."""
    data, offsets = to_byte_buffer(bucket["fragment"].combine_chunks())
    # Align shards to fragment boundaries so that no window is split.
    shard_offsets = offsets[run_offsets(offsets[:-1] // SHARD_BYTES)]
    symbol_bytes = bwt.max_symbol_bytes(width, len(data))
    suffixes, lcp = bwt.merge(
        [
            bwt.transform(shard, width, symbol_bytes)
            for shard in np.split(data, shard_offsets[1:-1])
        ],
        width,
        symbol_bytes,
    )

    interval_ids = np.cumsum(lcp < width, dtype=np.int32)
    fragment_indices = offsets_to_segment_ids(offsets)[suffixes]
    is_full_window = suffixes + width <= offsets[1:][fragment_indices]
    suffixes = suffixes[is_full_window]
    doc_ids = bucket["first_doc"].to_numpy()[fragment_indices[is_full_window]]
    boundaries = run_offsets(interval_ids[is_full_window])
    duplicate_starts = np.sort(
        suffixes[
            doc_ids
            > np.minimum.reduceat(doc_ids, boundaries[:-1]).repeat(np.diff(boundaries))
        ]
    )
    spans = _to_span_lists(
        *_merge_spans(duplicate_starts, duplicate_starts + width, offsets), offsets
    )
    return bucket.select(["identity", "first_doc"]).append_column("spans", spans)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text delimited by ``offsets``. Spans must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    interval_ids = np.cumsum(starts > np.roll(running_max_end, 1))
    boundaries = run_offsets(
        interval_ids, np.searchsorted(offsets, starts, side="right")
    )
    return starts[boundaries[:-1]], running_max_end[boundaries[1:] - 1]


def _to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_segment_ids(list_offsets)]
    spans = pa.record_batch(
        {
            "start": (starts - text_starts).astype(np.int32),
            "end": (ends - text_starts).astype(np.int32),
        }
    )
    return list_array(spans.to_struct_array(), list_offsets)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk in iter_chunk_slices(texts):
        data, offsets = to_byte_buffer(texts[chunk])
        text_starts = offsets[offsets_to_segment_ids(spans[chunk].offsets.to_numpy())]
        starts, ends = (
            text_starts + field.to_numpy() for field in spans[chunk].flatten().flatten()
        )
        order = np.argsort(starts)
        starts, ends = _merge_spans(starts[order], ends[order], offsets)
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
        kept_bytes = binary_array(
            data[keep_mask],
            offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
        )
        results.append(
            pa.record_batch(
                {"kept": kept_bytes, "spans": _to_span_lists(starts, ends, offsets)}
            ).to_struct_array()
        )
    return pa.concat_arrays(results)
