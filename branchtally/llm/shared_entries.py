"""Find sketch entries that share a bucket with at least one other entry.

Most buckets contain a single entry. These singletons are filtered out during a shuffle of packed binary records, so
only the remaining entries need to be grouped and joined as rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from branchtally.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_byte_buffer,
    run_offsets,
)
from branchtally.llm.corpus import Batches, configure_python_workers, materialize

ENTRIES_PER_PARTITION = 1 << 19
DOCUMENTS_PER_CHUNK = 2048

_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("n_words", "i8"),
        ("entry", "i4"),
        ("bucket", "i8"),
        ("shared", "?"),
    ]
)
_ENTRY_SCHEMA = "doc_id long, n_words long, entry int, bucket long"


def shared_entries(sketches: DataFrame, estimated_entries: int) -> DataFrame:
    """Return each sketch ``entry`` whose value (``bucket``) occurs more than once.

    ``sketches`` must have ``doc_id``, ``n_words`` and ``sketch`` columns. ``estimated_entries`` is the approximate
    total number of entries. It determines the partition count and does not affect the result.
    """
    configure_python_workers(sketches.sparkSession)
    parts = max(
        estimated_entries // ENTRIES_PER_PARTITION,
        sketches.sparkSession.sparkContext.defaultParallelism,
    )
    sketch_rows = sketches.select("doc_id", "n_words", "sketch")
    partitioned = sketch_rows.mapInArrow(
        partial(_partition_entries, parts=parts), "part int, entries binary"
    ).repartitionById(parts, "part")
    return materialize(
        partitioned.groupBy("part").applyInArrow(_filter_shared_entries, _ENTRY_SCHEMA),
        "shared-entries",
    )


def _partition_entries(batches: Batches, parts: int) -> Batches:
    for batch in batches:
        for chunk_start in range(0, len(batch), DOCUMENTS_PER_CHUNK):
            entries = _extract_entries(batch.slice(chunk_start, DOCUMENTS_PER_CHUNK))
            entries["shared"], representatives = _repeats(entries["bucket"])
            # One entry per bucket is enough to match other chunks. Partition the rest by doc_id to avoid skew.
            partition_keys = entries["doc_id"].copy()
            partition_keys[representatives] = entries["bucket"][representatives]
            partition_ids = (
                mix64(partition_keys.view(np.uint64)) % np.uint64(parts)
            ).astype(np.min_scalar_type(parts))
            order = np.argsort(partition_ids, kind="stable")
            boundaries = run_offsets(partition_ids[order])
            packed = binary_array(
                entries.take(order).view(np.uint8), boundaries * _ENTRY_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "part": partition_ids[order[boundaries[:-1]]].astype(np.int32),
                    "entries": packed,
                }
            )


def _extract_entries(batch: pa.RecordBatch) -> np.ndarray:
    offsets = lengths_to_offsets(batch["sketch"].value_lengths().to_numpy())
    doc_indices = offsets_to_segment_ids(offsets)
    entries = np.zeros(len(doc_indices), _ENTRY_DTYPE)
    entries["doc_id"], entries["n_words"] = (
        batch[name].to_numpy()[doc_indices] for name in ("doc_id", "n_words")
    )
    entries["entry"], entries["bucket"] = (
        np.arange(len(doc_indices)) - offsets[doc_indices],
        batch["sketch"].flatten().to_numpy(),
    )
    return entries


def _repeats(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and one representative index per distinct value."""
    buckets = np.ascontiguousarray(buckets)
    order = np.argsort(buckets)
    boundaries = run_offsets(buckets[order])
    is_duplicate = np.ones(len(buckets), bool)
    representatives = order[boundaries[:-1]]
    is_duplicate[representatives] = np.diff(boundaries) > 1
    return is_duplicate, representatives


def _filter_shared_entries(part: pa.Table) -> pa.Table:
    entries = to_byte_buffer(part["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)
    shared_indices = np.flatnonzero(entries["shared"] | _repeats(entries["bucket"])[0])
    return pa.table(
        {name: entries[name][shared_indices] for name in _ENTRY_DTYPE.names[:-1]}
    )
