"""Lower bound on each text's word-level edit distance to all other texts in a set, without pairwise comparison.

A word n-gram is *private* if it occurs exactly once in the whole set. No other text contains it, so any alignment needs
an edit within it. One edit affects at most one of a set of non-overlapping n-grams, so their count is a lower bound.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    iter_chunk_slices,
    mix64,
    offsets_to_segment_ids,
    to_byte_buffer,
    run_offsets,
)
from branchtally.llm.corpus import Batches, materialize
from branchtally.llm.words import split_words
from branchtally.session import get_target_parallelism

MAX_NGRAM_WORDS = 3
WORDS_PER_BUCKET = 1 << 18
BATCH_BYTES = 1 << 20

_NGRAM_DTYPE = np.dtype(
    [("hash", "u8"), ("doc_id", "i8"), ("end", "i4"), ("words", "u1")]
)


def forced_edits(texts: DataFrame) -> DataFrame:
    """Return each document's edit distance lower bound as ``edits``, omitting documents with no private n-grams.

    ``texts`` should be materialized and must have the columns ``doc_id``, ``n_words`` and ``text``.
    """
    total_words = texts.agg(F.sum("n_words")).first()[0] or 0
    buckets = max(
        total_words // WORDS_PER_BUCKET, get_target_parallelism(texts.sparkSession)
    )

    def filter_private_ngrams(bucket: pa.Table) -> pa.Table:
        ngrams = _deduplicate_ngrams(_unpack_ngrams(bucket))
        ngrams = ngrams[ngrams["words"] > 0]
        return pa.table(
            _pack_ngrams(ngrams, mix64(ngrams["doc_id"].view(np.uint64)), buckets)
        )

    schema = "bucket long, runs binary"
    bucketed_ngrams = texts.select("doc_id", "text").mapInArrow(
        partial(_partition_ngrams, buckets=buckets), schema
    )
    private_ngrams = bucketed_ngrams.groupBy("bucket").applyInArrow(
        filter_private_ngrams, schema
    )
    return materialize(
        private_ngrams.groupBy("bucket").applyInArrow(
            _count_disjoint, "doc_id long, edits long"
        ),
        "forced-edits",
    )


def _partition_ngrams(batches: Batches, buckets: int) -> Batches:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], BATCH_BYTES):
            words = split_words(batch["text"][chunk_slice])
            text_indices = offsets_to_segment_ids(words.offsets)
            ngrams = np.zeros((MAX_NGRAM_WORDS, len(text_indices)), _NGRAM_DTYPE)
            ngrams["doc_id"] = batch["doc_id"][chunk_slice].to_numpy()[text_indices]
            ngrams["end"] = (
                np.arange(1, len(text_indices) + 1) - words.offsets[text_indices]
            )
            hashes = np.zeros(len(text_indices), np.uint64)
            for length, ngrams_of_length in enumerate(ngrams, 1):
                hashes = mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + words.hashes)
                ngrams_of_length["hash"], ngrams_of_length["words"] = hashes, length
            ngrams = _deduplicate_ngrams(ngrams[ngrams["end"] >= ngrams["words"]])
            yield _pack_ngrams(ngrams, ngrams["hash"], buckets)


def _deduplicate_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return one record per hash, marking repeated n-grams by setting ``words`` to 0."""
    order = np.argsort(ngrams["hash"])
    offsets = run_offsets(ngrams["hash"][order])
    distinct = ngrams.take(order[offsets[:-1]])
    distinct["words"][np.diff(offsets) > 1] = 0
    return distinct


def _pack_ngrams(ngrams: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    bucket_ids = keys.view(np.int64) % buckets
    order = np.argsort(bucket_ids)
    offsets = run_offsets(bucket_ids[order])
    packed = binary_array(
        ngrams.take(order).view(np.uint8), offsets * _NGRAM_DTYPE.itemsize
    )
    return pa.record_batch({"bucket": bucket_ids[order[offsets[:-1]]], "runs": packed})


def _unpack_ngrams(bucket: pa.Table) -> np.ndarray:
    return to_byte_buffer(bucket["runs"].combine_chunks())[0].view(_NGRAM_DTYPE)


def _count_disjoint(bucket: pa.Table) -> pa.Table:
    """Count the maximum number of non-overlapping n-grams per document by greedy earliest-end interval scheduling."""
    ngrams = _unpack_ngrams(bucket)
    ngrams = ngrams.take(np.lexsort((ngrams["end"], ngrams["doc_id"])))
    offsets = run_offsets(ngrams["doc_id"])
    counts = []
    for start, stop in pairwise(offsets):
        count = last_end = 0
        for end, length in zip(
            ngrams["end"][start:stop].tolist(), ngrams["words"][start:stop].tolist()
        ):
            if end - length >= last_end:
                count, last_end = count + 1, end
        counts.append(count)
    return pa.table({"doc_id": ngrams["doc_id"][offsets[:-1]], "edits": counts})
