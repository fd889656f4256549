"""Near-duplicate document clustering with Order MinHash and banded alignment.

Documents that match on a sketch entry share a bucket and become candidate pairs. A pair is linked if its word-level
edit distance is small enough, and clusters are the connected components of the resulting graph. Only the pairs needed
to determine the components are aligned:

1. Documents with identical word sequences are deduplicated to the one with the smallest id.
2. A bucket's representative (the ``home`` column) is its smallest document id. Each document is aligned with the
   representative it shares the most buckets with. This resolves a group of near duplicates of any size with one
   alignment per member.
3. If a representative's buckets still span several clusters, members outside the largest cluster are compared with all
   members, in tiles of bounded size. No candidate pair that could merge two clusters is skipped.

Documents that only share boilerplate would inflate the number of tiles. When tiling would replicate a text many times,
documents whose ``private_grams`` lower bound rules out any match are pruned first, at a cost linear in their length.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from branchtally.llm.alignment import order_minhash, is_within_edit_distance
from branchtally.llm.arrays import lists_to_matrix, iter_chunk_slices
from branchtally.llm.corpus import (
    pack_row,
    join_by_id,
    deduplicate_by_id,
    configure_python_workers,
    materialize,
    as_text,
    unpack_row,
)
from branchtally.llm.linking import find_connected_components, map_to_roots
from branchtally.llm.private_grams import forced_edits
from branchtally.llm.shared_entries import shared_entries
from branchtally.llm.words import split_words
from branchtally.operators.joins import lookup_join
from branchtally.session import get_target_parallelism

HISTOGRAM_CELLS = 512
MAX_PAIR_CELLS = 1 << 21
# Fixed per-document overhead, in words, which caps the number of short documents in a tile.
DOCUMENT_WORDS = 256
# Replicating a text to this many tiles costs about as much as computing its edit distance lower bound.
MIN_COPIES_FOR_PRUNING = 12

_SKETCH_TYPE = pa.struct(
    [
        ("content", pa.binary()),
        ("n_words", pa.int64()),
        ("sketch", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts match if ``1 - word_edit_distance / longer_length`` is at least ``similarity``.

    A sketch has ``entries`` entries of ``picks`` shingles each. Texts whose shingles are in the same order and have
    Jaccard similarity ``j`` become candidates with probability ``1 - (1 - j ** picks) ** entries``. The defaults miss
    one pair in 190 at ``j = 0.2``, which corresponds to changing a fifth of the words at random, and one in 170,000 at
    ``j = 0.3``. Texts that are so short or so evenly edited that they share fewer than ``picks`` shingles are never
    candidates.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    picks: int = 2
    entries: int = 128

    def max_edits(self, max_length: int | np.ndarray) -> np.ndarray:
        return np.floor((1 - self.similarity) * max_length + 1e-9).astype(np.int64)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_length = max(len(left), len(right))
        edit_limit = int(self.max_edits(max_length))
        # Each word of the longer text missing from the other costs an edit. Hash collisions only overestimate overlap.
        num_bins = min(4 << max_length.bit_length(), MAX_PAIR_CELLS)
        overlap = np.minimum(
            _word_histogram(left, num_bins), _word_histogram(right, num_bins)
        ).sum()
        return max_length - overlap <= edit_limit and is_within_edit_distance(
            left, right, edit_limit
        )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_words: int = 1 << 19,
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each document's cluster, and ``keep``, true for that document.

    Word comparison ignores case and punctuation. Texts without words are clustered only if they are identical, and null
    text is treated as empty. Texts are aligned in full, regardless of length. ``block_words`` limits the size of each
    side of a tile and does not affect the result. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the
    row with the greatest text. Input columns are preserved unless their names collide with an output column. Empty
    input returns an empty result.
    """
    configure_python_workers(docs.sparkSession)
    docs = deduplicate_by_id(docs)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, as_text().alias("text"))
    sketches = _compute_sketches(texts, config)
    canonical_ids = sketches.groupBy("content").agg(F.min("doc_id").alias("class_id"))
    exact_clusters = materialize(
        lookup_join(
            sketches.select("doc_id", "content"), canonical_ids, "content"
        ).drop("content"),
        "copies",
    )
    unique_sketches = sketches.drop("content").join(
        exact_clusters.where("doc_id != class_id"), "doc_id", "left_anti"
    )
    members = _get_bucket_members(
        shared_entries(unique_sketches, exact_clusters.count() * config.entries)
    )
    candidates = materialize(
        join_by_id(texts, unique_sketches.join(members, "doc_id", "left_semi")),
        "candidates",
    )

    initial_roots = find_connected_components(
        _link_to_representatives(members, candidates, config)
    )
    members = map_to_roots(
        members.withColumn("class_id", col("doc_id")), "class_id", initial_roots
    )
    tile_roots = find_connected_components(
        _find_tile_edges(members, candidates, config, block_words)
    )
    duplicates = map_to_roots(
        map_to_roots(exact_clusters, "class_id", initial_roots), "class_id", tile_roots
    ).where("doc_id != class_id")
    joined = join_by_id(
        docs.select(doc_id, pack_row(docs)), materialize(duplicates, "classes"), "left"
    )
    return unpack_row(
        joined,
        {"class_id": coalesce("class_id", "doc_id"), "keep": col("class_id").isNull()},
    )


def _tokenize_texts(texts: pa.Array) -> list[np.ndarray]:
    return [
        words
        for chunk_slice in iter_chunk_slices(texts)
        for words in split_words(texts[chunk_slice]).by_text()
    ]


def _word_histogram(words: np.ndarray, num_bins: int) -> np.ndarray:
    """Count word hashes in ``num_bins`` bins. ``num_bins`` must be a power of two."""
    return np.bincount(words.view(np.int64) & num_bins - 1, minlength=num_bins)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_text(text: pa.Scalar, words: np.ndarray) -> tuple:
        if not len(words):
            return hashlib.sha256(text.as_buffer()).digest(), 0, []
        sketch = order_minhash(
            words, config.shingle_words, config.picks, config.entries
        )
        return hashlib.sha256(words).digest()[:16], len(words), sketch

    @arrow_udf("content binary, n_words long, sketch array<long>")
    def sketch_udf(batch: pa.Array) -> pa.Array:
        chunks = (batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch))
        return pa.concat_arrays(
            [
                pa.array(
                    list(map(sketch_text, chunk, _tokenize_texts(chunk))), _SKETCH_TYPE
                )
                for chunk in chunks
            ]
        )

    return materialize(
        texts.select("doc_id", sketch_udf("text").alias("of")).select("doc_id", "of.*"),
        "sketches",
    )


def _get_bucket_members(bucket_entries: DataFrame) -> DataFrame:
    """Return one row per representative (``home``) and bucket member, with the sketch ``entries`` that link them."""
    representatives = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("home")
    )
    members = lookup_join(bucket_entries, representatives, "bucket").groupBy(
        "home", "doc_id", "n_words"
    )
    return materialize(
        members.agg(collect_list("entry").alias("entries")), "bucket-members"
    )


def _link_to_representatives(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar_udf(texts: pa.Array, representative_texts: pa.Array) -> pa.Array:
        return pa.array(
            _is_similar_to_representative(texts, representative_texts, config)
        )

    representatives = candidates.selectExpr(
        "doc_id AS home", "n_words AS home_words", "text AS home_text"
    )
    length_filter = least("n_words", "home_words") >= config.similarity * greatest(
        "n_words", "home_words"
    )
    assignments = (
        lookup_join(
            members.where("doc_id != home"),
            representatives.drop("home_text"),
            "home",
            where=length_filter,
        )
        .groupBy("doc_id")
        .agg(min_by("home", struct(-size("entries"), "home")).alias("home"))
    )
    pairs = lookup_join(assignments.join(candidates, "doc_id"), representatives, "home")
    # Alignment costs far more per byte than the join, so repartition to spread the work.
    pairs = pairs.repartition(
        get_target_parallelism(members.sparkSession), "doc_id", "home"
    )
    compared_pairs = materialize(
        pairs.select(
            "doc_id", "home", is_similar_udf("text", "home_text").alias("alike")
        ),
        "home-links",
    )
    return compared_pairs.where("alike").selectExpr("doc_id AS a", "home AS b")


def _is_similar_to_representative(
    texts: pa.Array, representatives: pa.Array, config: SimilarityConfig
) -> np.ndarray:
    """Return whether each text matches its representative.

    Pairs are sorted by representative, so a representative is rarely tokenized twice.
    """
    representatives = representatives.dictionary_encode()
    order, is_similar = np.argsort(
        codes := representatives.indices.to_numpy()
    ), np.zeros(len(texts), bool)
    texts = texts.take(order)
    for chunk_slice in iter_chunk_slices(texts):
        unique_codes, inverse = np.unique(
            codes[order[chunk_slice]], return_inverse=True
        )
        representative_words = _tokenize_texts(
            representatives.dictionary.take(unique_codes)
        )
        pairs = zip(_tokenize_texts(texts[chunk_slice]), inverse)
        is_similar[order[chunk_slice]] = [
            config.holds(words, representative_words[idx]) for words, idx in pairs
        ]
    return is_similar


def _assign_tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Return the members of ``home`` groups that span several clusters, with tile grid ``rows`` and ``columns``."""
    members = materialize(members, "classed-members")
    grid = (
        members.groupBy("home", "class_id")
        .agg(F.sum(col("n_words") + DOCUMENT_WORDS).alias("size"))
        .groupBy("home")
        .agg(
            F.max(struct("size", "class_id")).class_id.alias("largest"),
            ceil(F.sum("size") / block_words).alias("columns"),
            ceil((F.sum("size") - F.max("size")) / block_words).alias("rows"),
        )
        .where("rows > 0")
    )
    tiled_members = lookup_join(members, grid, "home").withColumn(
        "outside", col("class_id") != col("largest")
    )
    return materialize(tiled_members, "unsettled-members")


def _prune_isolated_members(
    tiled_members: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    block_words: int,
) -> DataFrame:
    """Drop members of heavily replicated ``home`` groups that cannot match any other member, then reassign tiles."""
    replica_count = F.sum(
        col("rows") + when(col("outside"), col("columns")).otherwise(0)
    )
    costly_docs = (
        tiled_members.groupBy("doc_id")
        .agg(replica_count.alias("copies"))
        .where(col("copies") > MIN_COPIES_FOR_PRUNING)
    )
    costly_groups = materialize(
        tiled_members.join(costly_docs, "doc_id", "left_semi")
        .select("home")
        .distinct(),
        "costly-homes",
    )
    if costly_groups.isEmpty():
        return tiled_members
    costly_members, other_members = (
        lookup_join(tiled_members, costly_groups, "home", how)
        for how in ("left_semi", "left_anti")
    )
    texts = candidates.select("doc_id", "n_words", "text")
    lower_bounds = forced_edits(
        materialize(
            join_by_id(texts, costly_members.select("doc_id").distinct()),
            "examined-texts",
        )
    )
    # Use the edit limit of the longest text that could still match, since it allows the most edits.
    can_match = (
        zeroifnull("edits") * config.similarity
        <= (1 - config.similarity) * col("n_words") + 1e-6
    )
    remaining = (
        costly_members.join(lower_bounds, "doc_id", "left")
        .where(can_match)
        .drop("edits")
        .unionByName(other_members)
    )
    return _assign_tiles(
        remaining.drop("largest", "columns", "rows", "outside"), block_words
    )


def _find_tile_edges(
    members: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    block_words: int,
) -> DataFrame:
    """Return edges between clusters that have matching documents in a shared bucket."""
    tiled_members = _prune_isolated_members(
        _assign_tiles(members, block_words), candidates, config, block_words
    ).drop("n_words")

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            df.withColumns(
                {
                    "asks": lit(hash_axis == "row"),
                    hash_axis: pmod(xxhash64("doc_id"), col(f"{hash_axis}s")),
                }
            )
            .withColumn(
                replica_axis,
                explode(sequence(lit(0).cast("long"), col(f"{replica_axis}s") - 1)),
            )
            .select(
                "home",
                "row",
                "column",
                "asks",
                "outside",
                "doc_id",
                "class_id",
                "entries",
            )
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile_candidates(tile, config)

    tiles = replicate_to_tiles(
        tiled_members.where("outside"), "row", "column"
    ).unionByName(replicate_to_tiles(tiled_members, "column", "row"))
    tiles = tiles.join(candidates, "doc_id").repartition(
        get_target_parallelism(members.sparkSession), "home", "row", "column"
    )
    return materialize(
        tiles.groupBy("home", "row", "column").applyInArrow(
            compare_tile, "a long, b long"
        ),
        "tile-links",
    )


def _compare_tile_candidates(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Align each query document (``asks``) with its candidates in the tile that are not yet in its cluster."""
    doc_ids = tile["doc_id"].to_numpy()
    cluster_ids = tile["class_id"].to_numpy().copy()
    is_query = tile["asks"].to_numpy()
    outside_largest = tile["outside"].to_numpy()
    sketches = lists_to_matrix(tile["sketch"])
    entries = tile["entries"].to_pylist()
    sketches_by_entry = np.ascontiguousarray(sketches.T)
    words = _tokenize_texts(tile["text"].combine_chunks())
    lengths = np.array([len(doc_words) for doc_words in words])
    min_overlap = lengths - config.max_edits(lengths)
    histograms = np.array(
        [_word_histogram(doc_words, HISTOGRAM_CELLS) for doc_words in words], np.int32
    )
    edges = {"a": [], "b": []}
    for query in np.flatnonzero(is_query):
        length_mask = (lengths >= min_overlap[query]) & (min_overlap <= lengths[query])
        candidates = np.flatnonzero(
            length_mask
            & ~is_query
            & (cluster_ids != cluster_ids[query])
            & (~outside_largest | (doc_ids < doc_ids[query]))
        )
        query_entries = np.array(entries[query])
        candidates = candidates[
            (
                sketches_by_entry.take(query_entries, axis=0)
                == sketches[query, query_entries, None]
            ).any(axis=0)[candidates]
        ]
        if not len(candidates):
            continue
        # A pair may share many buckets, so compare it only under the representative of the first one.
        entry_mask = np.bincount(query_entries, minlength=config.entries) > 0
        candidates = candidates[
            entry_mask[(sketches[candidates] == sketches[query]).argmax(axis=1)]
        ]
        overlap = np.minimum(histograms[candidates], histograms[query]).sum(
            axis=1, dtype=np.int32
        )
        for candidate in candidates[
            overlap >= np.maximum(min_overlap[candidates], min_overlap[query])
        ]:
            if cluster_ids[candidate] != cluster_ids[query] and config.holds(
                words[query], words[candidate]
            ):
                edges["a"].append(cluster_ids[query])
                edges["b"].append(cluster_ids[candidate])
                cluster_ids[cluster_ids == cluster_ids[query]] = cluster_ids[candidate]
    return pa.table(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
