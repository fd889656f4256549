"""Score texts with a maximum-entropy language model trained on the corpus, alongside a unigram baseline.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Exact token counts and leaf
ids are stored in a vocabulary-sized table. Only the frequent tokens are broadcast; the rest are looked up with a
join. The ``maxent`` weight table has a fixed size and is trained by iterative parameter mixing (McDonald, Hall and
Mann, 2010). Each pass uses a different split of the texts: every shard runs gradient steps from the current weights,
and the updates are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from branchtally.llm import maxent
from branchtally.llm.arrays import (
    binary_array,
    iter_chunk_slices,
    list_array,
    lengths_to_offsets,
    segment_sums,
    to_byte_buffer,
)
from branchtally.llm.corpus import (
    Batches,
    configure_python_workers,
    quoted,
    materialize,
    sum_over_partitions,
    as_text,
    unpack_row,
)
from branchtally.llm.words import with_trailing_space
from branchtally.operators.joins import lookup_join

BATCH_TOKENS = 8192
COUNT_CHUNK_BYTES = 16 << 20
LOOKUP_CHUNK_BYTES = 2 << 20
MAX_FREQUENT_TOKEN_BYTES = 32
# Weight updates are quantized to integer multiples of this unit, so summation order cannot affect the model.
WEIGHT_UNIT = 2.0**-12
# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
ROW_BITS = 33


@dataclass(frozen=True)
class Vocabulary:
    """Token lookup tables: ``leaves`` maps each training ``token`` to its ``leaf``; ``frequent`` is the broadcast subset."""

    leaves: DataFrame
    frequent: pa.Table


@dataclass(frozen=True)
class Predictor:
    """The class tree and weights needed for inference."""

    tree: maxent.ClassTree
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    train_tokens: int
    distinct_tokens: int
    predictor: Predictor


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for a single training epoch, with the texts divided into ``mixing_steps`` splits.

    The weight table has ``2 ** hash_bits`` rows. Each text is assigned by content hash to a split, and within it to a
    shard of about ``shard_tokens`` tokens, so the model does not depend on the input partitioning. A token is frequent
    if its relative frequency is at least ``1 / max_frequent_tokens``, which caps the number of such tokens at
    ``max_frequent_tokens``. This threshold only selects the lookup strategy and does not affect results.
    """

    hash_bits: int = 18
    mixing_steps: int = 3
    learning_rate: float = 1.0
    shard_tokens: int = 1 << 21
    max_frequent_tokens: int = 1 << 22


def fit_language_model(
    docs: DataFrame,
    text: str | Column = "text",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Build the vocabulary and train a language model on all rows.

    Null texts are treated as empty, and duplicate rows are not removed. Tokens with equal counts are assigned leaf ids
    in code-point order. If the input is empty, the model treats every token as unknown.
    """
    return _fit(
        docs.select(as_text(text).alias("text"), lit(True).alias("learned")), training
    )[0]


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text: str | Column = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per row.

    ``score`` is the log10 probability of the full, untruncated text under the model, and ``base_score`` is the same
    under an add-one smoothed unigram model. They are comparable because both models are distributions over the training
    vocabulary plus one unknown token. A null or empty text consists of just the end token. Rows are scored
    independently, so duplicates and null ids get no special handling. Output columns overwrite ``keep`` columns of the
    same name. Empty input produces empty output.
    """
    configure_python_workers(docs.sparkSession)
    input_df = docs.select(
        struct(*map(quoted, keep)).alias("row"), as_text(text).alias("text")
    )
    return _score(_encode(input_df, model.vocabulary), model)


def fit_and_score(
    docs: DataFrame,
    is_training_row: Column,
    text: str | Column = "text",
    keep: Sequence[str] = ("doc_id",),
    training: TrainingConfig = TrainingConfig(),
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows matching ``is_training_row`` and score all rows, encoding each text only once.

    See ``fit_language_model`` and ``score_texts`` for details.
    """
    input_df = docs.select(
        struct(*map(quoted, keep)).alias("row"),
        as_text(text).alias("text"),
        is_training_row.alias("learned"),
    )
    model, encoded_df = _fit(input_df, training)
    return model, _score(encoded_df, model)


def _fit(df: DataFrame, training: TrainingConfig) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``learned`` is true, and return the model and all rows encoded with its vocabulary."""
    configure_python_workers(df.sparkSession)
    count_col = col("count")
    counts_df = _rank_tokens_by_count(df.where("learned").select("text"))
    count_histogram = np.array(
        sorted(counts_df.groupBy(count_col).agg(count("*")).collect(), reverse=True),
        np.int64,
    )
    frequencies, bucket_sizes = count_histogram.reshape(-1, 2).T
    total_tokens = int(frequencies @ bucket_sizes)
    tree = maxent.build_class_tree(frequencies, bucket_sizes)
    frequent_df = counts_df.where(
        count_col >= total_tokens / training.max_frequent_tokens
    ).drop("count")
    frequent_df = frequent_df.where(octet_length("token") <= MAX_FREQUENT_TOKEN_BYTES)
    vocabulary = Vocabulary(
        counts_df.drop("count"), frequent_df.toArrow().combine_chunks()
    )

    encoded_df = _encode(df.withColumn("lot", xxhash64("text")), vocabulary)
    num_shards = total_tokens // (training.mixing_steps * training.shard_tokens) + 1
    weights = np.zeros((1 << training.hash_bits, maxent.BRANCHES), np.float32)
    for step in range(training.mixing_steps):
        split_df = encoded_df.where(
            col("learned") & (pmod("lot", training.mixing_steps) == step)
        )
        split_df = split_df.repartitionById(
            num_shards, pmod(xxhash64("lot"), num_shards).cast("int")
        ).sortWithinPartitions("lot")
        learning_rate = training.learning_rate / math.sqrt(step + 1)
        weights = weights + _average_weight_updates(
            split_df.select("leaves", "found"), tree, weights, learning_rate
        )
    return (
        LanguageModel(
            vocabulary, total_tokens, int(bucket_sizes.sum()), Predictor(tree, weights)
        ),
        encoded_df,
    )


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    predictor_bc = encoded_df.sparkSession.sparkContext.broadcast(model.predictor)

    @arrow_udf("n_tokens long, n_known long, smoothed double, model double")
    def compute_sums(leaves: pa.Array, infrequent_leaves: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_score_sums(*chunk, predictor_bc.value)
                for chunk in _decode(leaves, infrequent_leaves)
            ]
        )

    sums_df = encoded_df.select("row", compute_sums("leaves", "found").alias("sums"))
    n_tokens = col("n_tokens")
    score = col("model")
    log_normalizer = math.log10(model.train_tokens + model.distinct_tokens + 1)
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": col("n_known"),
        "base_score": col("smoothed") - n_tokens * log_normalizer,
        "score": score,
        "perplexity": F.pow(10.0, -score / n_tokens),
    }
    return unpack_row(
        materialize(sums_df.select("row", "sums.*"), "text-sums"), output_columns
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. An appended space yields the end token, an empty string."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(with_trailing_space(pc.ascii_lower(texts)))
    )
    return tokens.flatten().cast(pa.string()), tokens.offsets.to_numpy().astype(
        np.int64
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], COUNT_CHUNK_BYTES):
            yield pa.record_batch(
                pc.value_counts(_tokenize(batch["text"][chunk])[0]).flatten(),
                ["token", "count"],
            )


def _rank_tokens_by_count(texts_df: DataFrame) -> DataFrame:
    """Return each ``token`` with its ``count`` and ``leaf``, its zero-based rank by descending count."""
    counts_df = texts_df.mapInArrow(_count_tokens, "token string, count long")
    counts_df = (
        counts_df.groupBy("token")
        .agg(F.sum("count").alias("count"))
        .sort(desc("count"), "token")
    )
    counts_df = materialize(
        counts_df.withColumn("place", monotonically_increasing_id()), "token-counts"
    )
    partition_id = shiftright("place", ROW_BITS).cast("int")
    partition_sizes = dict(counts_df.groupBy(partition_id).count().collect())
    partition_offsets = lit(
        lengths_to_offsets(
            [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
        )
    )
    return counts_df.select(
        "token",
        "count",
        (partition_offsets[partition_id] + col("place") % (1 << ROW_BITS)).alias(
            "leaf"
        ),
    )


def _encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``row_id`` and leaf ids: ``leaves`` from the broadcast lookup and ``found`` from a join."""
    frequent_bc = df.sparkSession.sparkContext.broadcast(vocabulary.frequent)

    @arrow_udf("leaves binary, infrequent array<string>")
    def lookup_leaves(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _lookup_frequent_leaves(texts[chunk], frequent_bc.value)
                for chunk in iter_chunk_slices(texts, LOOKUP_CHUNK_BYTES)
            ]
        )

    df = df.withColumns(
        {"row_id": monotonically_increasing_id(), "text": lookup_leaves("text")}
    )
    df = materialize(df.select("*", "text.*").drop("text"), "frequent-leaves")
    infrequent_df = df.select("row_id", posexplode("infrequent").alias("gap", "token"))
    # The join spreads a text's tokens across partitions, so partial aggregation before the shuffle would not help.
    matched_df = lookup_join(
        infrequent_df, vocabulary.leaves.hint("shuffle_hash"), "token"
    ).repartition("row_id")
    matched_df = matched_df.groupBy("row_id").agg(
        collect_list(struct("gap", "leaf")).alias("found")
    )
    return df.drop("infrequent").join(
        materialize(matched_df, "infrequent-leaves").hint("merge"), "row_id", "left"
    )


def _lookup_frequent_leaves(
    texts: pa.Array, frequent_table: pa.Table
) -> pa.StructArray:
    """Return each text's leaf ids, with ``UNKNOWN`` placeholders for infrequent tokens, and a list of those tokens."""
    tokens, offsets = _tokenize(texts)
    leaves = (
        frequent_table["leaf"]
        .take(pc.index_in(tokens, frequent_table["token"]))
        .fill_null(maxent.UNKNOWN)
        .to_numpy()
    )
    is_infrequent = leaves == maxent.UNKNOWN
    encoded = {
        "leaves": binary_array(leaves.astype("<i4").view(np.uint8), 4 * offsets),
        "infrequent": list_array(
            tokens.filter(is_infrequent),
            lengths_to_offsets(segment_sums(is_infrequent, offsets, np.int64)),
        ),
    }
    return pa.record_batch(encoded).to_struct_array()


def _decode(
    leaves: pa.Array, infrequent_leaves: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the merged frequent and infrequent leaf ids and the per-text offsets for each chunk of texts."""
    for chunk in iter_chunk_slices(leaves):
        data, offsets = to_byte_buffer(leaves[chunk])
        leaf_ids = data.view("<i4").astype(np.int64)
        offsets = offsets // 4
        gap_indices = np.flatnonzero(leaf_ids == maxent.UNKNOWN)
        matches = infrequent_leaves[chunk].flatten()
        gap_offsets = np.searchsorted(gap_indices, offsets[:-1]).repeat(
            infrequent_leaves[chunk].value_lengths().fill_null(0).to_numpy()
        )
        leaf_ids[gap_indices[gap_offsets + matches.field("gap").to_numpy()]] = (
            matches.field("leaf").to_numpy()
        )
        yield leaf_ids, offsets


def _iter_batches(
    tree: maxent.ClassTree,
    leaves: np.ndarray,
    offsets: np.ndarray,
    num_weight_rows: int,
) -> Iterator[maxent.PathBatch]:
    features = maxent.hash_context_features(leaves, offsets)
    for start in range(0, len(leaves), BATCH_TOKENS):
        batch_slice = slice(start, start + BATCH_TOKENS)
        yield maxent.choices(
            tree, features[:, batch_slice], leaves[batch_slice], num_weight_rows
        )


def _average_weight_updates(
    encoded_df: DataFrame,
    tree: maxent.ClassTree,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition independently and average the updates to each weight row, weighted by usage count."""
    weights_bc = encoded_df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Batches) -> np.ndarray:
        local_weights = weights_bc.value.copy()
        usage_counts = np.zeros(len(weights_bc.value), np.int64)
        for batch in batches:
            for leaves, offsets in _decode(batch["leaves"], batch["found"]):
                for path_batch in _iter_batches(
                    tree, leaves, offsets, len(local_weights)
                ):
                    updated_rows, counts = maxent.gradient_ascent_step(
                        local_weights, tree.priors, path_batch, learning_rate
                    )
                    usage_counts[updated_rows] += counts
        deltas = np.rint((local_weights - weights_bc.value) / WEIGHT_UNIT).astype(
            np.int32
        )
        return (
            np.pad(deltas, [(0, 0), (0, 1)], constant_values=1) * usage_counts[:, None]
        )

    sums = sum_over_partitions(
        encoded_df, train_partition, (len(weights), maxent.BRANCHES + 1), np.int64
    )
    weights_bc.destroy()
    return (sums[:, :-1] / np.maximum(sums[:, -1:], 1) * WEIGHT_UNIT).astype(np.float32)


def _compute_score_sums(
    leaves: np.ndarray, offsets: np.ndarray, predictor: Predictor
) -> pa.StructArray:
    tree, weights = predictor.tree, predictor.weights
    batches = _iter_batches(tree, leaves, offsets, len(weights))
    scores = np.concatenate(
        [maxent.log10_probabilities(weights, tree, batch) for batch in batches]
    )
    sums = {
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(leaves != maxent.UNKNOWN, offsets, np.int64),
        "smoothed": segment_sums(np.log10(tree.counts_of(leaves) + 1), offsets),
        "model": segment_sums(scores, offsets),
    }
    return pa.record_batch(sums).to_struct_array()
