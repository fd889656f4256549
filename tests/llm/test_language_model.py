import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from branchtally.llm import maxent
from branchtally.llm.language_model import (
    TrainingConfig,
    fit_and_score,
    fit_language_model,
    score_texts,
)
from branchtally.llm.queries import language_model_scores
from tests.llm.corpora import documents, generate_text, read_sample_rows
from tests.tables import sort_rows, collect_sorted_rows


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(
    rows: list[tuple], train_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    doc_token_freqs = [
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text in rows
    ]
    scores = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / denominator) for n in freqs),
        )
        for doc_id, freqs in doc_token_freqs
    ]
    return [(*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in sort_rows(scores)]


def test_counts_are_exact_for_edge_case_rows_and_rare_tokens(spark, draw):
    train_texts = [
        generate_text(draw, 300),
        None,
        "",
        "A\x0bb\x0c É é x \x1c " + "z" * 99,
        " ka\r\n",
        " ka\r\n",
    ]
    corpus_df = documents(spark, list(enumerate(train_texts)))
    model = fit_language_model(
        corpus_df,
        training=TrainingConfig(hash_bits=8, mixing_steps=1, max_frequent_tokens=60),
    )
    rows = [
        *enumerate(train_texts),
        (None, "Ka unseen"),
        (9, " \t"),
        (9, " \t"),
        (10, generate_text(draw, 100_000)),
    ]
    scored_df = score_texts(
        documents(spark, rows), model, keep=["doc_id", "n_tokens", "sums"]
    )
    assert collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score"
    ) == reference_unigram_scores(rows, train_texts)


def test_model_is_normalized_and_learns_skip_grams(spark, draw):
    vocabulary = [f"w{i}" for i in range(4000)]
    phrases = [
        f"{first} {draw.choice(vocabulary)} {third}"
        for first, third in [("a", "b"), ("c", "d")] * 40_000
    ]
    train_texts = [*vocabulary, *phrases]
    model = fit_language_model(
        documents(spark, list(enumerate(train_texts))),
        training=TrainingConfig(16, shard_tokens=60_000),
    )

    def compute_scores(*texts: str) -> list[float]:
        scored_df = score_texts(documents(spark, list(enumerate(texts))), model)
        return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]

    seen_score, unseen_score = compute_scores("a ? b", "a ? d")
    assert seen_score > unseen_score + 0.5

    # With zero weights, a one-word text has probability P(word) * P(EOS), and the empty text has P(EOS).
    model.predictor.weights[:] = 0
    eos_prob, *one_word_probs = (
        10**score for score in compute_scores("", *vocabulary, *"abcd?")
    )
    assert eos_prob + sum(one_word_probs) / eos_prob == pytest.approx(1, abs=1e-4)


def test_learns_rare_bigrams_with_broadcast_or_join_lookup(spark, draw):
    common_words = [f"w{i}" for i in range(4000)]
    train_texts = [
        " ".join(draw.sample(common_words, len(common_words))) for _ in range(41)
    ] + ["rare1 rare2", "rare3 rare4"] * 40
    corpus_df = documents(spark, list(enumerate(train_texts))).coalesce(1)
    eval_df = documents(
        spark,
        list(enumerate(["rare1 rare2", "rare3 rare4", "rare1 rare4", "rare3 rare2"])),
    )
    configs = (
        TrainingConfig(mixing_steps=1, max_frequent_tokens=limit)
        for limit in (1 << 22, 1)
    )
    models = (fit_language_model(corpus_df, training=config) for config in configs)
    broadcast_scores, join_scores = (
        [
            score
            for _, score in collect_sorted_rows(
                score_texts(eval_df, model), "doc_id", "score"
            )
        ]
        for model in models
    )
    assert min(broadcast_scores[:2]) > max(broadcast_scores[2:]) + 0.3
    assert join_scores == broadcast_scores


def test_fit_and_score_matches_separate_steps_regardless_of_partitioning(spark, draw):
    corpus_df = documents(
        spark, {doc_id: generate_text(draw, 50) for doc_id in range(300)}
    )
    is_train = col("doc_id") % 7 != 2
    config = TrainingConfig(hash_bits=12, mixing_steps=2, shard_tokens=3000)
    _, single_pass_df = fit_and_score(
        corpus_df.repartition(16), is_train, training=config
    )
    two_pass_df = score_texts(
        corpus_df,
        fit_language_model(corpus_df.where(is_train).coalesce(1), training=config),
    )
    assert collect_sorted_rows(single_pass_df) == collect_sorted_rows(two_pass_df)


def test_gradient_step_matches_reference_loop():
    tree = maxent.build_class_tree(np.array([9, 3, 1]), np.array([2, 20, 100]))
    rng = np.random.default_rng(5)
    leaves = rng.integers(0, 122, 300)
    weights = rng.normal(size=(64, maxent.BRANCHES)).astype(np.float32)
    batch = maxent.choices(
        tree,
        maxent.hash_context_features(leaves, np.array([0, 100, 300])),
        leaves,
        len(weights),
    )
    gradient = np.zeros(weights.shape)
    update_counts = np.zeros((len(weights), 1))
    for prior_row, branch, weight_rows in zip(
        batch.prior_rows, batch.branches, batch.weight_rows.T
    ):
        exp_logits = np.exp(tree.priors[prior_row] + weights[weight_rows].sum(axis=0))
        for row in weight_rows:
            gradient[row] += (
                np.eye(maxent.BRANCHES)[branch] - exp_logits / exp_logits.sum()
            )
            update_counts[row] += 1
    expected = weights + 0.5 * gradient / (update_counts + maxent.DAMPING)
    maxent.gradient_ascent_step(weights, tree.priors, batch, 0.5)
    assert np.allclose(weights, expected, atol=1e-4)


@pytest.mark.parametrize("more_words", [0, 298_582, 298_583, 298_646, 400_000])
def test_leaf_probabilities_match_priors_and_sum_to_one(more_words):
    counts = np.array([900, 7, 2, 1])
    sizes = np.array([1, 10, 1000 + more_words // 10 * 9, 0])
    sizes[-1] = 1011 + more_words - sizes.sum()
    tree = maxent.build_class_tree(counts[sizes > 0], sizes[sizes > 0])
    leaves = np.arange(maxent.UNKNOWN, sizes.sum())
    batch = maxent.choices(tree, np.zeros((1, len(leaves)), np.int64), leaves, 1024)
    weights = (
        np.random.default_rng(7).normal(size=(1024, maxent.BRANCHES)).astype(np.float32)
    )
    leaf_counts = np.append(sizes[-1] + 1, counts.repeat(sizes))
    assert np.allclose(
        10 ** maxent.log10_probabilities(0 * weights, tree, batch) * leaf_counts.sum(),
        leaf_counts,
        rtol=1e-4,
    )
    assert (
        10 ** maxent.log10_probabilities(weights, tree, batch)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_empty_tables(spark):
    model = fit_language_model(
        documents(spark, []), training=TrainingConfig(hash_bits=8, mixing_steps=1)
    )
    assert score_texts(documents(spark, []), model).isEmpty()
    assert collect_sorted_rows(score_texts(documents(spark, {1: "ka"}), model)) == [
        (1, 2, 0, 0, 0, 1)
    ]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored_rows = language_model_scores(spark, sample_dir).sort("doc_id").collect()
    assert [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ] == reference_unigram_scores(rows, train_texts)
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )
    beats_baseline = [row.score > row.base_score for row in scored_rows if row.held_out]
    assert sum(beats_baseline) / len(beats_baseline) > 0.95
