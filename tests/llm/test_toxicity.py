import math
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.llm.queries import toxicity_scores
from branchtally.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.corpora import documents, generate_text, read_sample_rows
from tests.tables import create_df, collect_sorted_rows


def find_max_scoring_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        find_max_scoring_segments(scores, start, a)
        + [(a, b - 1, total)]
        + find_max_scoring_segments(scores, b, end)
        if total > 0
        else []
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positions = [pos for pos, score in enumerate(scores) if score > 0]
    assert maximal_segments(
        positions, [scores[pos] for pos in positions], -2
    ) == find_max_scoring_segments(scores, 0, len(scores))


def test_detects_passages_at_any_offset_and_ignores_duplicate_training_examples(
    spark, draw
):
    examples = {
        n: generate_text(draw, 40)
        + " blorg " * (n % 10 == 0)
        + " "
        + generate_text(draw, 40)
        for n in range(400)
    }
    examples |= {n: "innocent bystander says blorg" for n in range(1000, 3000, 10)}
    labels = [(n, int(n % 10 == 0)) for n in examples] + [
        (None, 1),
        (1, None),
        (0, 0),
        (99_999, 1),
    ]
    model = fit_toxicity(
        documents(spark, examples), create_df(spark, "doc_id long, toxic int", labels)
    )

    long_text = f"É Blorg ka BLORG, {generate_text(draw, 200_000)} blorg blorg blorg"
    rows = [
        (1, None),
        (2, ""),
        (None, "innocent bystander says"),
        (4, long_text),
        (4, long_text),
    ]
    scored = score_toxicity(documents(spark, rows), model).sort("doc_id").collect()
    assert [row.score >= 0.7 for row in scored] == [False] * 3 + [True] * 2
    assert len({row.score for row in scored[:3]}) == 1 and not any(
        row.passages for row in scored[:3]
    )
    assert [
        long_text[passage.start : passage.end] for passage in scored[3].passages
    ] == ["Blorg ka BLORG", "blorg blorg blorg"]
    assert scored[3] == scored[4] and scored[0].scan == "extra"


def test_log_odds_and_p_values_match_reference_implementation(spark, draw):
    def generate_words(num_toxic: int) -> list[str]:
        words = [f"w{draw.randrange(30)}" for _ in range(30)] + draw.choices(
            ["blorg", "snarf"], k=num_toxic
        )
        return draw.sample(words, len(words))

    examples = [(generate_words(3), 1) for _ in range(30)] + [
        (generate_words(i < 3), 0) for i in range(300)
    ]
    contexts = {
        (label, word, (None, *words, None)[words.index(word) :][:3])
        for words, label in examples
        for word in words
    }
    clean_counts, toxic_counts = (
        Counter(word for doc_label, word, _ in contexts if doc_label == label)
        for label in (0, 1)
    )
    totals = clean_counts.total() + 1, toxic_counts.total() + 1

    def log_odds(word: str, excluded_clean_count: int = 0) -> float:
        prior = 2 / sum(totals)
        return math.log(
            (toxic_counts[word] / totals[1] + prior)
            / (max(clean_counts[word] - excluded_clean_count, 0) / totals[0] + prior)
        )

    lexicon = [word for word in toxic_counts if log_odds(word) >= 2.5]
    oov_probs = [
        1 - sum(counts[word] for word in lexicon) / total
        for counts, total in zip((clean_counts, toxic_counts), totals)
    ]

    def score_segments(words: list[str], excluded_clean_count: int = 0) -> list[float]:
        word_log_odds = [log_odds(word, excluded_clean_count) for word in words]
        scores = [
            value if value >= 2.5 else math.log(oov_probs[1] / oov_probs[0])
            for value in word_log_odds
        ]
        return [
            score for _, _, score in find_max_scoring_segments(scores, 0, len(words))
        ]

    clean_excess_scores = [
        score - 2.5
        for words, label in examples
        if not label
        for score in score_segments(words, 1)
    ]
    rate = (len(clean_excess_scores) + 1) / (
        sum(len(words) for words, label in examples if not label) + 1
    )
    decay = (len(clean_excess_scores) + 1) / (sum(clean_excess_scores) + 1)

    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [(n, label) for n, (_, label) in enumerate(examples)],
    )
    model = fit_toxicity(
        documents(
            spark, [(n, " ".join(words)) for n, (words, _) in enumerate(examples)]
        ),
        labels_df,
    )
    held_out_texts = [generate_words(num_toxic) for num_toxic in range(4)]
    scored_df = score_toxicity(
        documents(spark, list(enumerate(map(" ".join, held_out_texts)))),
        model,
        significance=1,
    )
    rows = scored_df.sort("doc_id").collect()
    for words, row in zip(held_out_texts, rows):
        p_values = [
            -math.expm1(-rate * len(words) * math.exp(-decay * (score - 2.5)))
            for score in score_segments(words)
        ]
        assert [passage.log_odds for passage in row.passages] == pytest.approx(
            score_segments(words)
        )
        assert [passage.p_value for passage in row.passages] == pytest.approx(p_values)
    assert (
        sorted(lexicon) == ["blorg", "snarf"]
        and rows[0].score < rows[1].score < rows[2].score
    )


def test_held_out_labels_do_not_leak_into_scores(spark, draw, tmp_path):
    texts = {
        n: generate_text(draw, 20)
        + " blorg " * (n % 10 == 0)
        + " "
        + generate_text(draw, 20)
        for n in range(300)
    }
    results = []
    for flipped in (False, True):
        labels = [
            (n, int((n % 10 == 0) ^ (flipped and zlib.crc32(b"%d" % n) % 3 == 1)))
            for n in texts
        ]
        documents(spark, texts).write.parquet(f"{tmp_path}/{flipped}/documents.parquet")
        create_df(spark, "doc_id long, toxic int", labels).write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        results.append(
            collect_sorted_rows(
                toxicity_scores(spark, f"{tmp_path}/{flipped}"),
                "doc_id",
                "held_out",
                "score",
            )
        )
    assert (
        results[0] == results[1]
        and len({score for _, held_out, score in results[0] if held_out}) > 1
    )


def test_empty_tables(spark):
    model = fit_toxicity(
        documents(spark, []), create_df(spark, "doc_id long, toxic int", [])
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert collect_sorted_rows(
        score_toxicity(documents(spark, {1: "ka"}), model), "score"
    ) == [(0.5,)]


def test_held_out_precision_and_recall(spark, sample_root):
    labels = dict(read_sample_rows(sample_root / "sf0.1", "labels", "doc_id", "toxic"))
    scored = collect_sorted_rows(
        toxicity_scores(spark, str(sample_root / "sf0.1")).where("held_out"),
        "doc_id",
        "predicted",
    )
    pairs = [
        (predicted, labels[doc_id]) for doc_id, predicted in scored if doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.95
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.8


def test_oversized_lexicon_is_refit_on_fewer_examples_without_truncation(spark):
    texts = {
        doc_id: " ".join(
            f"d{doc_id}w{word}" for word in range(10 if doc_id % 2 else 900)
        )
        for doc_id in range(40)
    }
    docs_df = documents(spark, texts)
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(doc_id, doc_id % 2) for doc_id in texts]
    )
    capped_model = fit_toxicity(docs_df, labels_df, max_lexicon_words=199)
    sampled_model = fit_toxicity(docs_df, labels_df, max_examples=20)
    assert 0 < len(capped_model.lexicon.words) < 200
    assert capped_model.lexicon.words.tolist() == sampled_model.lexicon.words.tolist()
    assert (capped_model.intercept, capped_model.slope) == pytest.approx(
        (sampled_model.intercept, sampled_model.slope)
    )
