"""Detect toxic passages as maximal scoring segments of per-word log-odds.

Each word is scored by its log-odds of toxic versus clean usage, with an informative Dirichlet prior based on the corpus
(Monroe, Colaresi and Quinn, 2008). Words without high log-odds share a slightly negative default score. A single linear
scan finds every maximal segment (Ruzzo and Tompa, 1999). In a clean text of ``n`` words, the number of segments scoring
at least ``s`` is approximately Poisson with mean ``K * n * exp(-lambda * s)`` (Karlin and Altschul, 1990), which gives
each passage a p-value adjusted for text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
    xxhash64,
)

from branchtally.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunk_slices,
    find_sorted_indices,
    mix64,
    offsets_to_segment_ids,
)
from branchtally.llm.corpus import (
    Batches,
    pack_row,
    configure_python_workers,
    materialize,
    as_text,
    unpack_row,
)
from branchtally.llm.words import HashedWords, split_words

_SEGMENT_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("log_odds", pa.float64())]
)
_SCAN_TYPE = pa.struct([("n_words", pa.int64()), ("segments", pa.list_(_SEGMENT_TYPE))])
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: int, end: int, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words that indicate toxicity, their positive log-odds, and the negative score for other words."""

    words: np.ndarray
    log_odds: np.ndarray
    drift: float


@dataclass(frozen=True)
class CleanTailDistribution:
    """Null distribution: clean text has ``rate * exp(-decay * (s - floor))`` segments per word scoring at least ``s``."""

    rate: float
    decay: float
    floor: float

    def log_p_value(self, score: Column, n_words: Column) -> Column:
        log_expected = log(self.rate * n_words) - self.decay * (score - self.floor)
        return when(log_expected < -30, log_expected).otherwise(
            log(-expm1(-exp(log_expected)))
        )

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the total surprisal (negative log p-value) of a text's segments."""
        surprisal = aggregate(
            scan.segments,
            lit(0.0),
            lambda acc, segment: acc - self.log_p_value(segment.log_odds, scan.n_words),
        )
        return log1p(surprisal)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    tail: CleanTailDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    prior_weight: float = 2.0,
    min_log_odds: float = 2.5,
    max_lexicon_words: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the full text of the ``docs`` that have a ``doc_id`` and a 0/1 ``toxic`` value in ``labels``.

    At most ``max_examples`` documents are sampled by id hash, which bounds the size of the broadcast labels. The
    lexicon takes 16 bytes per word and is counted before being collected. The sample is halved until the lexicon fits
    in ``max_lexicon_words``, so the model always includes every qualifying word from its training examples.

    ``prior_weight`` is the neutral pseudocount given to each word, and ``min_log_odds`` is the threshold for inclusion
    in the lexicon. Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. With no
    training examples, every text scores 0.5.
    """
    if max_lexicon_words < 1:
        raise ValueError("max_lexicon_words must be at least 1")
    configure_python_workers(docs.sparkSession)
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    sampled_labels = materialize(sampled_labels, "labels")
    examples = docs.select("doc_id", as_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    if not (
        lexicons := _fit_lexicons(
            examples, prior_weight, min_log_odds, max_lexicon_words
        )
    ):
        return fit_toxicity(
            docs,
            sampled_labels,
            sampled_labels.count() // 2,
            prior_weight,
            min_log_odds,
            max_lexicon_words,
        )
    lexicon, *leave_one_out_lexicons = lexicons
    # Scan each example with a leave-one-out lexicon so that the calibration generalizes to unseen texts.
    clean_scans, toxic_scans = (
        examples.where(col("toxic") == label).select(
            "doc_id", "toxic", _scan(docs, label_lexicon, col("text")).alias("scan")
        )
        for label, label_lexicon in zip((False, True), leave_one_out_lexicons)
    )
    scans = materialize(clean_scans.unionByName(toxic_scans), "example-scans")
    tail = _fit_tail(scans.where(~col("toxic")), min_log_odds)
    calibration = (
        scans.groupBy("doc_id", "toxic")
        .agg(F.max(tail.evidence(col("scan"))).alias("evidence"))
        .toArrow()
    )
    calibration = calibration.sort_by("doc_id")
    return ToxicityModel(
        lexicon,
        tail,
        *_fit_sigmoid(
            calibration["evidence"].to_numpy(), calibration["toxic"].to_numpy()
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str | Column = "text",
    significance: float = 0.05,
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``passages``, its statistically significant segments.

    Each passage has zero-based character offsets ``start`` and ``end``, ``log_odds``, and a ``p_value`` of at most
    ``significance``. Only the text is used, and it is never truncated. Null or empty text gets no passages and the
    minimum score. Rows are scored independently, so duplicate rows and null ids need no special handling. Input columns
    are preserved unless an output column has the same name. Ties between overlapping passages go to the shorter one.
    Empty input produces empty output.
    """
    configure_python_workers(docs.sparkSession)
    scanned = docs.select(
        pack_row(docs), _scan(docs, model.lexicon, as_text(text)).alias("scan")
    )
    scan = col("scan")
    scored_segments = transform(
        scan.segments,
        lambda segment: segment.withField(
            "p_value", exp(model.tail.log_p_value(segment.log_odds, scan.n_words))
        ),
    )
    score = 1 / (1 + exp(-model.intercept - model.slope * model.tail.evidence(scan)))
    return unpack_row(
        scanned,
        {
            "score": score,
            "passages": F.filter(
                scored_segments, lambda segment: segment.p_value <= significance
            ),
        },
    )


def maximal_segments(
    positions: list[int], scores: list[float], default_score: float
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time, as (first position, last position, score) tuples.

    The sequence is sparse: it has positive ``scores`` at the ascending ``positions`` and ``default_score`` everywhere
    else. Ties go to the shorter segments.
    """
    # Entries: (first position, last position, prefix sum before, prefix sum after, nearest entry that starts lower).
    stack: list[tuple[int, int, float, float, int]] = []
    positive_sum = 0.0
    for n_hits, (position, score) in enumerate(zip(positions, scores)):
        first, start_sum = position, positive_sum + (position - n_hits) * default_score
        end_sum, positive_sum = start_sum + score, positive_sum + score
        prev_index = len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_sum:
                break
            merge_index = prev_index
            first, _, start_sum, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((first, position, start_sum, end_sum, prev_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _extract_word_contexts(batches: Batches) -> Batches:
    """Yield the first occurrence of each word in each text, with a context hash of its adjacent words."""
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for chunk_slice in iter_chunk_slices(batch["text"]):
            words = split_words(batch["text"][chunk_slice])
            text_indices = offsets_to_segment_ids(words.offsets)
            is_same_text = text_indices[1:] == text_indices[:-1]
            contexts = np.zeros(len(text_indices), np.uint64)
            contexts[1:] += words.hashes[:-1] * is_same_text * GOLDEN_RATIO_64
            contexts[:-1] += words.hashes[1:] * is_same_text
            first_indices = np.unique(
                words.hashes + mix64(text_indices.view(np.uint64)), return_index=True
            )[1]
            yield pa.record_batch(
                {
                    "word": words.hashes[first_indices].view(np.int64),
                    "context": contexts[first_indices].astype(np.int32),
                    "toxic": labels[chunk_slice][text_indices[first_indices]],
                }
            )


def _fit_lexicons(
    examples: DataFrame, prior_weight: float, min_log_odds: float, max_words: int
) -> list[Lexicon]:
    """Fit the full lexicon and two leave-one-out variants, with each word's clean or toxic count reduced by one.

    Returns an empty list if ``max_words`` is exceeded. Occurrences are deduplicated by context, so a heavily duplicated
    text has the same weight as any other.
    """
    occurrences = (
        examples.select("text", "toxic")
        .mapInArrow(_extract_word_contexts, "word long, context int, toxic boolean")
        .distinct()
    )
    counts = occurrences.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    counts = materialize(counts, "word-uses")
    toxic_total, clean_total = (
        1 + (total or 0) for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )

    def compute_log_odds(toxic_count: Column, clean_count: Column) -> Column:
        prior = prior_weight / (toxic_total + clean_total)
        toxic_count = greatest(toxic_count, lit(0))
        clean_count = greatest(clean_count, lit(0))
        return log(toxic_count / toxic_total + prior) - log(
            clean_count / clean_total + prior
        )

    toxic_count = col("toxic")
    clean_count = col("clean")
    variants = {
        "all": compute_log_odds(toxic_count, clean_count),
        "less_clean": compute_log_odds(toxic_count, clean_count - 1),
    }
    variants["less_toxic"] = compute_log_odds(toxic_count - 1, clean_count)
    candidates = counts.withColumns(variants).where(col("less_clean") >= min_log_odds)
    if candidates.count() > max_words:
        return []
    candidates = candidates.toArrow().sort_by("word")
    columns = {name: candidates[name].to_numpy() for name in candidates.column_names}
    in_lexicon = columns["all"] >= min_log_odds
    toxic_oov_log_prob = np.log1p(-columns["toxic"][in_lexicon].sum() / toxic_total)
    clean_oov_log_prob = np.log1p(-columns["clean"][in_lexicon].sum() / clean_total)
    return [
        Lexicon(
            columns["word"][log_odds >= min_log_odds],
            log_odds[log_odds >= min_log_odds],
            float(toxic_oov_log_prob - clean_oov_log_prob),
        )
        for log_odds in map(columns.get, variants)
    ]


def _scan(df: DataFrame, lexicon: Lexicon, text: Column) -> Column:
    """Return a struct column with each text's word count and maximal segments."""
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(lexicon)

    @arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        scans = [
            result
            for chunk_slice in iter_chunk_slices(texts)
            for result in _scan_words(
                split_words(texts[chunk_slice]), broadcast_lexicon.value
            )
        ]
        return pa.array(scans, _SCAN_TYPE)

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in a downstream filter.
    return scan.asNondeterministic()(text)


def _scan_words(words: HashedWords, lexicon: Lexicon) -> Iterator[tuple[int, list]]:
    lexicon_indices = find_sorted_indices(lexicon.words, words.hashes.view(np.int64))
    hits = np.flatnonzero(lexicon_indices >= 0)
    for text_index, text_hits in enumerate(
        np.split(hits, np.searchsorted(hits, words.offsets[1:-1]))
    ):
        begin, end = words.offsets[text_index : text_index + 2].tolist()
        segments = []
        if len(text_hits):
            starts, ends = words.character_spans(text_index)
            word_segments = maximal_segments(
                (text_hits - begin).tolist(),
                lexicon.log_odds[lexicon_indices[text_hits]].tolist(),
                lexicon.drift,
            )
            segments = [
                (starts[first], ends[last], score)
                for first, last, score in word_segments
            ]
        yield end - begin, segments


def _fit_tail(clean_scans: DataFrame, threshold: float) -> CleanTailDistribution:
    """Fit a peaks-over-threshold model. A pseudo-observation with the theoretical decay of 1 keeps estimates finite."""
    excess = aggregate(
        "scan.segments",
        lit(0.0),
        lambda acc, segment: acc + segment.log_odds - threshold,
    )
    sums = clean_scans.agg(
        F.sum("scan.n_words"), F.sum(size("scan.segments")), F.sum(excess)
    ).first()
    n_words, n_segments, total_excess = (1 + (value or 0) for value in sums)
    return CleanTailDistribution(
        n_segments / n_words, n_segments / total_excess, threshold
    )


def _fit_sigmoid(
    evidence: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> list[float]:
    """Fit the intercept and slope of a logistic regression by Newton's method with step halving."""
    design_matrix = np.stack([np.ones(len(evidence)), evidence], axis=1)

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2_penalty / 2 * weights @ weights
        )

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - l2_penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights.tolist()
