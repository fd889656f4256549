"""Language identification by Bayesian fusion of text, markup and URL signals.

The posterior of a language is proportional to the product of

* the likelihood of the text under a naive Bayes model of hashed byte trigrams,
* fixed odds for the language declared in the markup and for the language of the URL's country-code TLD, and
* a per-host prior. Each row casts a soft vote, its posterior from the first two factors. Votes are smoothed
  hierarchically: host towards domain, domain towards TLD (``suffix``), and TLD towards the whole corpus.

The text likelihood dominates for long texts, while very short texts fall back on the markup, URL and host prior.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    btrim,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    when,
    zip_with,
)

from branchtally.llm.arrays import (
    iter_chunk_slices,
    matrix_to_lists,
    lengths_to_offsets,
    segment_sums,
)
from branchtally.llm.corpus import (
    Batches,
    pack_row,
    configure_python_workers,
    materialize,
    sum_over_partitions,
    as_text,
    unpack_row,
)
from branchtally.llm.words import fold
from branchtally.operators.joins import lookup_join

UNDETERMINED = "und"
TRIGRAM_BITS = 16
# Fractions of a text's trigrams attributed to noise (such as names and code) and to quotations.
NOISE_RATE = 0.05
QUOTED_RATE = 0.15
# Assumed fraction of novel trigrams in an unknown language. The rest come equally from all known languages.
NOVELTY = 0.5
DECLARED_ODDS = 20.0
SUFFIX_ODDS = 5.0
HOST_LEVELS = ("suffix", "domain", "host")

# Country-code TLDs with one predominant language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_LANGUAGE_ATTRIBUTE_PATTERN = (
    r"<(?:html\b[^<>]*?\blang|meta\b[^<>]*?content-language[^<>]*?\bcontent)"
)
_DECLARED_LANGUAGE_PATTERN = (
    rf"""(?i){_LANGUAGE_ATTRIBUTE_PATTERN}\s*=["'\s]*([a-z]{{2,3}})\b"""
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]+)?$"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of hashed trigrams per language. The last row models all unknown languages."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def extract_visible_text(html: str | Column) -> Column:
    """Strip tags, scripts, comments, navigation and footers from an HTML page."""
    return regexp_replace(as_text(html), _BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: str | Column) -> Column:
    """Return the language code (without region) from the ``html`` or ``meta`` tag, or an empty string if absent."""
    return regexp_extract(as_text(html), _DECLARED_LANGUAGE_PATTERN, 1)


def fit_profiles(
    labelled_df: DataFrame,
    text: str | Column = "text",
    label: str = "lang",
    max_languages: int = 200,
) -> LanguageProfiles:
    """Fit trigram profiles on the labelled texts. Raises ``ValueError`` for more than ``max_languages`` labels."""
    examples = labelled_df.select(
        as_text(text).alias("text"), lower(as_text(label)).alias("label")
    )
    examples = examples.where(~col("label").isin("", UNDETERMINED))
    languages = sorted(
        row.label for row in examples.select("label").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"{label} holds more than {max_languages} languages")
    shape = (len(languages) + 1, 1 << TRIGRAM_BITS)

    def count_trigrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            label_offsets = (
                pc.index_in(batch["label"], pa.array(languages)).to_numpy()
                << TRIGRAM_BITS
            )
            for chunk in iter_chunk_slices(batch["text"]):
                trigrams, offsets = _hash_trigrams(batch["text"][chunk])
                np.add.at(
                    counts.reshape(-1),
                    label_offsets[chunk].repeat(np.diff(offsets)) + trigrams,
                    1,
                )
        return counts

    counts = (
        sum_over_partitions(examples, count_trigrams, shape, np.int64) + 1 / shape[1]
    )
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    pooled = frequencies[: len(languages) or 1].mean(axis=0)
    probabilities = (
        (1 - NOISE_RATE - QUOTED_RATE) * frequencies
        + QUOTED_RATE * pooled
        + NOISE_RATE / shape[1]
    )
    probabilities[-1] = (1 - NOVELTY) * pooled + NOVELTY / shape[1]
    return LanguageProfiles(
        (*languages, UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    text: str | Column = "text",
    address: str | Column | None = None,
    declared: str | Column | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.65,
    smoothing: float = 8.0,
) -> DataFrame:
    """Add each row's most likely ``language``, its posterior probability as ``confidence``, and an ``accepted`` flag.

    ``address`` is a URL, hostname or source name. ``smoothing`` is the pseudo-count that each level of the host
    hierarchy gives to its parent's distribution. A row is accepted if its language is in ``wanted`` (by default, any
    known language) and its confidence is at least ``min_confidence``.

    Text that is null, has no letters or resembles no known language is labelled ``und`` and never accepted. A null
    declared language is ignored, and rows without an address are grouped under one host. Ties are broken
    alphabetically. Every row gets a result and a vote, including duplicates, and IDs are not used. Input columns are
    preserved unless a result column has the same name. Long texts are not truncated. Empty input produces empty output.
    """
    languages = profiles.languages
    host = btrim(
        regexp_extract(lower(_text_or_empty(address)), _HOST_PATTERN, 1), lit(".")
    )
    features_df = df.select(
        pack_row(df),
        host.alias("host"),
        lower(_text_or_empty(declared)).alias("declared"),
        _text_log_likelihoods(df, profiles, as_text(text)).alias("likelihoods"),
    )
    votes_df = _with_softmax(
        features_df,
        F.array(*(_combined_log_likelihood(*pair) for pair in enumerate(languages))),
        "vote",
    )
    votes_df = votes_df.select("row", "host", "vote")
    host_totals_df, corpus_votes = _aggregate_host_votes(votes_df, len(languages))

    prior = array_repeat(lit(1 / len(languages)), len(languages))
    for votes, row_count in [
        corpus_votes,
        *((col(f"{level}_votes"), col(f"{level}_rows")) for level in HOST_LEVELS),
    ]:
        prior = _smooth_vote_shares(votes, row_count, prior, smoothing)
    logits = zip_with(
        "vote",
        prior,
        lambda vote, prior_prob: log(greatest(vote, lit(1e-300))) + log(prior_prob),
    )
    scored_df = _with_softmax(
        lookup_join(votes_df, host_totals_df, "host", "left"), logits, "posterior"
    )

    has_letters = col("vote")[0].isNotNull()
    confidence = when(has_letters, array_max("posterior")).otherwise(0.0)
    top_language = get(
        lit(list(languages)),
        array_position("posterior", array_max("posterior")).cast("int") - 1,
    )
    language = when(has_letters, top_language).otherwise(UNDETERMINED)
    allowed_languages = [
        name for name in languages[:-1] if wanted is None or name in wanted
    ]
    accepted = language.isin(allowed_languages) & (confidence >= min_confidence)
    return unpack_row(
        scored_df,
        {"language": language, "confidence": confidence, "accepted": accepted},
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centered on each letter byte, and per-text offsets. Non-letters count as spaces."""
    folded, offsets, in_word = fold(texts)
    is_letter = in_word & (folded > ord("9"))
    letters = np.pad(folded * is_letter, 1).astype(np.uint32)
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[is_letter]
    hashes = codes * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_BITS
    return hashes.astype(np.intp), lengths_to_offsets(
        segment_sums(is_letter, offsets, np.int64)
    )


def _text_log_likelihoods(
    df: DataFrame, profiles: LanguageProfiles, text: Column
) -> Column:
    """Return the text's log likelihood per language, or null if it has no letters."""
    configure_python_workers(df.sparkSession)
    broadcast_profiles = df.sparkSession.sparkContext.broadcast(
        profiles.log_probabilities
    )

    @arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        chunk_results = []
        for chunk in iter_chunk_slices(texts):
            trigrams, offsets = _hash_trigrams(texts[chunk])
            # Each byte appears in three trigrams, so divide by three to avoid overcounting.
            sums = (
                np.stack(
                    [
                        segment_sums(profile[trigrams], offsets)
                        for profile in broadcast_profiles.value
                    ],
                    axis=1,
                )
                / 3
            )
            chunk_results.append(
                pc.if_else(np.diff(offsets) > 0, matrix_to_lists(sums), None)
            )
        return pa.concat_arrays(chunk_results)

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in a downstream filter.
    return likelihoods.asNondeterministic()(text)


def _text_or_empty(column: str | Column | None) -> Column:
    return lit("") if column is None else as_text(column)


def _combined_log_likelihood(index: int, language: str) -> Column:
    """Return the log likelihood of a row's text, declared language and TLD under one language, up to a constant."""
    tld_matches = substring_index("host", ".", -1).isin(
        *COUNTRY_TLDS_BY_LANGUAGE.get(language, ())
    ) & col("host").contains(".")
    return (
        col("likelihoods")[index]
        + (col("declared") == language).cast("int") * math.log(DECLARED_ODDS)
        + tld_matches.cast("int") * math.log(SUFFIX_ODDS)
    )


def _with_softmax(df: DataFrame, logits: Column, name: str) -> DataFrame:
    """Add a column with the softmax of ``logits``. Separate steps ensure the max and sum are computed once per row."""
    values = col(name)
    return (
        df.withColumn(name, logits)
        .withColumn(
            name,
            zip_with(
                values,
                _full_like(array_max(values), values),
                lambda x, max_logit: exp(x - max_logit),
            ),
        )
        .withColumn(
            name,
            zip_with(
                values,
                _full_like(_array_sum(values), values),
                lambda x, total: x / total,
            ),
        )
    )


def _full_like(fill_value: Column, array: Column) -> Column:
    return array_repeat(fill_value, size(array))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _aggregate_host_votes(
    votes_df: DataFrame, width: int
) -> tuple[DataFrame, tuple[Column, Column]]:
    """Return per-host vote totals and row counts for each of ``HOST_LEVELS``, plus the corpus totals as literals."""

    def build_sum_exprs(
        votes_column: str, row_count: Column, level: str
    ) -> list[Column]:
        totals = (
            coalesce(F.sum(col(votes_column)[index]), lit(0.0))
            for index in range(width)
        )
        return [
            F.array(*totals).alias(f"{level}_votes"),
            coalesce(F.sum(row_count), lit(0)).alias(f"{level}_rows"),
        ]

    hosts_df = (
        votes_df.where(col("vote")[0].isNotNull())
        .groupBy("host")
        .agg(*build_sum_exprs("vote", lit(1), "host"))
    )
    level_keys = {
        "domain": regexp_extract("host", _DOMAIN_PATTERN, 0),
        "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
    }
    totals_df = hosts_df = materialize(hosts_df.withColumns(level_keys), "host-votes")
    for level in level_keys:
        totals_df = lookup_join(
            totals_df,
            hosts_df.groupBy(level).agg(
                *build_sum_exprs("host_votes", col("host_rows"), level)
            ),
            level,
        )
    votes, row_count = hosts_df.agg(
        *build_sum_exprs("host_votes", col("host_rows"), "corpus")
    ).first()
    return materialize(totals_df.drop(*level_keys), "host-tallies"), (
        lit(votes),
        lit(row_count),
    )


def _smooth_vote_shares(
    votes: Column, row_count: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return a level's leave-one-out vote distribution, smoothed towards the parent level's distribution."""
    other_votes = zip_with(
        votes, "vote", lambda total, row_vote: greatest(total - row_vote, lit(0.0))
    )
    total_weight = greatest(row_count - 1, lit(0)) + smoothing
    return zip_with(
        other_votes,
        parent_prior,
        lambda count, prior_prob: (count + smoothing * prior_prob) / total_weight,
    )
