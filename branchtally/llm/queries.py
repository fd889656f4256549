"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    flatten,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
)

from branchtally.clock import EPOCH
from branchtally.llm import warc
from branchtally.llm.decontamination import flag_contamination
from branchtally.llm.infilling import fill_in_middle, restore_text
from branchtally.llm.language import (
    extract_declared_language,
    fit_profiles,
    identify_languages,
    extract_visible_text,
)
from branchtally.llm.language_model import fit_and_score
from branchtally.llm.lines import remove_repeated_lines
from branchtally.llm.near_duplicates import group_near_duplicates
from branchtally.llm.neighbours import (
    build_index,
    nearest_neighbours,
    filter_valid_vectors,
)
from branchtally.llm.repeats import remove_repeated_strings
from branchtally.llm.spelling import group_spelling_variants, word_occurrences
from branchtally.llm.token_counts import count_tokens
from branchtally.llm.toxicity import fit_toxicity, score_toxicity
from branchtally.operators.frames import union_by_name
from branchtally.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.7
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
MIN_VARIANT_LETTERS = 7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and page, using profiles fitted on the documents' ``lang`` labels.

    Each row has either a ``doc_id`` or a ``page_id``. Pages use their markup and URL as additional signals. Documents
    use only their source, which is treated as the host.
    """
    documents = read_table(spark, folder, "documents")
    pages = read_table(spark, folder, "pages").select(
        "page_id",
        extract_visible_text("html").alias("text"),
        col("url").alias("source"),
        extract_declared_language("html").alias("declared"),
    )
    texts = union_by_name([documents.select("doc_id", "text", "source"), pages])
    predictions = identify_languages(
        texts, fit_profiles(documents), address="source", declared="declared"
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. One third of the labels are held out."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(3, 1)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line."""
    cleaned = remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_exact", "n_near", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = sort_array(array_distinct(flatten("passages.item_ids")))
    return flagged.select(
        "doc_id", "contaminated", item_ids.alias("item_ids"), "passages", "mentions"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a corpus language model. One seventh of documents are held out."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(7, 2)
    model, scores = fit_and_score(documents, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes repeated from earlier documents, and return counts and a hash of what remains."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_strings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, captured_at: datetime = EPOCH
) -> DataFrame:
    """Write all pages to a WARC archive in scratch space, then read it back and return its records."""
    archive_path = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive_path, captured_at)
    return warc.resolve_revisits(warc.read_archive(spark, archive_path)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "file",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100. ``score`` is Euclidean distance."""
    vectors = filter_valid_vectors(read_table(spark, folder, "embeddings"))
    neighbours = nearest_neighbours(
        build_index(vectors, k=10), vectors.where("id % 100 = 0")
    )
    return neighbours.withColumnRenamed("distance", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the document to keep."""
    return group_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "keep"
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each repeated word of seven or more letters to the much more frequent word it may be a misspelling of."""
    occurrences = word_occurrences(
        read_table(spark, folder, "documents"), MIN_VARIANT_LETTERS
    )
    return group_spelling_variants(occurrences, MIN_VARIANT_LETTERS)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the training example and the restored text."""
    return fill_in_middle(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("example", 256).alias("output_sha256"),
        sha2(restore_text(col("example"), col("form")), 256).alias("restored_sha256"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those over the 1024-token context limit."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER_FILE
    )
    token_counts = count_tokens(
        read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, using a split other engines can reproduce. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
