"""Compute exact token counts without materializing tokens, by compiling the tokenizer into finite-state transducers.

Spark splits each text on the tokenizer's added tokens. Each task then concatenates a batch of segments, pre-tokenizes
them with one transducer and counts tokens with another, both using the prefix scan in ``transducers``. No shuffle is
required.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, octet_length, size, split

from branchtally.llm.arrays import (
    iter_chunk_slices,
    to_code_points,
    lengths_to_offsets,
    segment_sums,
    to_byte_buffer,
)
from branchtally.llm.corpus import (
    pack_row,
    configure_python_workers,
    as_text,
    unpack_row,
)
from branchtally.llm.token_machines import BEFORE, HERE, PreTokenizer, TokenCounter
from branchtally.llm.transducers import transduce

MAX_TOKENIZER_BYTES = 32 << 20
SLICE_BYTES = 2_000_000


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add each text's UTF-8 size (``n_bytes``) and token count (``n_tokens``), matching the ``tokenizers`` library.

    Special tokens are not inserted, but one that appears literally in the text counts as one token. No truncation or
    padding is applied. The file must define a byte-level BPE tokenizer without a normalizer; any other type raises
    ``ValueError``.

    Null text is treated as empty and has zero tokens, and texts of any length are counted in full. Tied merges are
    applied leftmost first. All rows are preserved, including duplicates and rows without an ID. Input columns are
    preserved unless they share a name with an output column. Empty input returns an empty result.
    """
    merges, added_tokens = _read_tokenizer(Path(tokenizer_file))
    configure_python_workers(docs.sparkSession)
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(merges)

    def count_batch(segments: pa.Array) -> pa.Array:
        texts = segments.flatten()
        counts = [
            count_segments(texts[chunk], *_compiled(broadcast_merges.value))
            for chunk in iter_chunk_slices(texts, SLICE_BYTES)
        ]
        return pa.array(
            segment_sums(
                np.concatenate(counts),
                lengths_to_offsets(segments.value_lengths().to_numpy()),
                np.int64,
            )
        )

    text = col("text")
    added_token_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    segmented = docs.select(pack_row(docs), as_text().alias("text")).select(
        "row",
        octet_length(text).cast("long").alias("size"),
        (split(text, added_token_pattern) if added_tokens else array(text)).alias(
            "segments"
        ),
    )
    token_count = arrow_udf(count_batch, "long")("segments") + size("segments") - 1
    return unpack_row(segmented, {"n_bytes": col("size"), "n_tokens": token_count})


def count_segments(
    texts: pa.Array, pre_tokenizer: PreTokenizer, counter: TokenCounter
) -> np.ndarray:
    """Return the token count of each text. Texts must be non-null and contain no added tokens."""
    data, offsets = to_byte_buffer(texts)
    is_char_start = data & 0xC0 != 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    boundary_flags = transduce(
        pre_tokenizer,
        pre_tokenizer.symbols(to_code_points(texts), is_boundary[:-1][is_char_start]),
    )
    is_pretoken_start = boundary_flags & HERE > 0
    is_pretoken_start[:-1] |= boundary_flags[1:] & BEFORE > 0
    is_boundary[:-1][is_char_start] = is_pretoken_start
    return segment_sums(
        transduce(counter, 2 * data.astype(np.uint16) + is_boundary[1:]),
        offsets,
        np.int64,
    )


@lru_cache(maxsize=1)
def _compiled(merges: str) -> tuple[PreTokenizer, TokenCounter]:
    """Build the transducers, cached per Python worker so their lazily compiled state is reused across tasks."""
    return PreTokenizer(), TokenCounter(
        [tuple(line.split(" ")) for line in merges.split("\n") if line]
    )


def _read_tokenizer(path: Path) -> tuple[str, list[str]]:
    """Validate a tokenizer file and return its newline-delimited merge rules and its added tokens."""
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "is not a plain BPE": model.get("type") != "BPE"
        or any(map(model.get, unsupported_options)),
        "lacks some bytes": sum(len(token) == 1 for token in model["vocab"]) < 256,
        "normalises": config["normalizer"],
        "has a split of its own": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "adds a leading space": pre_tokenizer.get("add_prefix_space"),
        "has added tokens with a context": any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in added_tokens
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"{path} cannot be compiled: it {' and '.join(errors)}")
    merges = (
        merge if isinstance(merge, str) else " ".join(merge)
        for merge in model["merges"]
    )
    return "\n".join(merges), [token["content"] for token in added_tokens]
