"""Generate fill-in-the-middle (FIM) examples (Bavarian et al., 2022) using a per-row regular expression.

The units in each text are counted, and two split points are sampled from a hash of the document ID. A per-row pattern
then uses counted quantifiers to capture the prefix, middle and suffix. The quantifiers are possessive, so matching is
a single forward pass with no backtracking stack, regardless of text length. No shuffle or Python UDF is needed.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from branchtally.llm.corpus import pack_row, as_text, unpack_row

# Unit patterns that cover any text without gaps: a word with its leading ASCII whitespace, or a single code point.
WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
CHARACTER_PATTERN = r"(?s:.)"

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Sentinels:
    """Tokens marking the start of each segment. None may contain or overlap another, so parsing is unambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        if is_nested or any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        ):
            raise ValueError(f"the sentinels {tokens} hold or overlap each other")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    rate: int = 50,
    spm_rate: int = 80,
    unit: str = WORD_PATTERN,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add the training ``example`` for each text, with its ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the texts are split at two unit boundaries. Of those, ``spm_rate`` percent are formatted as
    suffix, prefix, middle (``spm``) and the rest as prefix, suffix, middle (``psm``), with a sentinel before each
    segment. All other texts stay ``plain``, with null lengths. ``unit`` must be a regex without capturing groups whose
    matches cover any text. Sampling depends only on ``seed`` and ``doc_id``, so task retries produce the same examples.

    Null text is treated as empty. A text stays plain if it is empty, contains a sentinel or has a null ``doc_id``. Long
    texts are not truncated. Equal split points produce an empty middle. All rows are kept, and duplicate rows get
    identical results. Input columns are preserved unless a result column has the same name. Empty input produces
    empty output.
    """
    if not (0 <= rate <= 100 and 0 <= spm_rate <= 100):
        raise ValueError("rates are percentages")
    text = col("text")
    form = col("form")
    example = col("example")
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    unit_counts_df = docs.select(
        pack_row(docs), as_text().alias("text"), digest.alias("digest")
    ).withColumn("units", regexp_count(text, lit(unit)).cast("long"))

    random_ints = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    split_points = [value % (col("units") + 1) for value in random_ints[:2]]
    contains_sentinel = greatest(
        *(text.contains(token) for token in astuple(sentinels))
    )
    should_split = (random_ints[2] % 100 < rate) & (text != "") & ~contains_sentinel
    splits_df = unit_counts_df.withColumns(
        {
            "first": least(*split_points),
            "second": greatest(*split_points),
            "form": when(
                should_split, when(random_ints[3] % 100 < spm_rate, SPM).otherwise(PSM)
            ).otherwise(PLAIN),
        }
    )

    groups = _capture_group_pattern(unit, col("first")), _capture_group_pattern(
        unit, col("second") - col("first")
    )
    pattern = concat(lit(r"\A"), *groups, lit("((?s:.*+))"))
    prefix_token, suffix_token, middle_token = (
        token.replace("\\", r"\\").replace("$", r"\$") for token in astuple(sentinels)
    )
    replacement = when(
        form == PSM, f"{prefix_token}$1{suffix_token}$3{middle_token}$2"
    ).otherwise(f"{suffix_token}$3{prefix_token}$1{middle_token}$2")
    formatted_text = when(form == PLAIN, text).otherwise(
        regexp_replace(text, pattern, replacement)
    )

    prefix, middle, _ = _split_example(example, form, sentinels)
    return unpack_row(
        splits_df.withColumn("example", formatted_text),
        {
            "n_units": col("units"),
            "form": form,
            "example": example,
            "prefix_chars": when(form != PLAIN, length(prefix).cast("long")),
            "middle_chars": when(form != PLAIN, length(middle).cast("long")),
        },
    )


def restore_text(
    example: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a ``fill_in_middle`` example."""
    return when(form == PLAIN, example).otherwise(
        concat(*_split_example(example, form, sentinels))
    )


def _capture_group_pattern(unit: str, count: Column) -> Column:
    return concat(lit(f"((?:{unit}){{"), count.cast("string"), lit("}+)"))


def _split_example(
    example: Column, form: Column, sentinels: Sentinels
) -> tuple[Column, Column, Column]:
    """Split a PSM or SPM example into its prefix, middle and suffix."""

    def extract_segment(
        start_token: str, psm_end_token: str, spm_end_token: str
    ) -> Column:
        remainder = substring_index(example, start_token, -1)
        psm_segment, spm_segment = (
            substring_index(remainder, end_token, 1)
            for end_token in (psm_end_token, spm_end_token)
        )
        return when(form == PSM, psm_segment).otherwise(spm_segment)

    return (
        extract_segment(sentinels.prefix, sentinels.suffix, sentinels.middle),
        substring_index(example, sentinels.middle, -1),
        extract_segment(sentinels.suffix, sentinels.middle, sentinels.prefix),
    )
