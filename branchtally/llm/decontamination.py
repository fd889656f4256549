"""Detect benchmark contamination in a corpus, either verbatim or with different numbers, names and units.

Each text has two representations: case-folded tokens, and a template in which each unit and each run of numbers or
names is replaced by a typed placeholder (a slot). Hashed n-gram windows of both are joined to the benchmark's windows,
and adjacent matches are merged into passages. A template passage counts only if its slots are consistent: wherever the
item repeats a value, the document must repeat its corresponding value. For example, "Ann has 3 kg ... how many kg has
Ann" matches "Bob Ray has twenty-one lb ... how many lb has Bob", but not "Bob has 7 lb ... how many km has Eve". The
implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    nullifzero,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from branchtally.llm.corpus import (
    pack_row,
    join_by_id,
    deduplicate_by_id,
    materialize,
    as_text,
    unpack_row,
)
from branchtally.operators.joins import lookup_join

MAX_BROADCAST_WINDOWS = 500_000
# Unicode blocks for Thai, Lao, Myanmar, Khmer, kana and Han. These scripts have no spaces, so each letter is a token.
UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
TOKEN_PATTERN = (
    rf"(?:[a-zA-Z]++|[\p{{L}}&&[^{UNSPACED_SCRIPT_RANGES}]]|(?<=\p{{L}})\p{{M}}++)++"
    r"|\p{L}\p{M}*+|[0-9]++(?:[.,][0-9]++)*+|\p{N}++|[\p{Sc}%°]"
)
PLACEHOLDERS = NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, currency, etc. UNIT_NAMES take a plural "s"; UNIT_FORMS lists all other forms.
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt calorie
""".split()
UNIT_FORMS = """
    mm cm m km inch inches foot feet ft yd mg g kg oz lb lbs ml gal ms sec min hr hrs $ € £ ¥ yen
    % percent ° celsius fahrenheit mph kph kw kwh kb mb gb
""".split()
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching documents against benchmark items.

    A passage must cover ``min_tokens`` tokens, or all of a shorter item, using windows of ``window`` tokens with gaps
    of at most ``max_gap`` tokens. A slot counts as one token. Items shorter than a window must match in full. Items
    with fewer than ``min_item_tokens`` tokens are too common to be evidence of contamination, so they are only
    matched verbatim and are reported as mentions.
    """

    window: int = 8
    min_tokens: int = 13
    max_gap: int = 2
    min_item_tokens: int = 5


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``passages`` matching ``benchmark`` (``item_id``, ``text``) to each document.

    Matches that could occur by chance are reported in ``mentions``, with the same schema, and do not set the flag.
    These are matches of very short items and template matches in which every window is mostly placeholders.

    Each passage has zero-based ``start`` and ``end`` token offsets, a ``verbatim`` flag and the matching ``item_ids``.
    A window shared by several items is attributed to all of them. An exact copy is usually reported twice, as a
    verbatim match and as a template match. Punctuation and whitespace are ignored, and verbatim matching is
    case-insensitive. A name is a run of mixed-case words, and two slots are considered equal if they share a word.
    Passages are sorted by start, then end.

    Null and empty texts never match, on either side, and long texts are not truncated. Duplicate items are all
    reported, and items with a null ID still match. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the greatest text. Input columns are preserved unless a result column has the
    same name. An empty benchmark flags nothing, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", as_text().alias("text"))
    index = _build_benchmark_index(benchmark, rules)
    hits = _check_slots(texts, _find_window_hits(texts, index.drop("item_ids")), rules)
    passages = _attach_item_ids(_merge_hits_into_passages(hits, rules), index)
    output_filters = {"passages": col("telling"), "mentions": ~col("telling")}
    matches_df = passages.groupBy("doc_id").agg(
        *(
            sort_array(collect_list(when(condition, col("passage")))).alias(name)
            for name, condition in output_filters.items()
        )
    )
    joined_df = join_by_id(
        docs.select("doc_id", pack_row(docs)),
        materialize(matches_df, "contamination"),
        "left",
    )
    results = {name: coalesce(name, array()) for name in output_filters}
    return unpack_row(
        joined_df, {"contaminated": size(results["passages"]) > 0, **results}
    )


def _read(texts: DataFrame) -> DataFrame:
    """Tokenize ``text``, replacing it with arrays of lowercase ``words`` and their canonical ``forms``."""

    def canonicalize(token: Column, word: Column) -> Column:
        return (
            when((word < chr(ord("9") + 1)) & (word >= "0"), NUMBER)
            .when(
                word.isin(NUMBER_WORDS + UNITS),
                when(word.isin(UNITS), UNIT).otherwise(NUMBER),
            )
            .when((token != word) & (token != upper(token)), NAME)
            .otherwise(word)
        )

    # Normalize the sharp s first: it uppercases to SS, which lowercasing does not reverse.
    tokens = regexp_extract_all(
        replace("text", lit("ß"), lit("ss")), lit(TOKEN_PATTERN), 0
    )
    return (
        texts.withColumn("tokens", tokens)
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        # The single-element explode is an optimizer barrier that keeps the arrays from being recomputed in every lambda.
        .select(
            "*",
            explode(array(zip_with("tokens", "words", canonicalize))).alias("forms"),
        )
        .drop("text", "tokens")
    )


def _is_element_start(form: Column, previous_form: Column) -> Column:
    """Return whether a token starts a template element rather than continuing a name or number."""
    return ~(form.isin(NAME, NUMBER) & form.eqNullSafe(previous_form))


def _build_benchmark_index(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Index the benchmark's windows, deduplicated so that a window shared by many items does not fan out the join.

    ``repeats`` lists the slots whose value occurs earlier in the item, each with its ``offset`` in the window and the
    distance ``back`` to that occurrence. Items are also indexed in lowercase to match copies with uncapitalized names.
    ``item_ids`` lists all items containing the window, and ``item_class`` is a hash that represents that list in a hit.
    """
    items = benchmark.select(
        "item_id", explode(array(as_text(), lower(as_text()))).alias("text")
    )
    items = items.groupBy("text").agg(collect_set("item_id").alias("item_ids"))
    tokens = _read(items.withColumn("item", sha2("text", 256))).select(
        "item", "item_ids", posexplode(arrays_zip("words", "forms"))
    )
    verbatim = col("verbatim")
    form = col("col.forms")
    element = col("element")
    item_spec = Window.partitionBy("item", "verbatim")
    same_value_spec = Window.partitionBy("item", "verbatim", "col").orderBy("pos")
    elements = (
        tokens.withColumn("verbatim", explode(lit([True, False])))
        .withColumn(
            "opens",
            verbatim
            | _is_element_start(form, lag(form).over(item_spec.orderBy("pos"))),
        )
        .withColumn(
            "element", count_if("opens").over(item_spec.orderBy("pos")).cast("int")
        )
        .withColumn(
            "back",
            when(
                ~verbatim & form.isin(*PLACEHOLDERS),
                element - lag(element).over(same_value_spec),
            ),
        )
        .groupBy(
            "item",
            "verbatim",
            "element",
            when(verbatim, col("col.words")).otherwise(form).alias("symbol"),
        )
        .agg(
            F.min(nullifzero("back")).alias("back"), first("item_ids").alias("item_ids")
        )
    )
    ngram_spec = item_spec.orderBy("element").rowsBetween(0, rules.window - 1)
    windows = (
        elements.withColumn("length", count("*").over(item_spec).cast("int"))
        .withColumn("short", col("length") < rules.min_item_tokens)
        .withColumn("run", collect_list(struct("symbol", "back")).over(ngram_spec))
        .where(
            (verbatim | ~col("short"))
            & (size("run") == least("length", lit(rules.window)))
        )
    )
    # A window that is mostly placeholders would match any table of names and numbers.
    slot_count = size(F.filter("run.symbol", lambda symbol: symbol.isin(*PLACEHOLDERS)))
    repeats = transform(
        "run.back",
        lambda distance, offset: struct(offset.alias("offset"), distance.alias("back")),
    )
    entries = windows.groupBy(
        xxhash64(verbatim, "run.symbol").alias("key"),
        size("run").alias("width"),
        verbatim,
        "short",
        (~col("short") & (3 * slot_count <= 2 * size("run"))).alias("telling"),
        F.filter(repeats, lambda repeat: repeat.back.isNotNull()).alias("repeats"),
    ).agg(
        F.min(least("length", lit(rules.min_tokens))).alias("needed"),
        _collect_distinct_elements("item_ids").alias("item_ids"),
    )
    return materialize(
        entries.withColumn("item_class", xxhash64("item_ids")), "benchmark-windows"
    )


def _collect_distinct_elements(array_column: str) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return sort_array(array_distinct(flatten(collect_list(array_column))))


def _find_window_hits(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the index entries matching each document's windows, along with each window's ``start``."""
    index_size, widths = index.agg(count("*"), collect_set("width")).first()

    def hash_window(column: str, width: int) -> Column:
        """Compute a window's join key. Hashing the elements as separate arguments equals the index's array hash."""
        return xxhash64(
            lit(column == "words"),
            *(get(column, col("start") + i) for i in range(width)),
        )

    # Everything from here to the join compiles to one codegen loop that reads windows in place without copying arrays.
    starts = explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
    keys = explode(
        array(
            *(
                hash_window(column, width)
                for column in ("words", "template")
                for width in widths or [1]
            )
        )
    )
    template = F.filter(
        "forms", lambda form, i: _is_element_start(form, get("forms", i - 1))
    )
    tokenized_df = _read(texts).select("doc_id", "words", template.alias("template"))
    windows = tokenized_df.withColumn("start", starts).select(
        "doc_id", "start", keys.alias("key")
    )
    can_broadcast = index_size <= MAX_BROADCAST_WINDOWS
    hits = (
        windows.join(broadcast(index), "key")
        if can_broadcast
        else lookup_join(windows, index, "key")
    )
    hit = struct(
        "start",
        "width",
        "verbatim",
        "short",
        "telling",
        "repeats",
        "needed",
        "item_class",
    )
    return materialize(
        hits.groupBy("doc_id").agg(collect_list(hit).alias("hits")), "window-hits"
    )


def _check_slots(texts: DataFrame, hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Check slot consistency and return one row per hit, with its token offsets.

    ``broken_at`` is the last position where a repeated value's earlier occurrence is missing, or -1 if there is none.
    """
    words = col("words")
    forms = col("forms")
    element_offsets = col("heads")

    def slice_words(start: Column, end: Column) -> Column:
        return F.slice(
            words,
            element_offsets[start] + 1,
            element_offsets[end] - element_offsets[start],
        )

    def check_hit(hit: Column) -> Column:
        def find_mismatch(repeat: Column) -> Column:
            slot = hit.start + repeat.offset
            expected_pos = slot - repeat.back
            start = greatest(expected_pos - rules.max_gap, lit(0))
            end = greatest(least(expected_pos + rules.max_gap + 1, slot), start)
            return when(
                ~arrays_overlap(slice_words(start, end), slice_words(slot, slot + 1)),
                expected_pos,
            )

        start, end = (
            when(hit.verbatim, pos).otherwise(element_offsets[pos])
            for pos in (hit.start, hit.start + hit.width)
        )
        last_mismatch = greatest(
            array_max(transform(hit.repeats, find_mismatch)), lit(-1)
        )
        return (
            hit.withField("first_token", start)
            .withField("end_token", end)
            .withField("broken_at", last_mismatch)
        )

    # The starting token offset of each template element, followed by the total token count.
    positions = sequence(lit(0), size(forms))
    element_starts = F.filter(
        positions, lambda pos: _is_element_start(get(forms, pos), get(forms, pos - 1))
    )
    tokenized_df = _read(join_by_id(texts, hits)).withColumn(
        "heads", explode(array(element_starts))
    )
    return tokenized_df.select("doc_id", inline(transform("hits", check_hit)))


def _merge_hits_into_passages(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Merge adjacent hits into passages, keeping those that are long enough and have internally consistent slots."""
    hit = struct("broken_at", "needed", "item_class")
    partition_keys = ("doc_id", "verbatim", "short")
    group_keys = (*partition_keys, "telling", "first_token", "end_token", "start")
    best_hits = (
        hits.groupBy(*group_keys, (col("start") + col("width")).alias("end"))
        .agg(F.min(hit).alias("hit"), collect_list(hit).alias("hits"))
        .select(*group_keys, "end", "hit.broken_at", "hit.needed", "hits")
    )
    position_spec = Window.partitionBy(*partition_keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        position_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    consistent_hits = F.filter(
        "hits", lambda candidate: candidate.broken_at < col("start")
    )
    return (
        best_hits.withColumn("reached", previous_max_end)
        .withColumn(
            "number",
            count_if(col("start") > col("reached") + rules.max_gap).over(position_spec),
        )
        .groupBy(*partition_keys, "number")
        .agg(
            F.sum(greatest(col("end") - greatest("start", "reached"), lit(0))).alias(
                "covered"
            ),
            *(F.min(name).alias(name) for name in ("start", "first_token", "needed")),
            *(
                F.max(name).alias(name)
                for name in ("end_token", "broken_at", "telling")
            ),
            flatten(collect_list("hits")).alias("hits"),
        )
        .where("covered >= needed AND broken_at < start")
        .withColumn("item_classes", array_distinct(consistent_hits.item_class))
        .selectExpr(
            "doc_id",
            "first_token AS start",
            "end_token AS end",
            "verbatim",
            "telling",
            "item_classes",
        )
    )


def _attach_item_ids(passages: DataFrame, index: DataFrame) -> DataFrame:
    """Resolve each passage's item classes to item IDs and build the ``passage`` struct."""
    item_ids_by_class = index.select("item_class", "item_ids").dropDuplicates(
        ["item_class"]
    )
    exploded_df = passages.withColumn("item_class", explode("item_classes")).drop(
        "item_classes"
    )
    return (
        lookup_join(exploded_df, item_ids_by_class, "item_class")
        .groupBy("doc_id", "start", "end", "verbatim", "telling")
        .agg(_collect_distinct_elements("item_ids").alias("item_ids"))
        .select(
            "doc_id",
            "telling",
            struct("start", "end", "verbatim", "item_ids").alias("passage"),
        )
    )
