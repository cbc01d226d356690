"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Documents and benchmark items are normalised to templates that replace these values with typed
placeholders. Sliding windows (n-grams) over the templates are joined on their hashes, and a match
is accepted only if the values were substituted consistently. Uses only built-in Spark functions.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.llm.runtime import join_on_key, to_keyed_rows, row_key, select_texts
from annals.operators.skew import lookup_join
from annals.sources.scratch import materialize

MAX_BROADCAST_WINDOWS = 500_000
FILTER_CELLS = 1 << 21

# English number words, and common units of length, mass, volume, time and money.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_SYMBOLS = (
    "mm cm m km ft mg g kg lb lbs oz ml l mph kph usd eur gbp percent".split()
)
IRREGULAR_UNITS = "inch inches foot feet".split()
REGULAR_UNITS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    yard mile gram kilogram ton pound ounce liter litre gallon cup second minute hour day week
    month year dollar euro cent degree""".split()
)
UNITS = [
    *UNIT_SYMBOLS,
    *IRREGULAR_UNITS,
    *REGULAR_UNITS,
    *(f"{unit}s" for unit in REGULAR_UNITS),
]

_TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++)*+"
# Templates encode placeholders as these IDs and literal tokens as their hashes.
_NUMBER, _UNIT, _NAME = 1, 2, 3


@dataclass(frozen=True)
class MatchRules:
    """Thresholds that determine whether a benchmark item has leaked into a document.

    Templates are compared in sliding windows of ``window`` tokens. A window with fewer than
    ``min_literals`` literal (non-placeholder) tokens, such as a sequence of numbers, must match
    verbatim. Matching windows with the same relative offset form an alignment, which is discarded
    if its substitution consistency is below ``min_consistency`` (1 means a one-to-one mapping).

    An item has leaked if one alignment covers at least ``min_tokens`` tokens or the whole item, or
    if several alignments together reach both ``min_tokens`` and the ``min_coverage`` fraction. An
    item with at least ``min_literals`` literals in total has also leaked if one consistent
    alignment covers its full template, regardless of the literal count per window.

    Items shorter than a window must match in full and verbatim because their templates are too
    generic. Items shorter than ``min_item_tokens`` are treated as common phrases and never match.
    """

    window: int = 8
    min_literals: int = 3
    min_consistency: float = 0.75
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_item_tokens: int = 5


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) leaked into it.

    Each row has the document's ``key`` and ``doc_id``, the ``item_id``, the item's ``coverage`` and
    a ``reparameterised`` flag. Matching ignores punctuation and whitespace and also detects
    all-lowercase and all-uppercase copies. Null and empty texts never match, and duplicate rows in
    either input are counted once.

    The documents are scanned once, plus once more for items shorter than a window and up to twice
    more for placeholder-dense items.
    """
    texts_df = select_texts(documents)
    texts_df = texts_df.withColumn("key", row_key(texts_df))
    leaks_df = _match_items(
        texts_df, materialize(_build_item_windows(benchmark, rules)), rules
    )
    verbatim_rules = replace(
        rules, window=rules.min_item_tokens, min_literals=rules.min_item_tokens + 1
    )
    short_items_df = materialize(
        _build_item_windows(benchmark, verbatim_rules).filter(
            F.col("n_tokens") < rules.window
        )
    )
    if not short_items_df.isEmpty():
        leaks_df = leaks_df.union(
            _match_items(texts_df, short_items_df, verbatim_rules)
        )
    return _add_full_template_matches(leaks_df, texts_df, benchmark, rules).drop("item")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and the leaked item count for each row.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the item with the highest coverage,
    with ties broken by the lowest ID. If the benchmark is empty, no rows are flagged.
    """
    ranked_match = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    leak_summary_df = materialize(
        find_leaks(documents, benchmark, rules)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.min(ranked_match).alias("best"))
    )
    texts_df = select_texts(documents)
    doc_keys_df = texts_df.select("doc_id", row_key(texts_df).alias("key"))
    return join_on_key(doc_keys_df, leak_summary_df, "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Filter out contaminated documents and return the remaining rows unchanged."""
    leak_keys_df = materialize(
        find_leaks(documents, benchmark, rules).select("key").distinct()
    )
    return join_on_key(to_keyed_rows(documents), leak_keys_df, "left_anti").select(
        "row.*"
    )


def _match_items(
    texts_df: DataFrame, item_windows_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Align matching windows and apply the match rules to each document-item pair."""
    hits_df = _join_windows(
        _build_windows(texts_df, ["key", "doc_id"], rules).drop("n_tokens"),
        item_windows_df,
    )
    pair_cols = ["key", "doc_id", "item", "item_id", "n_tokens"]
    tokens_df = hits_df.select(
        *pair_cols,
        "item_at",
        (F.col("at") - F.col("item_at")).alias("displacement"),
        F.posexplode(F.arrays_zip("slots", "expected", "values")).alias(
            "step", "token"
        ),
    )
    substitution = F.when(
        F.col("token.slots"), F.struct("token.expected", "token.values")
    )
    alignments_df = tokens_df.groupBy(*pair_cols, "displacement").agg(
        F.collect_set(F.col("item_at") + F.col("step")).alias("covered"),
        F.collect_set(substitution).alias("fillings"),
    )
    consistent_df = alignments_df.filter(
        _substitution_consistency(F.col("fillings")) >= rules.min_consistency
    ).select(
        *pair_cols,
        F.size("covered").alias("length"),
        F.exists("fillings", lambda slot: slot["expected"] != slot["values"]).alias(
            "changed"
        ),
        F.explode("covered").alias("position"),
    )
    matches_df = consistent_df.groupBy(*pair_cols).agg(
        F.max("length").alias("longest"),
        F.count_distinct("position").alias("covered"),
        F.max("changed").alias("reparameterised"),
    )
    coverage = F.col("covered") / F.col("n_tokens")
    is_single_match = F.col("longest") >= F.least("n_tokens", F.lit(rules.min_tokens))
    is_combined_match = (F.col("covered") >= rules.min_tokens) & (
        coverage >= rules.min_coverage
    )
    return matches_df.filter(is_single_match | is_combined_match).select(
        "key",
        "doc_id",
        "item",
        "item_id",
        coverage.alias("coverage"),
        "reparameterised",
    )


def _add_full_template_matches(
    leaks_df: DataFrame, texts_df: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Add full-template matches for items with enough literals overall but not in every window.

    Placeholder-dense windows match any sequence of numbers, so only documents containing an item's
    anchor (its window with the most literals) are aligned. Any document that contains the full
    template also contains the anchor.
    """
    full_match_rules = replace(rules, min_literals=0, min_tokens=sys.maxsize)
    variants_df = (
        _build_item_variants(benchmark)
        .distinct()
        .withColumn("rendering", F.xxhash64("text"))
    )
    windows_df = _build_windows(
        variants_df, ["item", "item_id", "rendering"], full_match_rules, with_slots=True
    )
    n_literals = F.size(F.array_remove("slots", True))
    n_new_literals = F.when(F.col("at") == 0, n_literals).otherwise(
        (~F.element_at("slots", -1)).cast("int")
    )
    by_variant = Window.partitionBy("item", "rendering")
    literal_stats = {
        "in_all": F.sum(n_new_literals).over(by_variant),
        "fewest": F.min(n_literals).over(by_variant),
        "wordiest": F.row_number().over(by_variant.orderBy(n_literals.desc(), "at"))
        == 1,
    }
    is_dense = (F.col("fewest") < rules.min_literals) & (
        F.col("in_all") >= rules.min_literals
    )
    dense_items_df = materialize(windows_df.withColumns(literal_stats).filter(is_dense))
    if dense_items_df.isEmpty():
        return leaks_df
    anchors_df = dense_items_df.filter("wordiest").select("window").distinct()
    hits_df = _join_windows(
        _build_windows(texts_df, ["key"], full_match_rules).select("key", "window"),
        anchors_df,
    )
    candidates_df = join_on_key(
        texts_df, materialize(hits_df.select("key").distinct()), "left_semi"
    )
    item_windows_df = _rename_item_columns(
        dense_items_df.drop("rendering", *literal_stats)
    )
    return (
        leaks_df.union(_match_items(candidates_df, item_windows_df, full_match_rules))
        .groupBy("key", "doc_id", "item", "item_id")
        .agg(*(F.max(name).alias(name) for name in ("coverage", "reparameterised")))
    )


def _join_windows(doc_windows_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Join document windows to item windows without shuffling the entire corpus.

    Item windows are fixed-width rows and are broadcast if there are at most
    ``MAX_BROADCAST_WINDOWS``. For larger benchmarks, a broadcast Bloom filter prunes the document
    windows before a salted join.
    """
    if item_windows_df.count() <= MAX_BROADCAST_WINDOWS:
        return doc_windows_df.join(F.broadcast(item_windows_df), "window")
    return lookup_join(
        materialize(_bloom_filter_windows(doc_windows_df, item_windows_df)),
        item_windows_df,
        ["window"],
        "inner",
    )


def _bloom_filter_windows(
    doc_windows_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Return all document windows that match an item window, plus some false positives.

    Uses a blocked Bloom filter stored as a table of at most ``FILTER_CELLS`` 64-bit integers. The
    low bits of a window's hash select the block, and the high bits select four bits within it.
    """
    block_index = F.pmod("window", F.lit(FILTER_CELLS))
    bit_positions = (
        F.shiftright("window", shift).bitwiseAND(63) for shift in range(40, 64, 6)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = item_windows_df.groupBy(block_index.alias("cell")).agg(
        F.bit_or(mask).alias("set_bits")
    )
    might_contain = (block_index == F.col("cell")) & (
        mask.bitwiseAND(F.col("set_bits")) == mask
    )
    return doc_windows_df.join(F.broadcast(bloom_filter_df), might_contain).drop(
        "cell", "set_bits"
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    variants_df = _build_item_variants(benchmark)
    return _rename_item_columns(
        _build_windows(variants_df, ["item", "item_id"], rules, with_slots=True)
    )


def _build_item_variants(benchmark: DataFrame) -> DataFrame:
    """Return the original, lowercase and uppercase variants of each item.

    The single-case variants match copies in which capitalisation no longer identifies names.
    """
    return benchmark.select(
        F.xxhash64("item_id", "text").alias("item"),
        F.col("item_id").cast("bigint"),
        F.explode(F.array("text", F.lower("text"), F.upper("text"))).alias("text"),
    )


def _rename_item_columns(windows_df: DataFrame) -> DataFrame:
    return windows_df.withColumnsRenamed(
        {"at": "item_at", "values": "expected"}
    ).distinct()


def _build_windows(
    texts_df: DataFrame, kept: list[str], rules: MatchRules, with_slots: bool = False
) -> DataFrame:
    """Return one row per start offset ``at``, with its ``window`` hash and hashed ``values``."""
    raw_tokens = F.regexp_extract_all("text", F.lit(_TOKEN), 0)
    lowercase_tokens = F.split(F.lower(F.array_join("written", " ")), " ")
    n_windows = F.greatest(F.size("template") - rules.window + 1, F.lit(0))
    positions_df = (
        texts_df.select(*kept, raw_tokens.alias("written"))
        .select(*kept, "written", lowercase_tokens.alias("words"))
        .select(
            *kept,
            "words",
            F.zip_with("written", "words", _normalize_token).alias("template"),
        )
        .select(
            "*",
            F.posexplode(F.array_repeat(F.lit(0), n_windows)).alias("at", "nothing"),
        )
    )
    token_indices = [F.col("at") + offset for offset in range(rules.window)]
    template = [F.col("template")[index] for index in token_indices]
    token_hashes = [F.xxhash64(F.col("words")[index]) for index in token_indices]
    slot_flags = [token.isin(_NUMBER, _UNIT, _NAME) for token in template]
    has_min_literals = (
        sum((~is_slot).cast("int") for is_slot in slot_flags) >= rules.min_literals
    )
    return positions_df.select(
        *kept,
        "at",
        F.size("template").alias("n_tokens"),
        F.when(has_min_literals, F.xxhash64(*template))
        .otherwise(F.xxhash64(*token_hashes))
        .alias("window"),
        F.array(*token_hashes).alias("values"),
        *([F.array(*slot_flags).alias("slots")] if with_slots else []),
    )


def _normalize_token(written: Column, word: Column) -> Column:
    """Encode a token as a placeholder ID or a hash. Mixed-case words are treated as names."""
    starts_with_digit = word < ":"
    return (
        F.when(starts_with_digit | word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(UNITS), _UNIT)
        .when((written != word) & (written != F.upper(written)), _NAME)
        .otherwise(F.xxhash64(word))
    )


def _substitution_consistency(substitutions: Column) -> Column:
    """Score substitutions: 1 for a one-to-one mapping, lower for each conflicting pair."""
    originals, replacements = (
        F.array_distinct(substitutions[field]) for field in ("expected", "values")
    )
    n_paired = F.least(F.size(originals), F.size(replacements))
    return F.coalesce(F.try_divide(n_paired, F.size(substitutions)), F.lit(1.0))
