"""Detect benchmark items in documents, even with changed numbers, names and units, using only DataFrame operations.

Items and documents are normalized to templates. "Alice walks 3 miles" and "Bob walks 12 km" both become NAME walks
NUMBER UNIT; case, whitespace and punctuation are ignored. Sliding windows over the templates are hash-joined. Windows
that match at the same offset form an alignment, which is accepted only if its slots are filled consistently: where
the item repeats a value, the document must repeat its own, and distinct values must remain distinct.

Each text has three template forms. The first treats names as literals, so it finds copies regardless of case. The
second treats each capitalised word as a name. In the third, "Mary Jane" or "two hundred" fills a single slot, like
"Bob" or "12". Such a slot counts as one matched token, so that long names alone cannot produce a match.

A window that is mostly slots would match any numeric table. It is accepted only if it matches verbatim, or if the
match extends forwards or backwards to include enough literal words. An item with too few literals is matched as one
whole template, in which the names and units that a document leaves unchanged count as literals.

An item too short to distinguish from ordinary prose must match a whole line or document, including symbols and
punctuation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_sort,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quaybook.llm.corpus import (
    DOCUMENT_KEY,
    save_step,
    select_texts,
    sanitize_text,
    join_document_results,
    exclude_documents,
)
from quaybook.runtime.scratch import MaterializedResult, scratch_path, scratch_scope

# Approximate number of keys broadcast per corpus scan. Larger benchmarks require multiple passes.
KEYS_PER_PASS = 4_000_000

# English vocabulary for each slot type.
SMALL_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen""".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
MULTIPLIERS = "dozen hundred thousand million billion".split()
NUMBER_WORDS = [*SMALL_NUMBERS, *TENS, *MULTIPLIERS]
UNIT_NAMES = """second minute hour day week month year millimeter millimetre centimeter centimetre meter metre kilometer
    kilometre yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint quart
    gallon acre hectare cent dollar euro rupee degree volt watt joule calorie""".split()
OTHER_UNITS = "inch inches foot feet percent mm cm km ft mg kg oz lb lbs ml mph kph kwh usd eur $ € £ ¥ % °".split()
# Pronouns are slots because they change with the name they refer to.
PRONOUNS = "he she him her his hers himself herself".split()

# Templates encode literal words as hashes and slots as one of these type codes.
NUMBER, UNIT, NAME, PRONOUN = range(4)
# Sentinel for a token that continues the previous slot.
_CONTINUATION = -1
_TEMPLATE_FORMS = ("with_names", "without_names", "joined")

# Chinese and Japanese have no spaces, so each of their characters is a token.
_CJK_RANGE = r"぀-鿿"
_TOKEN_PATTERN = "|".join(
    [
        rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]+",
        r"[0-9]+(?:,[0-9]{3}(?![0-9])){0,6}(?:\.[0-9]+)?",
        rf"[{_CJK_RANGE}]|[$€£¥](?=[0-9])|[%°](?<=[0-9].)",
    ]
)
_NON_WHITESPACE_PATTERN = r"[^\h\v]"
_ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item."""

    # Window size in tokens. A shorter item is a single window; below `min_item_tokens` it must match a whole line.
    window: int = 8
    min_item_tokens: int = 5
    # Minimum number of literal words across a matching span, unless it matches verbatim.
    min_literals: int = 4
    # Minimum fraction of an alignment's slots that fit one substitution. Below 1, since numbers coincide by chance.
    min_consistency: float = 0.8
    # Either suffices: this fraction of the item's tokens across all alignments, or this many tokens in a single one.
    min_coverage: float = 0.7
    min_passage_tokens: int = 13


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (item_id, text).

    Output columns are doc_id, text_hash, item_id, the item's `coverage`, and the best alignment's `first_token` and
    `last_token` (1-based document positions), `consistency` and `reparameterised` flag.
    Duplicate documents and items count once, null ids are matched normally, and null or empty texts never match.
    """
    output_path = scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
        index = save_step(
            _build_item_windows(items, rules),
            widths=collect_set(least("width", lit(rules.window))),
        )
        windows = _explode_windows(
            _build_templates(select_texts(docs)),
            lit(index.metrics["widths"] or [rules.window]),
        )
        hits = []
        for shard in _split_for_broadcast(index, "seed"):
            candidates = _probe_index(windows, shard)
            hits.append(
                save_step(
                    _add_window_details(candidates, DOCUMENT_KEY).drop(
                        "kinds", "width", "verbatim"
                    )
                ).rows
            )
        alignments = _compute_alignments(
            reduce(DataFrame.union, hits), index.rows, rules
        )
        matches = _aggregate_matches(alignments, rules)
        short_items = save_step(_select_short_items(items, rules))
        if short_items.count:
            for shard in _split_for_broadcast(short_items, "key"):
                matches = matches.unionByName(
                    save_step(_find_line_matches(select_texts(docs), shard)).rows
                )
        return save_step(matches, output_path).rows


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each row's document key, `contaminated`, sorted `item_ids`, maximum `coverage` and `reparameterised`.

    Clean rows, including those with null text, get false flags, no ids and zero coverage. If the benchmark is empty,
    all rows are clean.
    """
    doc_results = (
        find_benchmark_matches(docs, benchmark, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return join_document_results(docs, doc_results).select(
        *DOCUMENT_KEY,
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("coverage").alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows containing a benchmark item, preserving all columns. Duplicate rows are kept or dropped together."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, rules))


def _split_for_broadcast(index: MaterializedResult, key: str) -> list[DataFrame]:
    """Split the index into shards small enough to broadcast."""
    num_shards = index.count // KEYS_PER_PASS + 1
    return [
        index.rows.filter(pmod(key, num_shards) == shard_id)
        for shard_id in range(num_shards)
    ]


def _tokenize(text: Column | str, pattern: str = _TOKEN_PATTERN) -> Column:
    # Normalize ß to ss, since its uppercase form is SS.
    return regexp_extract_all(replace(text, lit("ß"), lit("ss")), lit(pattern), 0)


def _line_key(text: Column) -> Column:
    """Hash the tokens, symbols and punctuation, ignoring case and whitespace. Return null for blank text."""
    normalized = lower(
        array_join(_tokenize(text, f"{_TOKEN_PATTERN}|{_NON_WHITESPACE_PATTERN}"), " ")
    )
    return when(text.rlike(_NON_WHITESPACE_PATTERN), xxhash64(normalized))


def _select_short_items(items: DataFrame, rules: MatchRules) -> DataFrame:
    with_counts = items.withColumns(
        {"item_hash": xxhash64("text"), "item_tokens": F.size(_tokenize("text"))}
    )
    short_items = with_counts.filter(col("item_tokens") < rules.min_item_tokens)
    return short_items.select(
        *_ITEM_COLUMNS, _line_key(col("text")).alias("key")
    ).filter(isnotnull("key"))


def _find_line_matches(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Find items that match a whole text or one of its lines, reporting the first occurrence of each."""
    keyed = texts.withColumn("lines", split("text", r"\R")).withColumn(
        "keys", transform(array_append("lines", col("text")), _line_key)
    )
    hits = keyed.withColumn("key", explode_outer(array_distinct("keys"))).join(
        broadcast(items), "key"
    )
    # The last key is for the whole text, which has no preceding lines.
    lines_before = F.slice(
        "lines",
        1,
        ((array_position("keys", col("key")) - 1) % F.size("lines")).cast("int"),
    )
    matches = hits.withColumn(
        "before", F.size(_tokenize(array_join(lines_before, "\n")))
    ).select(
        *DOCUMENT_KEY,
        *_ITEM_COLUMNS,
        lit(1.0).alias("coverage"),
        lit(1.0).alias("consistency"),
        (col("before") + 1).alias("first_token"),
        (col("before") + col("item_tokens")).alias("last_token"),
        lit(False).alias("reparameterised"),
    )
    return matches.distinct().drop("item_hash", "item_tokens")


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with lowercase `tokens` and emit one row per `form` of its `template`.

    `joined_edges` holds the start token position of each entry in the joined form, followed by the exclusive end.
    """
    units = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *OTHER_UNITS]

    def encode_token(token: Column) -> Column:
        slot_type = (
            when(token.isin(NUMBER_WORDS), NUMBER)
            .when(token.isin(units), UNIT)
            .otherwise(PRONOUN)
        )
        return (
            when(token.isin([*NUMBER_WORDS, *units, *PRONOUNS]), slot_type)
            .when((token >= "0") & (token < ":"), NUMBER)
            .otherwise(xxhash64(token))
        )

    def mask_name(kind: Column, idx: Column) -> Column:
        raw_token = get("written", idx)
        is_name = (
            (raw_token != get("tokens", idx))
            & _is_literal(kind)
            & raw_token.rlike(r"^\p{Lu}.*\p{Ll}")
        )
        return when(is_name, NAME).otherwise(kind)

    def mark_continuation(kind: Column, idx: Column) -> Column:
        is_compound = get("tokens", idx).isin(MULTIPLIERS) | get(
            "tokens", idx - 1
        ).isin(*TENS, *MULTIPLIERS)
        is_continuation = (kind == get("without_names", idx - 1)) & (
            (kind == NAME) | (kind == NUMBER) & is_compound
        )
        return when(is_continuation, _CONTINUATION).otherwise(kind)

    def is_entry_start(pos: Column) -> Column:
        return ~get("marked", pos - 1).eqNullSafe(_CONTINUATION)

    return (
        texts.withColumn("written", _tokenize("text"))
        .withColumn("tokens", transform("written", lambda token: lower(token)))
        .withColumn("with_names", transform("tokens", encode_token))
        .withColumn("without_names", transform("with_names", mask_name))
        .withColumn("marked", transform("without_names", mark_continuation))
        .withColumn("joined", array_remove("marked", _CONTINUATION))
        .withColumn(
            "joined_edges",
            F.filter(sequence(lit(1), F.size("marked") + 1), is_entry_start),
        )
        .select("*", posexplode(array(*_TEMPLATE_FORMS)).alias("form", "template"))
        .drop("text", "written", "marked", *_TEMPLATE_FORMS)
    )


def _is_literal(kind: Column) -> Column:
    return ~kind.between(NUMBER, PRONOUN)


def _explode_windows(templates: DataFrame, widths: Column) -> DataFrame:
    """Emit one row per window `width` and `position`, with the hash of that template slice as `key`."""
    last_start = F.size("template") - col("width") + 1
    return (
        templates.withColumn("width", explode(widths))
        .withColumn(
            "position", explode(when(last_start >= 1, sequence(lit(1), last_start)))
        )
        .withColumn("key", xxhash64(_window_kinds()))
    )


def _window_kinds() -> Column:
    return F.slice("template", "position", "width")


def _probe_index(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Find document spans whose key is in the index. Wide spans are hashed only where their seed matches."""
    shapes = index.groupBy("seed").agg(
        collect_set(struct("lead", "width", "verbatim")).alias("shapes")
    )
    seed_hits = (
        windows.withColumnRenamed("key", "seed")
        .drop("width")
        .join(broadcast(shapes), "seed")
    )
    return (
        seed_hits.select("*", inline("shapes"))
        .withColumn("position", col("position") - col("lead"))
        .filter(col("position").between(1, F.size("template") - col("width") + 1))
        .withColumn("key", xxhash64(_window_kinds()))
        .join(broadcast(index.select("key").distinct()), "key", "left_semi")
    )


def _add_window_details(windows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add each window's `kinds`, `words` and token `edges`. For `verbatim` windows, `anchor` is a hash of the tokens."""
    plain_edges = sequence("position", col("position") + col("width"))
    joined_edges = F.slice("joined_edges", "position", col("width") + 1)
    edges = when(
        col("form") == _TEMPLATE_FORMS.index("joined"), joined_edges
    ).otherwise(plain_edges)
    window_start = array_min("edges")

    def join_tokens(start: Column, end: Column) -> Column:
        return array_join(
            F.slice("own_tokens", start - window_start + 1, end - start), " "
        )

    # Slice out the window's tokens first, or the lambdas would force a copy of the full text for every window.
    return (
        windows.withColumns({"edges": edges, "kinds": _window_kinds()})
        .withColumn(
            "own_tokens",
            F.slice("tokens", window_start, array_max("edges") - window_start),
        )
        .withColumn(
            "words",
            zip_with(
                F.slice("edges", 1, "width"), F.slice("edges", 2, "width"), join_tokens
            ),
        )
        .withColumn(
            "anchor", when(col("verbatim"), xxhash64("own_tokens")).otherwise(0)
        )
        .select(
            *id_columns,
            "form",
            "position",
            "width",
            "key",
            "edges",
            "words",
            "kinds",
            "verbatim",
            "anchor",
        )
    )


def _build_item_windows(items: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the item window index. `seed` hashes the base-size subwindow with the most literals, at offset `lead`."""
    templates = _build_templates(items.withColumn("item_hash", xxhash64("text")))
    eligible = templates.withColumn("item_tokens", F.size("tokens")).filter(
        F.size("template") >= rules.min_item_tokens
    )
    windows = _expand_windows(
        _explode_windows(eligible, array(least(F.size("template"), lit(rules.window)))),
        rules,
    )

    def score_seed(offset: Column) -> Column:
        return struct(
            F.size(F.filter(F.slice("kinds", offset + 1, rules.window), _is_literal)),
            offset.alias("lead"),
        )

    seed_offsets = sequence(lit(0), greatest(col("width") - rules.window, lit(0)))
    return (
        _add_window_details(windows, _ITEM_COLUMNS)
        .withColumn("lead", array_max(transform(seed_offsets, score_seed))["lead"])
        .withColumn("seed", xxhash64(F.slice("kinds", col("lead") + 1, rules.window)))
    )


def _expand_windows(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Flag windows with too few literals as `verbatim`, and add their shortest extensions that have enough.

    If the item itself has too few literals, fall back to its whole template.
    """
    start = col("position")
    end = col("position") + col("width") - 1
    size = F.size("template")
    literal_positions = F.filter(
        sequence(lit(1), size), lambda pos: _is_literal(get("template", pos - 1))
    )
    extended_end = get(
        F.filter(literal_positions, lambda pos: pos >= start), rules.min_literals - 1
    )
    extended_start = get(
        reverse(F.filter(literal_positions, lambda pos: pos <= end)),
        rules.min_literals - 1,
    )
    is_sparse = F.size(F.filter(_window_kinds(), _is_literal)) < rules.min_literals
    has_enough_words = F.size(array_remove("template", NUMBER)) >= rules.min_literals

    def make_span(first: Column, last: Column, verbatim: Column = lit(False)) -> Column:
        return struct(
            first.alias("position"),
            (last - first + 1).alias("width"),
            verbatim.alias("verbatim"),
        )

    spans = array(
        make_span(start, end, is_sparse),
        when(is_sparse & extended_end.isNotNull(), make_span(start, extended_end)),
        when(is_sparse & extended_start.isNotNull(), make_span(extended_start, end)),
        when(
            (start == 1)
            & has_enough_words
            & (F.size(literal_positions) < rules.min_literals),
            make_span(start, size),
        ),
    )
    return (
        windows.withColumn("stretches", array_compact(spans))
        .drop("position", "width")
        .select("*", inline("stretches"))
        .withColumn("key", xxhash64(_window_kinds()))
    )


def _count_shared_words() -> Column:
    """Count a matched window's literal words plus its distinct unchanged names and units."""

    def is_unchanged_name_or_unit(word: Column, idx: Column) -> Column:
        return get("kinds", idx).isin(NAME, UNIT) & (word == get("item_words", idx))

    return F.size(F.filter("kinds", _is_literal)) + F.size(
        array_distinct(F.filter("words", is_unchanged_name_or_unit))
    )


def _compute_alignments(
    hits: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    """Compute the matched item positions (`places`) and slot consistency for each document, item and offset."""
    items = index.withColumnsRenamed(
        {"position": "item_position", "words": "item_words", "edges": "item_edges"}
    )
    matched = (
        hits.join(items, ["form", "key", "anchor"])
        .filter(col("verbatim") | (_count_shared_words() >= rules.min_literals))
        .withColumns(
            {"first_token": array_min("edges"), "last_token": array_max("edges") - 1}
        )
        .withColumn("places", F.slice("item_edges", 1, "width"))
    )
    token_pairs = matched.select(
        *DOCUMENT_KEY,
        *_ITEM_COLUMNS,
        "form",
        "first_token",
        "last_token",
        (col("position") - col("item_position")).alias("offset"),
        explode(arrays_zip("places", "kinds", "item_words", "words")).alias("pair"),
    )
    pair_expr = "struct(pair.places AS place, pair.kinds AS kind, pair.item_words AS old, pair.words AS new)"
    alignments = token_pairs.groupBy(
        *DOCUMENT_KEY, *_ITEM_COLUMNS, "form", "offset"
    ).agg(
        collect_set(expr(pair_expr)).alias("pairs"),
        F.min("first_token").alias("first_token"),
        F.max("last_token").alias("last_token"),
    )
    with_slots = alignments.withColumn(
        "slots", F.filter("pairs", lambda pair: pair.kind.between(NUMBER, NAME))
    )
    return with_slots.select(
        *DOCUMENT_KEY,
        *_ITEM_COLUMNS,
        "form",
        "first_token",
        "last_token",
        col("pairs.place").alias("places"),
        (1 - _count_conflicts("slots") / greatest(F.size("slots"), lit(1))).alias(
            "consistency"
        ),
        exists("slots", lambda slot: slot.old != slot.new).alias("reparameterised"),
    )


def _count_conflicts(slots_col: str) -> Column:
    """Count distinct replacements that conflict with the one-to-one mapping established by earlier slots."""
    replacements = array_distinct(
        transform(sort_array(slots_col), lambda slot: array(slot.old, slot.new))
    )

    def extend_mapping(mapping: Column, pair: Column) -> Column:
        has_conflict = exists(
            mapping,
            lambda existing: (existing[0] == pair[0]) | (existing[1] == pair[1]),
        )
        return when(has_conflict, mapping).otherwise(array_append(mapping, pair))

    return F.size(replacements) - F.size(
        aggregate(replacements, array().cast("array<array<string>>"), extend_mapping)
    )


def _aggregate_matches(alignments: DataFrame, rules: MatchRules) -> DataFrame:
    ranking_key = struct(
        F.size("places").alias("length"),
        "consistency",
        (-col("form")).alias("plainness"),
        "first_token",
        "last_token",
        "reparameterised",
    )
    num_covered = F.size(array_distinct(flatten(collect_set("places"))))
    return (
        alignments.filter(col("consistency") >= rules.min_consistency)
        .groupBy(*DOCUMENT_KEY, *_ITEM_COLUMNS)
        .agg(
            (num_covered / col("item_tokens")).alias("coverage"),
            F.max(ranking_key).alias("best"),
        )
        .filter(
            (col("coverage") >= rules.min_coverage)
            | (col("best.length") >= rules.min_passage_tokens)
        )
        .select(*DOCUMENT_KEY, "item_id", "coverage", "best.*")
        .drop("length", "plainness")
    )
