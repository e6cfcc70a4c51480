"""Licence detection by canonical digest, using only DataFrame operations.

Known licence texts and documents are normalized to a canonical form and joined on its SHA-256. A match must cover a
whole document, paragraph or line, so text with a modified clause or an inserted "not" never matches. Normalization
follows the public SPDX matching guidelines: it lowercases the text, strips punctuation, comment markers, list numbers
and copyright lines, and standardizes spelling variants.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from quaybook.llm.corpus import (
    DOCUMENT_KEY,
    save_step,
    select_texts,
    sanitize_text,
    join_document_results,
)
from quaybook.llm.licence_texts import iter_licence_texts

# Larger catalogues use a shuffle join on the digest instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 500_000

# Maps spelling variants found in licences to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "programme": "program",
    "share alike": "sharealike",
    "sub licens": "sublicens",
    "whilst": "while",
    "wilful": "willful",
}

# Copyright lines must have a symbol, year or placeholder, since wrapped prose can also start with "copyright notice".
_LINE_PREFIX = r"^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|[©0-9\[<{])|©|\(c\)[ \t]*+[0-9]{4})[^\n]*+"
_RIGHTS_RESERVED = r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
_LIST_NUMBER = r"\(?(?:[0-9]{1,2}|[a-h]|[ivx]{1,4}(?=\)))[.)](?=[ \t]++\p{L})"
_IGNORED_TEXT_PATTERN = (
    f"(?md){_LINE_PREFIX}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_NUMBER})"
)
_PARTS_SCHEMA = "array<struct<scope: string, number: int, part: string>>"


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as a DataFrame with `licence` and `text` columns."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*iter_licence_texts(), strict=True))),
            ["licence", "text"],
        )
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the text's canonical form, or null if that form is empty."""
    return _digest(_canonicalize_lines(text))


def find_licence_matches(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find every document, paragraph or line in `docs` that fully matches a `catalogue` (licence, text) entry.

    Returns `doc_id`, `text_hash`, `licence`, `digest`, the match `scope` (document, paragraph or line), and the 1-based
    `number` of the paragraph or line. A single-line paragraph is reported with line scope, and a paragraph that spans
    the whole text with document scope.
    """
    digests = catalogue.select(
        "licence", canonical_digest(sanitize_text()).alias("digest")
    )
    saved_digests = save_step(digests.distinct())
    valid_digests = saved_digests.rows.dropna()

    def enumerate_parts(scope: str, parts: Column | str) -> Column:
        """Tag each part with its scope and number. Skip a sole paragraph or line, which the document scope covers."""
        num_parts = size(parts)
        zipped = arrays_zip(
            array_repeat(lit(scope), num_parts), sequence(lit(1), num_parts), parts
        )
        return when(
            (num_parts > 1) | (scope == "document"), zipped.cast(_PARTS_SCHEMA)
        ).otherwise(array())

    canonical_docs = select_texts(docs).select(
        *DOCUMENT_KEY, _canonicalize_lines(col("text")).alias("text")
    )
    split_docs = canonical_docs.withColumns(
        {"lines": split("text", "\n"), "paragraphs": split("text", r"\n *+\n[ \n]*+")}
    )
    parts_by_scope = (
        enumerate_parts("document", array("text")),
        enumerate_parts("paragraph", "paragraphs"),
        enumerate_parts("line", "lines"),
    )
    is_single_line_paragraph = (col("scope") == "paragraph") & ~btrim(
        "part", lit(" \n")
    ).contains("\n")
    parts = split_docs.select(*DOCUMENT_KEY, inline(concat(*parts_by_scope))).filter(
        ~is_single_line_paragraph
    )
    return (
        parts.select(
            *DOCUMENT_KEY,
            "scope",
            "number",
            coalesce(_digest(col("part")), lit("")).alias("digest"),
        )
        .join(
            (
                broadcast(valid_digests)
                if saved_digests.count <= MAX_BROADCAST_DIGESTS
                else valid_digests
            ),
            "digest",
        )
        .select(*DOCUMENT_KEY, "licence", "digest", "scope", "number")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's document key, sorted `licences`, `is_licence_text` (whole-document match) and `matches`.

    Uses the built-in catalogue by default. Catalogue rows with a null or with no words are ignored, and a text listed
    under several licences matches all of them. Null and empty documents match nothing and get empty arrays.
    """
    matches = find_licence_matches(
        docs, builtin_licences(docs.sparkSession) if catalogue is None else catalogue
    )
    matches_agg = sort_array(collect_set(struct("scope", "number", "licence"))).alias(
        "matches"
    )
    results = join_document_results(
        docs, matches.groupBy(*DOCUMENT_KEY).agg(matches_agg)
    )
    return results.withColumn("matches", coalesce("matches", array())).select(
        *DOCUMENT_KEY,
        sort_array(array_distinct("matches.licence")).alias("licences"),
        array_contains("matches.scope", "document").alias("is_licence_text"),
        "matches",
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize text to lowercase words, spaces and newlines, removing copyright lines and list numbers."""
    lowercased = replace(lower(text), lit("&"), lit(" and "))
    return regexp_replace(
        regexp_replace(lowercased, _IGNORED_TEXT_PATTERN, ""),
        r"[^a-z \n\p{L}\p{N}]++",
        " ",
    )


def _digest(lines: Column) -> Column:
    words = trim(regexp_replace(replace(lines, lit("\n"), lit(" ")), "  ++", " "))
    spelling_normalized = reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        words,
    )
    canonical_text = regexp_replace(
        spelling_normalized, r"(?: |(?<=pl))v(?:ersion)? ?(?=[0-9])", " "
    )
    return when(btrim(lines, lit(" \n")) != "", sha2(canonical_text, 256))
