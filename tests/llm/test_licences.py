"""The copyright holders and additional licences are synthetic test data."""

from __future__ import annotations

import textwrap

from pyspark.sql.functions import col, count_distinct

from quaybook.llm import licences, queries
from quaybook.llm.licence_texts import LICENCE_TEXTS
from quaybook.llm.licences import builtin_licences, canonical_digest, scan_licences
from tests.building import make_df
from tests.comparing import data_dir, values
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
)


def test_full_text_match_ignores_formatting_but_rejects_modified_terms(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    commented = textwrap.fill(
        mit, 50, initial_indent=" * ", subsequent_indent=" * "
    ).replace("\n", "\r\n")
    bsd_variant = (
        bsd.replace("HOLDER OR", "OWNER OR")
        .replace("1.", "(a)")
        .replace("2.", "*")
        .replace(" and ", " & ")
    )
    cases = [
        (f"The MIT Licence (MIT)\n\nCopyright (c) 2031 Ada Example\n\n{mit}", ["MIT"]),
        (
            f"/*\n * © Example Ltd\n{commented.upper().replace('SUBLICENSE', 'SUB-LICENCE')}\n */",
            ["MIT"],
        ),
        (
            f"Copyright 2030, Example\nAll rights reserved.\n\n{bsd_variant}",
            ["BSD-3-Clause"],
        ),
        (
            LICENCE_TEXTS["BSD-2-Clause"].replace(
                "above copyright", "above\ncopyright"
            ),
            ["BSD-2-Clause"],
        ),
        (mit.replace("is hereby granted", "is not hereby granted"), []),
        (f"{mit} Use it only on weekdays.", []),
        ("Copyright 2031 Ada Example", []),
    ]
    result_df = scan_licences(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    expected = [(id_, names, bool(names)) for id_, (_, names) in enumerate(cases)]
    assert values(result_df, "doc_id", "licences", "is_licence_text") == expected


def test_notices_match_as_whole_lines_or_paragraphs(spark):
    text = f"{generate_text(1, 9)}\nReleased under the GPLv3.\n#\n{LICENCE_TEXTS['MPL-2.0']}\n\nNot licensed under the MIT License."
    (matches,) = values(scan_licences(make_documents_df(spark, [(1, text)])), "matches")
    assert [tuple(match.values()) for match in matches] == [
        ("line", 2, "GPL-3.0-only"),
        ("paragraph", 2, "MPL-2.0"),
    ]


def test_each_builtin_digest_maps_to_one_licence(spark):
    by_digest = builtin_licences(spark).groupBy(
        canonical_digest(col("text")).alias("digest")
    )
    assert (
        values(
            by_digest.agg(count_distinct("licence").alias("n")).filter(
                "n > 1 OR digest IS NULL"
            )
        )
        == []
    )


def test_handles_edge_case_rows_when_catalogue_exceeds_broadcast_limit(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(licences, "MAX_BROADCAST_DIGESTS", 0)
    known_licences = [
        ("A", generate_text(4, 60)),
        ("A", generate_text(4, 60)),
        ("B", generate_text(4, 60)),
        ("Long", LONG_TEXT),
    ]
    catalogue_df = make_df(
        spark,
        "licence string, text string",
        [*known_licences, (None, "x"), ("C", None), ("D", "...")],
    )
    result_df = scan_licences(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), catalogue_df
    )
    expected = [
        (
            id_,
            sorted(
                {name for name, licence_text in known_licences if licence_text == text}
            ),
        )
        for id_, text in EDGE_CASE_ROWS
    ]
    assert values(result_df, "doc_id", "licences") == sort_rows(expected)
    assert values(scan_licences(make_documents_df(spark, []), catalogue_df)) == []
    assert values(
        scan_licences(make_documents_df(spark, [(1, "x")]), catalogue_df.limit(0)),
        "licences",
    ) == [[]]


def test_licence_job_matches_exact_line_search(spark):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc_id,
            [name for name, notice in notices.items() if notice in text.split("\n")],
        )
        for doc_id, text in read_input_rows("sf0.01")
    ]
    assert values(
        queries.document_licences(spark, data_dir("sf0.01")), "doc_id", "licences"
    ) == sorted(expected)
