"""Tests for benchmark decontamination. All questions are synthetic."""

from __future__ import annotations

from quaybook.llm import decontamination, queries
from quaybook.llm.decontamination import (
    find_benchmark_matches,
    detect_contamination,
    drop_contaminated,
)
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

QUESTION_TEMPLATE = "{} walks {} {} to the old mill, and {} walks {} {} less than {} does. How far do {} and {} walk in all?"
BENCHMARK_ITEMS = [
    (
        1,
        QUESTION_TEMPLATE.format(
            "Alice", 12, "miles", "Bruno", 3, "miles", "Alice", "Alice", "Bruno"
        ),
    ),
    (2, generate_text(2, 80)),
    (3, "Which große river crosses both deserts?"),
    (4, "Add 11, 25, 37, 48, 52, 66, 71, 89 and 93."),
    (5, "Why not?"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


def test_matches_copies_but_not_superficially_similar_text(spark):
    cases = [
        (BENCHMARK_ITEMS[0][1], (1, False)),
        (BENCHMARK_ITEMS[0][1].upper(), (1, False)),
        (BENCHMARK_ITEMS[0][1].title(), (1, False)),
        (
            BENCHMARK_ITEMS[0][1].lower().replace(",", " |").replace(" ", "\n "),
            (1, False),
        ),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "1,200.5", "km", "Omar", "seven", "km", "Zoë", "Zoë", "Omar"
            ),
            (1, True),
        ),
        (" ".join(BENCHMARK_ITEMS[1][1].split()[30:45]), (2, False)),
        (BENCHMARK_ITEMS[2][1].upper(), (3, False)),
        (BENCHMARK_ITEMS[3][1], (4, False)),
        (
            QUESTION_TEMPLATE.format(
                "Ann", 12, "miles", "Ben", 3, "hours", "Cy", "Di", "Ed"
            ),
            None,
        ),
        (" ".join(BENCHMARK_ITEMS[1][1].split()[30:40]), None),
        ("Take 1, 2, 3, 4, 5, 6, 7, 8 and 9.", None),
        (BENCHMARK_ITEMS[4][1], None),
    ]
    rows = [
        (id_, f"{generate_text(id_ + 10, 30)} {text} {generate_text(id_ + 50, 30)}")
        for id_, (text, _) in enumerate(cases)
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    )
    expected = [(id_, *match, 31) for id_, (_, match) in enumerate(cases) if match]
    assert (
        values(matches, "doc_id", "item_id", "reparameterised", "first_token")
        == expected
    )


def test_matches_reparameterised_slot_heavy_questions_but_not_numeric_tables(spark):
    gift_template = (
        "{} has {} dollars. {} gives him {} dollars. How many dollars does {} have?"
    )
    conversion_template = "Convert {} miles to km. How many km is {} miles?"

    def format_numbers(start, unit=""):
        return ", ".join(f"{number} {unit}" for number in range(start, start + 40))

    items = [
        (1, gift_template.format("Tom", 5, "Ann", 3, "Tom")),
        (2, conversion_template.format(5, 12)),
        (3, f"sort the list {format_numbers(1)} and then {format_numbers(101)}"),
        (4, f"Add {format_numbers(1, 'kg')} and 93 kg."),
        (5, "How many feet are 3 miles?"),
        (
            6,
            f"{generate_text(6, 40)} Tom owes Ann 5 euros, Ann owes Joe 3 euros, Joe owes Tom 2 euros but {generate_text(7, 40)}",
        ),
    ]
    cases = [
        (gift_template.format("Sam", 8, "Eve", 4, "Sam"), (1, 1, 45)),
        (
            gift_template.format("Sam Lee", "two hundred", "Mary Jane", 4, "Sam Lee"),
            (1, 1, 49),
        ),
        (conversion_template.format(7, 30), (2, 1, 41)),
        (
            f"sort the list {format_numbers(201)} and then {format_numbers(301)}",
            (3, 1, 115),
        ),
        ("How many feet are 9 yards?", (5, 1, 36)),
        (
            "Cy owes Di 9 cents, Di owes Ed 6 cents, Ed owes Cy 4 cents but",
            (6, 16 / 96, 46),
        ),
        (gift_template.format("Sam", 8, "Eve", 8, "Joe"), None),
        ("Walk 7 yards to inches. So many inches is 30 yards.", None),
        (f"{format_numbers(201)} and then {format_numbers(301)}", None),
        (f"Take {format_numbers(201, 'kg')} and 9 kg.", None),
    ]
    rows = [
        (id_, f"{generate_text(id_ + 10, 30)} {text} {generate_text(id_ + 50, 30)}")
        for id_, (text, _) in enumerate(cases)
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, [*rows, (99, cases[0][0])]),
        make_benchmark_df(spark, items),
    )
    expected = [
        (id_, *match, 31, True) for id_, (_, match) in enumerate(cases) if match
    ]
    columns = (
        "doc_id",
        "item_id",
        "coverage",
        "last_token",
        "first_token",
        "reparameterised",
    )
    assert values(matches, *columns) == [*expected, (99, 1, 1, 15, 1, True)]


def test_multi_word_names_and_numbers_fill_one_slot(spark):
    def make_question(
        name_a,
        name_b,
        distance="two hundred twenty-five",
        difference="3 million",
        final_names=None,
    ):
        return QUESTION_TEMPLATE.format(
            name_a,
            distance,
            "km",
            name_b,
            difference,
            "km",
            name_a,
            *(final_names or (name_a, name_b)),
        )

    multi_word = make_question("Mary Jane Lee", "Jean-Luc Lee")
    single_word = BENCHMARK_ITEMS[0][1]
    inconsistent = make_question(
        "Ann Hart",
        "Omar Hart",
        distance="forty-one",
        difference="forty-one",
        final_names=("Cy Young", "Di Young"),
    )
    docs = make_documents_df(
        spark, [(1, f"so now {multi_word} say"), (2, single_word), (3, inconsistent)]
    )
    matches = find_benchmark_matches(
        docs, make_benchmark_df(spark, [(1, single_word), (2, multi_word)])
    )
    assert values(
        matches,
        "doc_id",
        "item_id",
        "consistency",
        "reparameterised",
        "first_token",
        "last_token",
    ) == [
        (1, 1, 1, True, 3, 42),
        (1, 2, 1, False, 3, 42),
        (2, 1, 1, False, 1, 26),
        (2, 2, 1, True, 1, 26),
    ]


def test_ignores_adjacent_capitalised_words_and_avoids_false_positives_on_long_names(
    spark,
):
    items = [
        (1, "Alice asks what the old miller once said to Alice"),
        (
            2,
            "The Upper Valley Water Board and the Lower Valley Joint Chamber of Trade are in dispute over which weir?",
        ),
    ]
    rows = [
        (1, "Question: Zoë asks what the old miller once said to Zoë. Answer: nothing"),
        (2, f"Question: {items[0][1]}. Answer: nothing"),
        (3, "Ann and the Duke of York are in town"),
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert values(
        matches, "doc_id", "consistency", "reparameterised", "first_token", "last_token"
    ) == [
        (1, 1, True, 2, 11),
        (2, 1, False, 2, 11),
    ]


def test_coverage_accumulates_across_alignments_with_independent_substitutions(spark):
    with_insertions = " ".join(
        word + " sic" * (i % 10 == 9)
        for i, word in enumerate(BENCHMARK_ITEMS[1][1].split())
    )
    two_variants = " ".join(
        QUESTION_TEMPLATE.format(a, 5, "km", b, 2, "km", a, a, b)
        for a, b in [("Ann", "Ben"), ("Cy", "Di")]
    )
    matches = find_benchmark_matches(
        make_documents_df(spark, [(1, with_insertions), (2, two_variants)]),
        make_benchmark_df(spark),
    )
    assert values(matches, "doc_id", "item_id", "coverage", "consistency") == [
        (1, 2, 1, 1),
        (2, 1, 1, 1),
    ]


def test_short_items_match_only_whole_lines_or_documents_including_symbols(spark):
    question = "What is 17 * 23?"
    items = [
        (1, question),
        (1, question),
        (2, "Größe?\nWhy not?"),
        (3, " \n"),
        (4, None),
    ]
    rows = [
        (1, question),
        (1, question),
        (
            2,
            f"{generate_text(1, 30)}\r\n\n  WHAT is\xa017*23 ?\r\n{generate_text(2, 30)}\n{question}",
        ),
        (3, "GRÖSSE?\nWHY NOT?\n"),
        (4, "What is 17 + 23?"),
        (5, "What is 1 7 * 23?"),
        (6, f"{generate_text(1, 30)} {question}"),
        (7, "\n"),
        (8, None),
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert values(
        matches,
        "doc_id",
        "item_id",
        "coverage",
        "first_token",
        "last_token",
        "reparameterised",
    ) == [
        (1, 1, 1, 1, 4, False),
        (2, 1, 1, 31, 34, False),
        (3, 2, 1, 1, 3, False),
    ]


def test_handles_edge_case_rows_with_multi_pass_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "KEYS_PER_PASS", 60)
    items = make_benchmark_df(
        spark,
        [
            (None, generate_text(4, 60)),
            (7, LONG_TEXT[-200:]),
            (7, LONG_TEXT[-200:]),
            (8, None),
            (9, ""),
        ],
    )
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    expected = [
        (id_, text in (generate_text(4, 60), LONG_TEXT), [7] * (id_ == 7))
        for id_, text in EDGE_CASE_ROWS
    ]
    assert values(
        detect_contamination(docs, items), "doc_id", "contaminated", "item_ids"
    ) == sort_rows(expected)
    clean_rows = [
        row for row in EDGE_CASE_ROWS if row[1] not in (generate_text(4, 60), LONG_TEXT)
    ]
    assert values(drop_contaminated(docs, items), "doc_id", "text") == sort_rows(
        clean_rows
    )


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        values(
            detect_contamination(make_documents_df(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    assert values(
        detect_contamination(
            make_documents_df(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [False]


def test_job_matches_brute_force_substring_search(spark):
    items = read_input_rows("sf0.01", "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            sorted(item_id for item_id, item in items if item.upper() in text.upper()),
        )
        for doc_id, text in read_input_rows("sf0.01")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert values(
        queries.benchmark_contamination(spark, data_dir("sf0.01")), "doc_id", "item_ids"
    ) == sorted(expected)
