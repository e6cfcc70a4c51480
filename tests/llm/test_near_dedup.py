from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.llm import queries
from quaybook.llm.alignment import banded_edit_distance
from quaybook.llm.near_dedup import (
    BLOCK_WORDS,
    drop_near_duplicates,
    find_near_duplicates,
)
from quaybook.llm.order_minhash import OrderMinHash, hash_lowercase_words
from quaybook.llm.verification import NearDuplicateVerifier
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


def edit_distance(first, second):
    previous_row = list(range(len(second) + 1))
    for i, first_word in enumerate(first, 1):
        current_row = [i]
        for j, second_word in enumerate(second):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (first_word != second_word),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def reference_near_dedup(rows):
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    shingle_counts = {
        doc_id: Counter(zip(*(tokens[offset:] for offset in range(5))))
        for doc_id, tokens in words.items()
    }
    shingle_sets = {
        doc_id: {(shingle, i) for shingle in counts for i in range(counts[shingle])}
        for doc_id, counts in shingle_counts.items()
    }
    class_ids = {doc_id: doc_id for doc_id in words}
    for a, b in combinations(words, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        is_similar = overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
        if class_ids[a] != class_ids[b] and (is_similar or words[a] == words[b]):
            if words[a] == words[b] or 5 * edit_distance(words[a], words[b]) <= max(
                len(words[a]), len(words[b])
            ):
                min_id, max_id = sorted((class_ids[a], class_ids[b]))
                class_ids = {
                    doc_id: min_id if class_id == max_id else class_id
                    for doc_id, class_id in class_ids.items()
                }
    return sorted(class_ids.items())


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicate_clusters():
    """Generate a loose cluster (a third of the rows), a long chain of small edits, and texts sharing only a prefix."""
    rng = random.Random(3)
    chain = [generate_text(1, 100)]
    while len(chain) < 60:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(generate_text(2, 120), rng.randrange(6), rng)
        for _ in range(90)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 70)} {generate_text(100 + i, rng.randrange(4, 60))}"
        for i in range(120)
    ]
    return list(enumerate(rng.sample([*chain, *cluster, *shared_prefix_texts], 270)))


@settings(database=None, deadline=None, max_examples=400)
@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2, st.integers(0, 14))
def test_banded_edit_distance_is_exact_within_band(first, second, max_edits):
    actual = banded_edit_distance(np.array(first), np.array(second), max_edits)
    distance = edit_distance(first, second)
    assert actual == (distance if distance <= max_edits else None)


def test_banded_edit_distance_is_exact_for_wide_band():
    first, second = (
        np.random.default_rng(seed).integers(0, 3, 400 + 30 * seed) for seed in (0, 1)
    )
    distance = edit_distance(first, second)
    assert [
        banded_edit_distance(first, second, distance + slack) for slack in (-1, 0, 50)
    ] == [None, distance, distance]


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash, (a, b) = OrderMinHash(bands=400), (
        generate_text(1, 500),
        generate_text(2, 500),
    )
    texts = pa.array([f"{a} {b}", f"{a}\n{b}".upper(), f"{b} {a}", f"{a} {b} {a} {b}"])
    baseline, *variants = minhash.buckets(
        minhash.labelled_shingles(hash_lowercase_words(texts))
    )
    assert [np.mean(baseline == variant) for variant in variants] == pytest.approx(
        [1, 1 / 4, 1 / 8], abs=0.07
    )


@pytest.mark.parametrize("block_words", [BLOCK_WORDS, 1500, 200])
def test_classes_match_brute_force_for_any_block_size(spark, block_words):
    rows = generate_near_duplicate_clusters()
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_words=block_words
    )
    assert values(result_df, "doc_id", "class_id") == reference_near_dedup(rows)
    assert values(result_df.filter("kept"), "doc_id", "class_size") == sorted(
        Counter(values(result_df, "class_id")).items()
    )


def test_verification_cost_is_linear_in_chain_length(spark, monkeypatch):
    rng = random.Random(5)
    chain = [generate_text(1, 100)]
    tile_row_counts = []
    original_merged = NearDuplicateVerifier._merged
    while len(chain) < 1000:
        words = chain[-1].split()
        words[rng.randrange(len(words))] = f"new{len(chain)}"
        chain.append(" ".join(words))

    def record_tile_row_count(verifier, previous, tiles_df):
        tile_row_counts.append(tiles_df.count())
        return original_merged(verifier, previous, tiles_df)

    monkeypatch.setattr(NearDuplicateVerifier, "_merged", record_tile_row_count)
    assert set(
        values(
            find_near_duplicates(
                make_documents_df(spark, enumerate(chain)), block_words=4000
            ),
            "class_id",
        )
    ) == {0}
    assert sum(tile_row_counts) < OrderMinHash().bands * len(chain)


def test_near_duplicate_job_matches_brute_force(spark):
    result_df = queries.near_duplicate_classes(spark, data_dir("sf0.001"))
    assert values(result_df, "doc_id", "class_id") == reference_near_dedup(
        read_input_rows("sf0.001")
    )


def test_texts_with_reordered_shingles_are_not_near_duplicates(spark):
    rows = [
        (1, f"{generate_text(1, 80)} {generate_text(2, 420)}"),
        (2, f"{generate_text(2, 420)} {generate_text(1, 80)}"),
    ]
    assert values(find_near_duplicates(make_documents_df(spark, rows)), "class_id") == [
        1,
        2,
    ]


def test_deduplicates_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, apply_random_edits(LONG_TEXT, 300, random.Random(1)))]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 10, 11, 12, 13)
    )


def test_empty_input_returns_no_classes(spark):
    assert values(find_near_duplicates(make_documents_df(spark, []))) == []
