from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from quaybook.llm import katz, katz_training, queries
from quaybook.llm.katz import KatzModel
from quaybook.llm.katz_training import good_turing_discounts, train_katz
from tests.comparing import data_dir, values
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

START, END, UNKNOWN = "start", "end", "unknown"


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.events(text)):
            for offset in range(order):
                self.after[context[offset:]][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, words in self.after.items()
            for count in words.values()
        )
        self.shares = [
            good_turing_discounts(
                [count_of_counts[length, count] for count in range(7)]
            )
            for length in range(order)
        ]
        self.seen, self.backoff = cache(self._seen), cache(self._backoff)

    def events(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i : i + self.order - 1]), word)
            for i, word in enumerate(tokens(text))
        ]

    def probability(self, context, word):
        if context[:2] == (START, START):
            return self.probability(context[1:], word)
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id, text):
        unigram_counts = self.after[()]
        total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        base_score = sum(
            log10((unigram_counts[word] + 0.5) / total) for word in tokens(text)
        )
        score = sum(log10(self.probability(*event)) for event in self.events(text))
        return (
            doc_id,
            len(tokens(text)),
            sum(word in unigram_counts for word in tokens(text)),
            base_score,
            score,
        )

    def _seen(self, context):
        counts = self.after[context]
        discounted = {
            word: count * self.shares[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        return {word: count / total for word, count in discounted.items()}

    def _backoff(self, context):
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)


def assert_close(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in sort_rows(expected)]
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row[3:] == pytest.approx(expected_row[3:], rel=1e-9, abs=1e-9)


def test_discounts_follow_good_turing():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert sum(
        count * num_ngrams * (1 - discounts[count])
        for count, num_ngrams in enumerate(count_of_counts)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 5, 90, 0, 0, 0, 0]) == [1, 0.5, 1, 1, 1, 1, 1]


def test_reference_model_distributions_sum_to_one():
    reference = ReferenceKatzModel(
        [
            *(generate_text(seed, 40, 300) for seed in range(30)),
            *["always the same"] * 9,
        ],
        3,
    )
    for context in [
        *list(reference.after)[::40],
        (b"always", b"the"),
        (b"never", b"seen"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "frequent_words"), [(2, 1), (2, 200), (3, 200), (4, 10**6)]
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, tmp_path, monkeypatch, order, frequent_words
):
    monkeypatch.setattr(katz_training, "MAX_FREQUENT_WORDS", frequent_words)
    rows = [
        (id_, generate_text(id_, id_ % 90, 2500) if id_ % 3 else "Always the SAME É")
        for id_ in range(240)
    ]
    train_katz(make_documents_df(spark, rows[:180]), str(tmp_path / "model"), order)
    monkeypatch.setattr(katz, "SHARD_TOKENS", 200)
    actual = values(
        KatzModel(spark, str(tmp_path / "model")).score(make_documents_df(spark, rows))
    )
    reference = ReferenceKatzModel([text for _, text in rows[:180]], order)
    assert_close(actual, [reference.row(*row) for row in rows])


@pytest.mark.parametrize("learnt", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, learnt):
    model = train_katz(
        with_clashing_columns(make_documents_df(spark, learnt)), str(tmp_path / "model")
    )
    reference = ReferenceKatzModel([text for _, text in learnt], 2)
    actual = values(
        model.score(with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)))
    )
    assert_close(actual, [reference.row(*row) for row in EDGE_CASE_ROWS])
    assert values(model.score(make_documents_df(spark, []))) == []


def test_job_excludes_held_out_fold_from_training_and_beats_unigram_baseline(spark):
    rows = read_input_rows("sf0.01")
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out], 2
    )
    scores = queries.language_model_scores(spark, data_dir("sf0.01"))
    assert_close(
        values(scores.drop("held_out", "train_tokens")),
        [reference.row(*row) for row in rows],
    )
    assert values(scores.filter("held_out"), "doc_id") == sorted(held_out)
    assert set(values(scores, "train_tokens")) == {reference.after[()].total()}
    assert values(
        scores.filter("held_out").selectExpr("sum(score) > sum(base_score)")
    ) == [True]
