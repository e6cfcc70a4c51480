from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.llm.arrays import RaggedArray, sizes_to_offsets, iter_chunks
from quaybook.llm.fitting import minimize
from quaybook.llm.ngram_shards import pack_varints, unpack_varints
from quaybook.llm.words import Words, hash_shingles

TEXTS_STRATEGY = st.lists(
    st.text("ab\x00é \n\t\x1f", max_size=40) | st.text("ab", max_size=30), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words.of(pa.array(["cut off", *texts])[1:]).hashes()
    words = [text.encode().split() for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_shingles_do_not_cross_text_boundaries():
    shingles = hash_shingles(
        Words.of(pa.array(["a b c a b", "a", "", "b a b"])).hashes(), 2
    )
    assert shingles.sizes.tolist() == [4, 0, 0, 2]
    assert shingles[0][0] == shingles[0][3] == shingles[3][1] != shingles[3][0]


def test_chunking_preserves_all_rows_without_splitting_texts():
    texts = ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=10)
    ]
    assert chunks == [texts[:3], texts[3:4], texts[4:]]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=8), max_size=5))
def test_varints_round_trip(rows):
    numbers = RaggedArray(
        np.array(sum(rows, []), np.int64), sizes_to_offsets(list(map(len, rows)))
    )
    assert [row.tolist() for row in unpack_varints(pack_varints(numbers))] == rows


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert np.allclose(minimize(rosenbrock, np.zeros(2)), [1, 1], atol=0.01)
