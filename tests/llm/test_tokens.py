from __future__ import annotations

import base64
import zlib
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from quaybook.llm import queries
from quaybook.llm.byte_bpe import decode_documents, encode_documents
from quaybook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from quaybook.llm.token_files import (
    decode_values,
    encode_values,
    read_blocks,
    read_token_files,
    write_token_files,
)
from quaybook.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.building import make_df
from tests.comparing import data_dir, values
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

# Published pre-tokenization regex for the byte-level vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("as'Σİé́à1!東🙂   \n\n\r\t\x1c\x85\xa0 　", max_size=30), max_size=5
)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def batch_encoder(name):
    return BatchEncoder(library(name).to_str(), plain_specials=False)


def reference_encode(name, text):
    return library(name).encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(database=None, deadline=None, max_examples=500)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    actual = batch_encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_encode(name, text).ids for text in texts
    ]


def test_texts_are_not_chunked_with_prepend_normalizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = BatchEncoder(tokenizer.to_str(), plain_specials=False, cache_bytes=0)
    texts = [generate_text(1, 900), generate_text(2, 900)]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
            tokenizer.encode(text).ids for text in texts
        ]


def test_round_trip_job_matches_tiktoken(spark):
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoder = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_input_rows("sf0.01")
        for ids in [reference_encoder.encode_ordinary(text)]
    ]
    assert values(queries.byte_bpe_round_trip(spark, data_dir("sf0.01"))) == sorted(
        expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_ids_and_offsets_match_reference_and_round_trip(spark, rows):
    encoded_df = encode_documents(
        with_clashing_columns(make_documents_df(spark, rows)),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    actual = [
        (doc_id, ids, list(zip(starts, ends, strict=True)))
        for doc_id, ids, starts, ends in values(encoded_df)
    ]
    encodings = [
        (doc_id, reference_encode(BYTE_TOKENIZER, text)) for doc_id, text in rows
    ]
    assert actual == sort_rows(
        (doc_id, encoding.ids, encoding.offsets) for doc_id, encoding in encodings
    )
    decoded_df = decode_documents(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert values(decoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_special_token_literal_is_encoded_as_plain_text(spark):
    encoded_df = encode_documents(
        make_documents_df(spark, [(1, "<|endoftext|>")]),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert (
        library(BYTE_TOKENIZER).token_to_id("<|endoftext|>")
        not in values(encoded_df, "token_ids")[0]
    )


def test_decoding_preserves_bytes_when_ids_are_split_mid_character(spark):
    ids = reference_encode(BYTE_TOKENIZER, "a🙂b").ids
    rows = [(1, ids[:2]), (2, ids[2:]), (3, None), (4, [ids[0], None, -5, 10**6])]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, token_ids array<int>", rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    _, raw_bytes, texts = zip(*values(decoded_df), strict=True)
    assert (raw_bytes[0] + raw_bytes[1]).decode() == "a🙂b"
    assert texts == ("a�", "��b", "", "a���")


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        )


def test_each_control_byte_encodes_four_value_lengths():
    control, data = encode_values(np.array([1, 256, 65536, 2**24, 255]))
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_encoded_values_round_trip(numbers):
    assert (
        decode_values(*encode_values(np.array(numbers, np.uint32)))[
            : len(numbers)
        ].tolist()
        == numbers
    )


def test_token_file_job_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sorted(read_input_rows("sf0.01")):
        ids = np.array([*reference_encode(WORD_TOKENIZER, text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.token_file_contents(spark, data_dir("sf0.01"))) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_files_contain_all_rows_in_order(spark, tmp_path, as_if_large, rows):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_clashing_columns(make_documents_df(spark, rows)),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        70_000,
    )
    actual = values(read_token_files(spark, output_dir), "start", "doc_id", "token_ids")
    assert sort_rows(row[1:] for row in actual) == sort_rows(
        (doc_id, [*reference_encode(WORD_TOKENIZER, text).ids, 70_000])
        for doc_id, text in rows
    )
    assert [row[1] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_ or 0)
    )
    assert [row[0] for row in actual] == np.cumsum(
        [0, *(len(row[2]) for row in actual)]
    )[:-1].tolist()


def test_frequent_ids_use_one_byte_and_corruption_is_detected(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "zebra " * 9999)])
    output_dir = tmp_path / "tokens"
    ((name, size),) = values(
        write_token_files(
            docs_df, str(output_dir), resolve_tokenizer_path(WORD_TOKENIZER), 2
        ),
        "file",
        "bytes",
    )
    assert size == (output_dir / name).stat().st_size < 1.26 * 10_000
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), resolve_tokenizer_path(WORD_TOKENIZER), 2
        )

    # Deliberately corrupt the last byte.
    (output_dir / name).write_bytes((output_dir / name).read_bytes()[:-1] + b"\0")
    with (output_dir / name).open("rb") as stream, pytest.raises(
        ValueError, match="damaged"
    ):
        list(read_blocks(stream))
