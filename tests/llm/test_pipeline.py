from __future__ import annotations

import pytest

import corpus_pipeline
from quaybook.llm import queries
from quaybook.llm.byte_bpe import decode_documents
from quaybook.llm.tokenizing import resolve_tokenizer_path
from quaybook.runtime.scratch import materialize
from tests.comparing import data_dir, values
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_input_rows,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_input_rows("sf0.01", "labels", "doc_id", "quality")
        if quality
    }
    benchmark_items = [
        text for (text,) in read_input_rows("sf0.01", "benchmark", "text")
    ]
    texts = [
        text
        for doc_id, text in read_input_rows("sf0.01")
        if doc_id in high_quality_ids and len(text) > 2000
    ]
    first, second, third, *_ = dict.fromkeys(
        text for text in texts if not any(item in text for item in benchmark_items)
    )
    # Inject a low-quality document, two duplicates and a benchmark-contaminated document.
    injected_texts = [
        "!! ".join(third.upper().split()),
        first.replace(" ", "", 1),
        f"{second} more",
        f"{third} {benchmark_items[0]}",
    ]
    docs_df = make_documents_df(spark, enumerate([first, second, *injected_texts]))

    remaining_df = docs_df
    for stage_index, stage in enumerate(list(STAGES.values())[:-1]):
        remaining_df = materialize(stage(spark, remaining_df, input_dir))
        assert values(remaining_df, "doc_id") == [0, 1, *range(stage_index + 3, 6)]

    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr(
        "doc_id", "int(doc_id <> 2) AS quality", "0 AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, input_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    original_batch_bytes = spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_CONF)
    decoded_df = decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
    )
    assert values(decoded_df, "doc_id", "text") == [(0, first), (1, second)]
    assert (
        spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_CONF) == original_batch_bytes
    )


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name):
    docs_df = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result_df = STAGES[name](spark, docs_df, data_dir("sf0.001"))
    expected_blank_ids = {
        "quality_classifier": [],
        "exact_dedup": [3],
        "minhash_near_dedup": [1],
    }.get(name, [1, 2, 3])
    assert [
        doc_id
        for doc_id in values(materialize(result_df), "doc_id")
        if doc_id in (1, 2, 3)
    ] == expected_blank_ids
    assert result_df.dtypes == docs_df.dtypes or name == "byte_level_bpe"
    assert (
        values(STAGES[name](spark, make_documents_df(spark, []), data_dir("sf0.001")))
        == []
    )
