"""The pipeline's stages, on documents with planted cases that are made up for the test."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from homefeed.storage.scratch import stage
from tests.llm.support import EDGE_CASE_ROWS, documents, table, with_conflicting_columns
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stored_docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    rows = [
        (100 + doc["doc_id"], doc["text"], doc["lang"], doc["source"])
        for doc in stored_docs
    ]
    longest_text = max((text for _, text, *_ in rows), key=len)
    benchmark_text = pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0].as_py()
    injected_rows = [
        (1001, "12345 !!!"),
        (1002, "αυτό δεν είναι καμία από τις γλώσσες"),
        (1003, longest_text),
        (1004, longest_text + " indeed"),
        (1005, f"{longest_text[:900]} {benchmark_text.upper()}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], *injected_rows, *EDGE_CASE_ROWS])
    )
    id_counts_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        input_df, docs = docs, stage(transform(spark, docs, data_dir))
        assert name == "token_output" or docs.dtypes == input_df.dtypes
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )

    language_filtered, deduplicated, decontaminated, mixed, written = (
        id_counts_by_stage.values()
    )
    assert {row[0] for row in rows} | {1003, 1004} <= set(language_filtered)
    assert not {1, 2, 3, 1001, 1002} & set(language_filtered)
    assert (
        language_filtered[100],
        deduplicated[100],
        deduplicated[1003],
        deduplicated[1004],
    ) == (2, 1, 0, 0)
    assert (
        1005 in deduplicated
        and 1005 not in decontaminated
        and len(decontaminated) > 0.8 * len(rows)
    )
    assert set(mixed) < set(decontaminated) and 2 <= max(mixed.values()) <= 3
    assert written == mixed


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens")
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
