"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from logtally.llm import queries
from logtally.storage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    near_duplicate_components,
    reference_remove_repeats,
    split_words,
)


@pytest.fixture(scope="module")
def folder(sample_root) -> str:
    return str(sample_root / "sf0.01")


def run_pipeline_stages(spark, docs_df, data_dir: str) -> list:
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_processes_previous_stage_output(spark, folder):
    stage_dfs = run_pipeline_stages(
        spark, queries.read_table(spark, folder, "documents"), folder
    )
    input_rows, filtered_rows, deduped_rows, stripped_rows, mixed_rows = (
        [tuple(row) for row in df.select("doc_id", "text").collect()]
        for df in stage_dfs[:5]
    )

    toxic_labels = dict(
        queries.read_table(spark, folder, "labels").select("doc_id", "toxic").collect()
    )
    dropped_by_label = Counter(
        toxic_labels.get(doc_id) for doc_id, _ in set(input_rows) - set(filtered_rows)
    )
    assert (
        set(filtered_rows) < set(input_rows)
        and dropped_by_label[1] >= 0.85 * sum(toxic_labels.values())
        and dropped_by_label[0] <= 2
    )

    canonical_ids = near_duplicate_components(filtered_rows, 5)
    assert sorted(deduped_rows) == sorted(
        row for row in filtered_rows if canonical_ids[row[0]] == row[0]
    )

    expected = reference_remove_repeats(deduped_rows, 100)
    assert all(
        len(expected[doc_id][1]) - 6 * len(expected[doc_id][0]) <= len(text.encode())
        for doc_id, text in stripped_rows
    )
    assert all(
        len(text.encode()) <= len(expected[doc_id][1]) for doc_id, text in stripped_rows
    )
    assert {
        doc_id
        for doc_id, (_, kept_bytes) in expected.items()
        if len(kept_bytes.strip()) > 6
    } <= dict(stripped_rows).keys()
    assert stage_dfs[3].filter(col("n_chars") != length("text")).isEmpty()

    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (stripped_rows, mixed_rows)
    )
    assert (
        set(mixed_rows) <= set(stripped_rows) and max(Counter(mixed_rows).values()) == 2
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    tokenized_rows = stage_dfs[5].select("doc_id", "n_tokens", "round_trip").collect()
    assert Counter(row.doc_id for row in tokenized_rows) == Counter(
        doc_id for doc_id, _ in mixed_rows
    )
    assert all(row.round_trip and row.n_tokens for row in tokenized_rows)
    assert Counter(
        corpus_pipeline.run(spark, folder)
        .select(*tokenized_rows[0].__fields__)
        .collect()
    ) == Counter(tokenized_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    base_df = documents(
        spark, [(*row, None, None) for row in EDGE_CASE_ROWS], "lang", "source"
    )
    docs_df = add_conflicting_columns(
        base_df.withColumn("n_chars", lit(None).cast("long"))
    )
    result_df = materialize(stage(spark, docs_df, folder))
    assert 8 in {row.doc_id for row in result_df.select("doc_id").collect()}
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)
    assert stage(spark, docs_df.limit(0), folder).collect() == []
