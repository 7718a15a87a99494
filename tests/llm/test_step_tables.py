"""Tests that queries clean up their intermediate tables, leaving only the result in the shared folder."""

from __future__ import annotations

import pytest

from logtally import storage
from logtally.llm import queries


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.balanced_shards, queries.repeated_passages]
)
def test_only_result_table_remains_on_disk(spark, sample_root, query):
    data_dir = str(sample_root / "sf0.001")
    step_glob = f"{storage.get_shared_folder(spark)}/logtally-step-*"
    paths_before = set(storage.find(spark, step_glob))
    result_df = query(spark, data_dir)
    assert len(set(storage.find(spark, step_glob)) - paths_before) == 1
    assert (
        len(result_df.collect())
        == queries.read_table(spark, data_dir, "documents").count()
    )
    storage.release(result_df)
    assert set(storage.find(spark, step_glob)) == paths_before
