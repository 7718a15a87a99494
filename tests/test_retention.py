"""Tests for record retention and expiration."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logtally import storage
from logtally.jobs.retention import IncompletePurgeError, RecordStore
from logtally.sources.tables import SCHEMAS
from tests.support import (
    row_multiset,
    get_file_mtimes,
    make_df,
    collect_rows,
    stopping_at,
)

OLD, NEW = date(2024, 1, 1), date(2024, 1, 2)
RECORDS = [
    ("old", "01/Jan/2024", "GET", "/a?user=1", "200"),
    ("old", "01/Jan/2024", "POST", "/a#top", "200"),
    ("old", "01/Jan/2024", "GET", None, ""),
    ("undated", "31/Feb/2024", "GET", "", None),
    ("new", "02/Jan/2024", "GET", "/a?user=2", "200"),
    ("new", "02/Jan/2024", "GET", "/a?user=2", "200"),
]
EXPIRED_SUMMARY_ROWS = [
    ("summary", OLD, None, "/a", "200", 2),
    ("summary", OLD, None, None, "", 1),
    ("summary", None, None, "", None, 1),
    ("detail", NEW, "new", "/a?user=2", "200", 2),
]


@pytest.fixture
def store(spark, tmp_path) -> RecordStore:
    store = RecordStore(spark, str(tmp_path))
    store.add(make_df(spark, RECORDS, SCHEMAS["request_archive"]), "first")
    return store


def read_stored_visitors(store_dir: Path) -> set[str]:
    files = store_dir.rglob("*.parquet")
    return {
        visitor
        for file in files
        for visitor in pq.ParquetFile(file).read()["visitor"].to_pylist()
    } - {None}


def test_expire_purges_old_records_without_rewriting_retained_partitions(
    store, tmp_path
):
    retained_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path).items()
        if str(NEW) in file
    }
    store.expire(before=NEW)
    assert row_multiset(store.counts()) == row_multiset(EXPIRED_SUMMARY_ROWS)
    assert collect_rows(store.records()) == [(NEW, *record) for record in RECORDS[-2:]]
    assert read_stored_visitors(tmp_path) == {"new"}
    assert (
        retained_mtimes and retained_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )


def test_replays_are_idempotent_and_late_records_merge_into_summary(
    spark, store, tmp_path
):
    late_df = make_df(spark, RECORDS[:1], SCHEMAS["request_archive"])
    store.expire(before=NEW)
    mtimes_before = get_file_mtimes(tmp_path)
    store.add(late_df, "first")
    store.expire(before=NEW)
    assert get_file_mtimes(tmp_path) == mtimes_before

    store.add(late_df, "late")
    store.expire(before=NEW)
    assert row_multiset(store.counts()) == row_multiset(
        [("summary", OLD, None, "/a", "200", 3), *EXPIRED_SUMMARY_ROWS[1:]]
    )
    assert read_stored_visitors(tmp_path) == {"new"}


@pytest.mark.parametrize("step", ["write_text", "remove_own"])
def test_expire_resumes_after_interruption(store, tmp_path, step):
    with stopping_at(storage, step):
        store.expire(before=NEW)
    assert sum(row[-1] for row in collect_rows(store.counts())) == len(RECORDS)
    store.expire(before=NEW)
    assert row_multiset(store.counts()) == row_multiset(EXPIRED_SUMMARY_ROWS)
    assert read_stored_visitors(tmp_path) == {"new"}


@pytest.mark.parametrize("step", ["write_text", "remove_own"])
def test_expire_resumes_after_restart_but_raises_until_unowned_directories_are_removed(
    spark, store, tmp_path, step
):
    with stopping_at(storage, step):
        store.expire(before=NEW)
    restarted_store = RecordStore(spark, str(tmp_path))
    for _ in range(2):
        with pytest.raises(IncompletePurgeError) as exc_info:
            restarted_store.expire(before=NEW)
    assert row_multiset(restarted_store.counts()) == row_multiset(EXPIRED_SUMMARY_ROWS)
    assert [path.rpartition("=")[2] for path in exc_info.value.folders] == [
        "detail_2024-01-01",
        "detail_none",
    ]
    assert read_stored_visitors(tmp_path) == {"old", "undated", "new"}

    for path in exc_info.value.folders:
        shutil.rmtree(path.removeprefix("file:"))
    restarted_store.expire(before=NEW)
    assert row_multiset(restarted_store.counts()) == row_multiset(
        EXPIRED_SUMMARY_ROWS
    ) and read_stored_visitors(tmp_path) == {"new"}
