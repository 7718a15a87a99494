"""A partitioned Parquet table with exactly-once batch writes.

In-place updates could lose or duplicate rows if a job failed mid-write. Instead, new rows are
written to a new folder, and a small commit file then records the folders that make up each
partition and the batches that have been committed::

    data/<version>/part=2024-01-31/*.parquet
    commits/0000000007.json

Files are immutable, and only the latest commit file is needed. A DataFrame reads a snapshot that
stays valid for ``RETAINED_COMMITS`` further commits, or until ``purge`` is called.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from logtally import storage
from logtally.sources.tables import read_folders

NULL_PARTITION = "none"
RETAINED_COMMITS = 8
# Number of same-generation folders that are compacted into one folder of the next generation.
FAN_IN = 8

CombineFn = Callable[[DataFrame], DataFrame]


def partition_name(value: Column) -> Column:
    """Return the partition name for a date or numeric value."""
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


def distinct_partitions(df: DataFrame, value: Column) -> set[str]:
    """Collect the distinct partition names of ``value``, which must have low cardinality (e.g. dates)."""
    values_df = df.select(value.alias("part")).distinct()
    return {name for (name,) in values_df.select(partition_name(col("part"))).collect()}


@dataclass(frozen=True)
class _Commit:
    """Commit metadata: each partition's versions and their generations (oldest first), and the inputs applied.

    Numeric batch IDs are stored as ranges, so a stream's consecutive batches need only two numbers.
    """

    number: int = 0
    versions: dict[str, dict[str, int]] = field(default_factory=dict)
    batch_ranges: list[list[int]] = field(default_factory=list)
    batch_names: list[str] = field(default_factory=list)
    notes: dict[str, list[int]] = field(default_factory=dict)
    source_versions: dict[str, list[str]] = field(default_factory=dict)

    def has(self, batch_id: int | str | None) -> bool:
        if isinstance(batch_id, int):
            return any(low <= batch_id <= high for low, high in self.batch_ranges)
        return batch_id in self.batch_names

    def including(self, batch_id: int | str | None) -> _Commit:
        if not isinstance(batch_id, int):
            return (
                replace(self, batch_names=[*self.batch_names, batch_id])
                if batch_id
                else self
            )
        adjacent_ranges = [
            bounds
            for bounds in self.batch_ranges
            if bounds[0] - 1 <= batch_id <= bounds[1] + 1
        ]
        endpoints = [
            batch_id,
            *(bound for bounds in adjacent_ranges for bound in bounds),
        ]
        other_ranges = [
            bounds for bounds in self.batch_ranges if bounds not in adjacent_ranges
        ]
        return replace(
            self, batch_ranges=[*other_ranges, [min(endpoints), max(endpoints)]]
        )

    def folders(self, partitions: Iterable[str] | None = None) -> set[tuple[str, str]]:
        """Return the (version, partition) pair of each folder referenced by this commit."""
        names = (
            self.versions if partitions is None else self.versions.keys() & partitions
        )
        return {(version, name) for name in names for version in self.versions[name]}


class VersionedTable:
    """A versioned table stored in ``folder``, optionally partitioned by a column expression.

    ``combine`` merges the partial aggregates of appended batches, such as counts, into final rows.
    The table assumes a single writer. A concurrent writer fails if its commit number is already taken.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_expr: Column | None = None,
        combine: CombineFn = lambda df: df,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._partition = partition_expr
        self._combine = combine
        # Folders and commits this instance wrote and may delete. Each folder maps to the last commit that used it.
        self._own_folders: dict[tuple[str, str], int] = {}
        self._own_commits: list[int] = []

    @property
    def commits(self) -> int:
        """The number of commits made to the table."""
        return self._last_commit().number

    @property
    def notes(self) -> dict[str, list[int]]:
        """The caller-supplied metadata committed through ``append``."""
        return self._last_commit().notes

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self._last_commit().versions)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._combine(self.read_partial(partitions))

    def read_partial(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the stored rows without applying ``combine``, so that callers can filter them first."""
        return self._read(self._last_commit().folders(partitions))

    def append(
        self,
        batch_id: int | str | None,
        df: DataFrame,
        notes: Mapping[str, list[int]] | None = None,
    ) -> None:
        """Append partial aggregates without reading existing data. An already committed batch is a no-op.

        A partition's newest folders are compacted whenever ``FAN_IN`` of them share a generation,
        so each row is rewritten about log(batches) times. Callers without a batch ID can detect
        replays using ``notes``, which are committed atomically with the rows.
        """
        last_commit = self._last_commit()
        if last_commit.has(batch_id):
            return
        versions = {
            name: dict(generations)
            for name, generations in last_commit.versions.items()
        }
        version, written = self._write(df)
        generation = 0
        while written:
            for name in written:
                versions.setdefault(name, {})[version] = generation
            candidates = {
                name: [old for old, gen in versions[name].items() if gen == generation]
                for name in written
            }
            to_compact = {
                (old, name)
                for name, group in candidates.items()
                if len(group) >= FAN_IN
                for old in group
            }
            for old, name in to_compact:
                del versions[name][old]
            version, written = self._write(
                self._combine(self._read(to_compact)), {name for _, name in to_compact}
            )
            generation += 1
        self._commit(
            replace(
                last_commit.including(batch_id),
                versions=versions,
                notes=last_commit.notes | dict(notes or {}),
            )
        )

    def merge(self, batch_id: int | str, df: DataFrame, combine: CombineFn) -> None:
        """Overwrite the partitions present in ``df`` with ``combine`` applied to their existing rows plus ``df``.

        Best suited to small partitions. An already merged batch is a no-op.
        """
        last_commit = self._last_commit()
        if last_commit.has(batch_id):
            return
        df = df.persist()
        try:
            partitions = distinct_partitions(
                df, lit(None) if self._partition is None else self._partition
            )
            merged_df = combine(
                df.unionByName(self._read(last_commit.folders(partitions)))
            )
            self._replace(last_commit.including(batch_id), partitions, merged_df)
        finally:
            df.unpersist()

    def rewrite(self, partitions: set[str], transform: CombineFn) -> None:
        """Rewrite the given partitions with ``transform``, which may move rows between them."""
        last_commit = self._last_commit()
        self._replace(
            last_commit,
            partitions,
            transform(self._read(last_commit.folders(partitions))),
        )

    def follow(self, source: VersionedTable, transform: CombineFn) -> None:
        """Refresh from an identically partitioned source table, recomputing only the changed partitions."""
        last_commit = self._last_commit()
        source_commit = source._last_commit()
        current = {
            name: list(versions) for name, versions in source_commit.versions.items()
        }
        previous = last_commit.source_versions
        if changed := {
            name
            for name in current | previous
            if current.get(name) != previous.get(name)
        }:
            derived_df = transform(
                source._combine(source._read(source_commit.folders(changed)))
            )
            self._replace(
                replace(last_commit, source_versions=current), changed, derived_df
            )

    def purge(self) -> None:
        """Immediately delete the folders written by this instance that the table no longer references."""
        self._remove_replaced(self._last_commit(), kept_commits=0)

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by overwritten partitions and incomplete writes.

        A writer deletes only its own folders. Clean up those from earlier runs while no job is running.
        """
        referenced = {
            f"{version}/part={name}" for version, name in self._last_commit().folders()
        }
        folders = storage.find(self._spark, self._path("data", "*", "part=*"))
        return [
            folder
            for folder in folders
            if "/".join(folder.split("/")[-2:]) not in referenced
        ]

    def _replace(
        self, base_commit: _Commit, partitions: set[str], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and commit."""
        version, written = self._write(df, partitions)
        unchanged = {
            name: versions
            for name, versions in base_commit.versions.items()
            if name not in partitions
        }
        self._commit(
            replace(
                base_commit,
                versions=unchanged | {name: {version: 0} for name in written},
            )
        )

    def _write(
        self, df: DataFrame, allowed_partitions: set[str] | None = None
    ) -> tuple[str, set[str]]:
        """Write ``df`` to a new folder and return its version and the partitions written."""
        version = uuid.uuid4().hex
        if allowed_partitions is not None and not allowed_partitions:
            return version, set()
        typed_df = df.to(StructType.fromDDL(self._schema))
        if self._partition is None:
            output_df = typed_df.withColumn("part", lit(NULL_PARTITION))
        else:
            # Rebalance to avoid small files while still splitting partitions that are too large for one task.
            output_df = typed_df.withColumn(
                "part", partition_name(self._partition)
            ).hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(self._path("data", version))
        partition_paths = storage.find(
            self._spark, self._path("data", version, "part=*")
        )
        written = {path.rpartition("part=")[2] for path in partition_paths}
        if allowed_partitions is not None and (
            unexpected := written - allowed_partitions
        ):
            raise ValueError(
                f"there are rows for partitions that were not read: {sorted(unexpected)}"
            )
        self._own_folders |= {(version, name): 0 for name in written}
        return version, written

    def _commit(self, base_commit: _Commit) -> None:
        """Write ``base_commit`` as the next commit, then delete this instance's files that are past retention."""
        commit = replace(base_commit, number=base_commit.number + 1)
        if self.commits != base_commit.number:
            raise FileExistsError(f"another writer has changed {self._folder}")
        storage.write_text(
            self._spark, self._commit_file(commit.number), json.dumps(asdict(commit))
        )

        self._own_commits.append(commit.number)
        self._remove_replaced(commit, RETAINED_COMMITS)

    def _remove_replaced(self, last_commit: _Commit, kept_commits: int) -> None:
        self._own_folders |= dict.fromkeys(
            last_commit.folders() & self._own_folders.keys(), last_commit.number
        )
        oldest_retained = last_commit.number - kept_commits
        for version, name in [
            folder
            for folder, last_used in self._own_folders.items()
            if last_used < oldest_retained
        ]:
            is_last_partition = (
                sum(other_version == version for other_version, _ in self._own_folders)
                == 1
            )
            storage.remove_own(
                self._spark,
                self._path(
                    "data", version, "" if is_last_partition else f"part={name}"
                ),
            )
            del self._own_folders[version, name]
        while self._own_commits and self._own_commits[0] < oldest_retained:
            storage.remove_own(self._spark, self._commit_file(self._own_commits.pop(0)))

    def _read(self, folders: set[tuple[str, str]]) -> DataFrame:
        paths = [
            self._path("data", version, f"part={name}")
            for version, name in sorted(folders)
        ]
        return read_folders(self._spark, paths, self._schema)

    def _last_commit(self) -> _Commit:
        commit_path = storage.find_last_path(
            self._spark, self._path("commits", "*.json")
        )
        return (
            _Commit(**json.loads(storage.read_text(self._spark, commit_path)))
            if commit_path
            else _Commit()
        )

    def _commit_file(self, number: int) -> str:
        return self._path("commits", f"{number:010}.json")

    def _path(self, *segments: str) -> str:
        return posixpath.join(self._folder, *segments)
