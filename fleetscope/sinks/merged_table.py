"""A Parquet table that supports upserts through atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetscope.sources.tables import create_empty_df
from fleetscope.storage import Folder

CombineFn = Callable[[DataFrame], DataFrame]
# Maps each partition to the data folders that contain its files, oldest first.
FoldersByPartition = Mapping[str, list[str]]

COMPACTION_THRESHOLD = 8


class UpsertTable:
    """A merge-on-read table on plain Parquet, for one writer and any number of readers.

    A merge writes only its changes to a new folder, then publishes a small commit file that records
    the active folders and the input progress. Readers use the latest commit, so they never see a
    partial merge, and an interrupted job resumes from ``progress``.

    ``combine`` must reduce any mix of stored and new rows to one row per key, however they are batched.
    If it is None, the table is append-only and needs no shuffle. ``layout`` maps partition column names
    to numeric or date expressions; all rows with the same key must share a partition.

    With ``ranged``, the changes and the output of ``combine`` must have one row per key and be range
    partitioned to match the layout. They are then written as is, which saves two shuffles.

    Once more than ``backlog`` merges have added to a partition, its newest folders are compacted. An older
    folder is included only when the newer ones together reach its size, so small merges never rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn | None,
        *,
        layout: Mapping[str, Column] | None = None,
        backlog: int = COMPACTION_THRESHOLD,
        ranged: bool = False,
    ):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._nothing = create_empty_df(spark, schema)
        self._combine = combine
        self._backlog = backlog
        self._ranged = ranged
        self._rebalances = bool(layout and combine) and not ranged
        self._layout = layout or {"part": lit(0)}
        versions = (
            name.removeprefix("commits/").removesuffix(".json")
            for name in self._folder.glob("commits/*.json")
        )
        self._commit = self._read_commit(max(map(int, versions), default=0))

    @property
    def version(self) -> int:
        """The latest commit version; 0 for a new table."""
        return self._commit["version"]

    @property
    def progress(self) -> dict:
        """The input progress recorded by the latest merge; empty for a new table."""
        return self._commit["progress"]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``near`` is given, prune to the partitions that its rows map to."""
        active = self._commit["partitions"]
        selected = list(active) if near is None else self._stored_partitions_of(near)
        compacted_df = self._scan(
            {name: active[name] for name in selected if len(active[name]) == 1}
        )
        to_merge = {name: active[name] for name in selected if len(active[name]) > 1}
        return (
            compacted_df.unionByName(self._combined(self._scan(to_merge)))
            if to_merge
            else compacted_df
        )

    def merge(self, changes: DataFrame, **progress) -> None:
        """Atomically merge ``changes`` into the table and record ``progress``."""
        self.commit(self.prepare(changes), **progress)

    def prepare(self, changes: DataFrame) -> FoldersByPartition:
        """Stage a merge by writing its data files, which stay invisible to readers until ``commit``."""
        changes = self._nothing.unionByName(changes, allowMissingColumns=True)
        partitions = self._added(
            self._commit["partitions"],
            changes if self._ranged else self._combined(changes),
        )
        to_compact = {
            name: self._worth_joining(name, folders)
            for name, folders in partitions.items()
            if len(folders) > self._backlog + 1
        }
        if to_compact:
            retained = {
                name: folders[: len(folders) - len(to_compact.get(name, ()))]
                for name, folders in partitions.items()
            }
            compacted_df = self._combined(self._scan(to_compact))
            partitions = self._added(
                {name: folders for name, folders in retained.items() if folders},
                compacted_df,
            )
        return partitions

    def commit(self, partitions: FoldersByPartition, **progress) -> None:
        """Complete a merge by publishing the partitions returned by ``prepare``."""
        commit = {
            "version": self.version + 1,
            "partitions": partitions,
            "progress": progress,
        }
        self._folder.publish_text(
            f"commits/{commit['version']:010d}.json", json.dumps(commit)
        )
        self._commit = commit

    def rewind(self, version: int) -> None:
        """Roll back to an earlier commit. The rollback is only persisted by the next merge."""
        if version != self.version:
            self._commit = {**self._read_commit(version), "version": self.version}

    def superseded_folders(self) -> list[str]:
        """List folders that the latest commit does not reference. They can be deleted once their readers finish."""
        active_paths = set(self._paths(self._commit["partitions"]))
        all_paths = (
            f"{self.path}/{name}"
            for name in self._folder.glob(f"data/*/{self._partition_glob()}")
        )
        return [path for path in all_paths if path not in active_paths]

    def _read_commit(self, version: int) -> dict:
        if version:
            return json.loads(self._folder.read_text(f"commits/{version:010d}.json"))
        return {"version": 0, "partitions": {}, "progress": {}}

    def _partition_glob(self) -> str:
        return "/".join(f"{name}=*" for name in self._layout)

    def _stored_partitions_of(self, df: DataFrame) -> list[str]:
        active = self._commit["partitions"]
        if not active:
            return []
        partition_values = (
            df.select(*(expr.alias(name) for name, expr in self._layout.items()))
            .distinct()
            .collect()
        )
        names = (
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in partition_values
        )
        return [name for name in names if name in active]

    def _worth_joining(self, partition: str, folders: list[str]) -> list[str]:
        """Select the trailing folders to compact, always including the last two.

        The selection starts at the first folder that is no larger than all later ones combined.
        """
        sizes = [self._folder.total_size(f"{folder}/{partition}") for folder in folders]
        return folders[
            next(
                (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
                -2,
            ) :
        ]

    def _paths(self, partitions: FoldersByPartition) -> list[str]:
        return [
            f"{self.path}/{folder}/{name}"
            for name, folders in partitions.items()
            for folder in folders
        ]

    def _scan(self, partitions: FoldersByPartition) -> DataFrame:
        return (
            self._spark.read.schema(self._nothing.schema).parquet(
                *self._paths(partitions)
            )
            if partitions
            else self._nothing
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return (self._combine(df) if self._combine else df).select(
            self._nothing.columns
        )

    def _added(
        self, partitions: FoldersByPartition, df: DataFrame
    ) -> FoldersByPartition:
        """Write combined rows to a new folder and return ``partitions`` with it appended to each affected partition."""
        folder = f"data/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        output_df = df.select(self._nothing.columns).withColumns(dict(self._layout))
        output_df = (
            output_df.hint("rebalance", *self._layout)
            if self._rebalances
            else output_df
        )
        output_df.write.partitionBy(*self._layout).parquet(f"{self.path}/{folder}")
        written = (
            name.removeprefix(f"{folder}/")
            for name in self._folder.glob(f"{folder}/{self._partition_glob()}")
        )
        return {
            **partitions,
            **{name: [*partitions.get(name, ()), folder] for name in written},
        }
