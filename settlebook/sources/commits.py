"""Parquet tables with numbered, idempotent commits, for jobs that may be interrupted and retried.

A commit is a directory ``commit=<number>`` that becomes visible once its marker file exists.
Retrying a completed commit is a no-op and retrying an incomplete one overwrites it, so a job that
derives the commit id from its input (a batch id, a cutoff) writes exactly once. A table supports
one writer at a time.

Whenever the last eight segments of a table span the same number of commits, they are also written
as one compacted segment. After n commits, a reader therefore opens O(log n) directories and write
amplification is log8(n).
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from settlebook.cluster import files

COMMIT = "commit"
MERGED_AT_ONCE = 8
_MARKER = "_COMMITTED"
_MERGED = "_merged"
_REMOVED = "is_removed"

# Consecutive commits stored in one directory.
Segment = Sequence[int]


class AppendTable:
    """An append-only table. ``arrange`` transforms a segment's rows during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        partition_by: Sequence[str] = (),
        arrange: Callable[[DataFrame, Segment], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"{ddl}, {COMMIT} bigint")
        self.partition_by = partition_by
        self._arrange = arrange or (lambda df, _: df.hint("rebalance", *partition_by))
        # The first and last commit id of each completed segment.
        self._finished: set[tuple[int, int]] = set()
        # Commit ids increase monotonically, so no new commit can appear below this id.
        self._settled_below = -math.inf

    def commits(self, before: int | None = None) -> list[int]:
        """Return completed commit ids in ascending order. Finalized ranges come from the cache."""
        if before is None or before > self._settled_below:
            for directory in (self.path, f"{self.path}/{_MERGED}"):
                names = [
                    name
                    for name in files.names_in(self.spark, directory)
                    if "=" in name
                ]
                for name in names:
                    self._is_finished(
                        [int(bound) for bound in name.split("=")[1].split("_to_")]
                    )
        commit_ids = sorted(first for first, last in self._finished if first == last)
        self._settled_below = max(
            [self._settled_below, *(last + 1 for last in commit_ids[-1:])]
        )
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def has(self, commit: int) -> bool:
        """Return whether the commit is complete."""
        return self._is_finished([commit])

    def pieces(self, before: int | None = None) -> list[Segment]:
        """Return the fewest segments that cover all commits, oldest first."""
        commits = self.commits(before)
        segment_ends = {}
        segments = []
        start = 0
        for first, last in sorted(self._finished):
            if before is None or last < before:
                segment_ends[first] = last
        while start < len(commits):
            segments.append(
                commits[start : bisect_right(commits, segment_ends[commits[start]])]
            )
            start += len(segments[-1])
        return segments

    def partitions(self, segment: Segment) -> list[str]:
        """Return a segment's values for the first partition column."""
        names = files.names_in(self.spark, self._folder(segment))
        return [name.partition("=")[2] for name in names if "=" in name]

    def append(self, df: DataFrame, commit: int) -> DataFrame:
        """Append the rows unless the commit is already complete, and return its stored rows."""
        if not self.has(commit):
            if commit != self._settled_below and any(
                other > commit for other in self.commits()
            ):
                raise ValueError(f"commit {commit} is older than the table's latest")
            typed_columns = [
                col(field.name).cast(field.dataType) for field in self.schema[:-1]
            ]
            self._write(df.select(typed_columns), [commit])
            self._settled_below = commit + 1
            while segments_to_compact := self._due():
                self._merge(segments_to_compact)
        return self.read([commit])

    def compact(self) -> None:
        """Compact all commits now, so that readers open a single directory."""
        if len(segments := self.pieces()) > 1:
            self._merge(segments)

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, or all completed commits by default."""
        segments = (
            self.pieces() if commits is None else [[commit] for commit in commits]
        )
        return self.read_pieces(segments).drop(COMMIT)

    def read_pieces(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments, including the ``commit`` column."""
        nulls = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        result_df = self.spark.range(0).select(nulls).limit(0)
        segment_paths = [self._folder(segment) for segment in segments]
        for parent in sorted({path.rpartition("/")[0] for path in segment_paths}):
            paths = [
                path for path in segment_paths if path.rpartition("/")[0] == parent
            ]
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", parent)
                .parquet(*paths)
            )
            result_df = result_df.union(df.select(self.schema.names))
        return result_df

    def _due(self) -> list[Segment]:
        latest = self.pieces(self._settled_below)[-MERGED_AT_ONCE:]
        return (
            latest if [*map(len, latest)] == [len(latest[0])] * MERGED_AT_ONCE else []
        )

    def _merge(self, segments: Sequence[Segment]) -> None:
        merged_segment = [commit for segment in segments for commit in segment]
        self._write(
            self._arrange(self.read_pieces(segments), merged_segment), merged_segment
        )

    def _write(self, df: DataFrame, segment: Segment) -> None:
        path = files.prepare_output_path(
            self.spark, *self._folder(segment).rsplit("/", 1)
        )
        df.write.partitionBy(*self.partition_by).parquet(path)
        files.touch(self.spark, f"{path}/{_MARKER}")
        self._finished.add((segment[0], segment[-1]))

    def _is_finished(self, segment: Segment) -> bool:
        bounds = (segment[0], segment[-1])
        marker_path = f"{self._folder(segment)}/{_MARKER}"
        if bounds not in self._finished and files.is_file(self.spark, marker_path):
            self._finished.add(bounds)
        return bounds in self._finished

    def _folder(self, segment: Segment) -> str:
        if len(segment) == 1:
            return f"{self.path}/{COMMIT}={segment[0]}"
        return f"{self.path}/{_MERGED}/commits={segment[0]}_to_{segment[-1]}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each commit upserts or deletes rows.

    A commit stores only its changes, and a compacted segment only the latest change per key.
    Reads apply the later segments on top of the base segment.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._changes = AppendTable(
            spark,
            f"{path}/changes",
            f"{ddl}, {_REMOVED} boolean",
            arrange=self._net_changes,
        )

    def commits(self) -> list[int]:
        """Return completed commit ids in ascending order."""
        return self._changes.commits()

    def has(self, commit: int) -> bool:
        """Return whether the commit is complete."""
        return self._changes.has(commit)

    def upsert(
        self, df: DataFrame, commit: int, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes``. Keys must be unique across both."""
        changes = df.withColumn(_REMOVED, lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(changes, commit)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the snapshot at commit ``as_of`` (inclusive), or the latest snapshot by default."""
        segments = self._pieces(as_of)
        base = _drop_tombstones(self._changes.read_pieces(segments[:1]))
        if len(segments) < 2:
            return base
        changes = self._changes.read_pieces(segments[1:])
        changed_keys = changes.select([col(key).alias(f"_{key}") for key in self.keys])
        join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in self.keys]
        latest = changes if len(segments) == 2 else self._newest(changes)
        return base.join(changed_keys, join_condition, "left_anti").union(
            _drop_tombstones(latest)
        )

    def written_by(self, commit: int) -> DataFrame:
        """Return the rows upserted by a commit, even if they were later updated or deleted."""
        return _drop_tombstones(self._changes.read_pieces([[commit]]))

    def versions(self, as_of: int | None = None) -> DataFrame:
        """Return the rows of ``read`` plus some stale versions, allowing predicate pushdown."""
        return _drop_tombstones(self._changes.read_pieces(self._pieces(as_of)))

    def compact(self) -> None:
        """Compact all commits now, so that readers scan a single directory."""
        self._changes.compact()

    def _pieces(self, as_of: int | None) -> list[Segment]:
        return self._changes.pieces(None if as_of is None else as_of + 1)

    def _newest(self, changes: DataFrame) -> DataFrame:
        df = changes.withColumn(
            "_newest", F.max(COMMIT).over(Window.partitionBy(*self.keys))
        )
        return df.filter(col(COMMIT) == col("_newest")).drop("_newest")

    def _net_changes(self, changes: DataFrame, segment: Segment) -> DataFrame:
        latest = self._newest(changes)
        # The base segment has no earlier rows to delete, so its tombstones can be dropped.
        return (
            latest
            if self._changes.commits(segment[0])
            else latest.filter(~col(_REMOVED))
        )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(_REMOVED)).drop(_REMOVED, COMMIT)
