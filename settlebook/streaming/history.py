"""Rows from previous batches, persisted on shared storage and looked up by key and time.

Jobs that only compare rows close in event time keep their history here instead of in executor
state. Nothing expires, so rows may arrive arbitrarily late, yet each batch reads only the time
ranges it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, year

from settlebook.functions.times import interval_literal, month_start
from settlebook.scaling.lookup import bloom_prefilter
from settlebook.schema import TIME
from settlebook.sources.commits import COMMIT, AppendTable, Segment

_MONTH = "month"
_NULL_MONTH = 0


class _TimeRange(NamedTuple):
    """A time range and the month keys of its bounds. ``None`` bounds select null timestamps."""

    first_month: int
    last_month: int
    first: str | None
    last: str | None


def _month_key(time: Column) -> Column:
    return coalesce(year(time) * 100 + month(time), lit(_NULL_MONTH))


class HistoryTable:
    """An append-only table partitioned by month and sorted by ``time`` within files."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, keys: Sequence[str], time: str
    ):
        self.keys = keys
        self.time = col(time)
        self._table = AppendTable(
            spark,
            path,
            f"{ddl}, {_MONTH} int",
            [_MONTH],
            lambda df, _: self._laid_out(df),
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch exactly once and return its stored rows."""
        partitioned_df = self._laid_out(df.withColumn(_MONTH, _month_key(self.time)))
        return self._table.append(partitioned_df, batch_id).drop(_MONTH)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._table.read().drop(_MONTH)

    def near(self, df: DataFrame, tolerance_s: int, before_batch: int) -> DataFrame:
        """Return rows of earlier batches within ``tolerance_s`` of a same-key row in ``df``.

        The result may include false positives. Null timestamps match each other. The bounds are
        pushed down as literals, so the scan prunes commits, partitions and row groups.
        """
        segments = self._table.pieces(before_batch)
        time_ranges = self._spans(df, tolerance_s) if segments else []
        overlapping = [
            segment for segment in segments if self._overlaps(segment, time_ranges)
        ]
        time_filter = reduce(or_, map(self._within, time_ranges), lit(False))
        candidates = (
            self._table.read_pieces(overlapping)
            .filter(time_filter)
            .drop(_MONTH, COMMIT)
        )
        return bloom_prefilter(candidates, df, self.keys) if overlapping else candidates

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", _MONTH).sortWithinPartitions(_MONTH, self.time)

    def _spans(self, df: DataFrame, tolerance_s: int) -> list[_TimeRange]:
        """Return the time range of each calendar month's rows, padded by ``tolerance_s``."""
        bounds = [
            F.min(self.time) - interval_literal(tolerance_s),
            F.max(self.time) + interval_literal(tolerance_s),
        ]
        ranges_df = df.groupBy(month_start(self.time).alias(_MONTH)).agg(
            *map(_month_key, bounds), *[bound.cast("string") for bound in bounds]
        )
        return [_TimeRange(*row) for row in ranges_df.drop(_MONTH).collect()]

    def _overlaps(self, segment: Segment, time_ranges: list[_TimeRange]) -> bool:
        months = list(map(int, self._table.partitions(segment)))
        return any(
            r.first_month <= m <= r.last_month for r in time_ranges for m in months
        )

    def _within(self, time_range: _TimeRange) -> Column:
        partition_filter = col(_MONTH).between(
            time_range.first_month, time_range.last_month
        )
        if time_range.first is None:
            return partition_filter
        start = lit(time_range.first).cast(TIME)
        end = lit(time_range.last).cast(TIME)
        return partition_filter & self.time.between(start, end)
