"""The stored transaction and payment tables, optimized for four access patterns.

| Lookup by      | Served by                                                        |
| -------------- | ---------------------------------------------------------------- |
| time           | a partition per month                                            |
| status         | a subpartition per status within the month                       |
| transaction id | identical bucketing in both tables, for shuffle-free joins       |
| user           | a Bloom filter per row group, and pages sorted by user within it |
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from settlebook.cluster import files
from settlebook.functions.times import month_start
from settlebook.scaling.skew import estimated_bytes
from settlebook.schema import PAYMENTS, STATUSES, TRANSACTIONS, Table

SMALL_FILE_BYTES = 8 << 20
LARGE_FILE_BYTES = 512 << 20

ROWS_PER_BUCKET_SETTING = "spark.settlebook.rowsPerBucket"
# A task that joins or counts this many rows uses about half a gigabyte of memory.
DEFAULT_ROWS_PER_BUCKET = 2_000_000

_OTHER_STATUS = "OTHER"
_BUCKETS_MARKER = "_buckets_"
_SORT_COLUMN = {TRANSACTIONS.name: "user_id", PAYMENTS.name: "transaction_id"}


def choose_bucket_count(transactions: DataFrame, payments: DataFrame) -> int:
    """Choose a bucket count that lets one task hold a bucket from both tables in memory.

    In a join or count by transaction id, each task reads its bucket from every partition, so the
    bucket count scales with the total row count. It is increased if the largest partition would
    produce oversized files or has enough data to use more cores.
    """
    spark = transactions.sparkSession
    counts = transactions.groupBy(*_partition_columns(TRANSACTIONS).values()).count()
    row_count, max_share = counts.agg(
        F.sum("count"), F.max("count") / F.sum("count")
    ).first()
    rows_per_bucket = int(
        spark.conf.get(ROWS_PER_BUCKET_SETTING, str(DEFAULT_ROWS_PER_BUCKET))
    )
    tasks = math.ceil(((row_count or 0) + payments.count()) / rows_per_bucket)
    max_bytes = int(estimated_bytes(transactions) * (max_share or 0))
    cores = spark.sparkContext.defaultParallelism
    target = max(
        1,
        tasks,
        max_bytes // LARGE_FILE_BYTES,
        min(cores, max_bytes // SMALL_FILE_BYTES),
    )
    return min(target, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _partition_columns(table: Table) -> dict[str, Column]:
    # Partition values cannot distinguish '' from null, so the status is also kept in the files.
    status = col(table.status)
    return {
        "month_start": month_start(col(table.time)),
        "status_group": when(status.isin(*STATUSES), status).otherwise(_OTHER_STATUS),
    }


class Warehouse:
    """Stores both tables in one directory and registers them in the catalog to enable bucketing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def catalog_name(self, table: Table) -> str:
        """Return the table's SQL name, with a hash of the warehouse path to avoid collisions."""
        return f"settlebook_{table.name}_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return files.exists(self.spark, self._path(table))

    def replace(self, table: Table, df: DataFrame, buckets: int) -> DataFrame:
        """Stage a new version of a table and swap it in. Give both tables the same bucket count."""
        partition_columns = _partition_columns(table)
        lookup_column = _SORT_COLUMN[table.name]
        bucket_id = pmod(F.hash("transaction_id"), lit(buckets))
        staging_name = f"{self.catalog_name(table)}_{uuid.uuid4().hex}"
        with files.replacing(self.spark, self.folder, table.name) as path:
            (
                df.select(table.columns)
                .withColumns({**partition_columns, "bucket": bucket_id})
                # One writer per file, or several for a bucket skewed by a hot key or null ids.
                .hint("rebalance", *partition_columns, "bucket")
                .drop("bucket")
                .write.partitionBy(*partition_columns)
                .bucketBy(buckets, "transaction_id")
                .sortBy(lookup_column)
                .option(f"parquet.bloom.filter.enabled#{lookup_column}", True)
                .option(f"parquet.bloom.filter.fpp#{lookup_column}", 0.001)
                .option("parquet.bloom.filter.adaptive.enabled", True)
                .option("parquet.bloom.filter.max.bytes", 8 << 20)
                # Candidate sizes halve each time, so a small file's filter can be as small as 1 KB.
                .option(f"parquet.bloom.filter.candidates.number#{lookup_column}", 14)
                .saveAsTable(staging_name, format="parquet", path=path)
            )
            files.touch(self.spark, f"{path}/{_BUCKETS_MARKER}{buckets}")
        # The tables are external, so this drops only their entries in the catalog.
        for name in (staging_name, self.catalog_name(table)):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        return self.read(table)

    def read(
        self,
        table: Table,
        month: date | None = None,
        status: str | None = None,
        users: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by month, status or (for transactions) user ids."""
        if not self.spark.catalog.tableExists(self.catalog_name(table)):
            self._register(table)
        df = self.spark.table(self.catalog_name(table))
        if month is not None:
            df = df.filter(col("month_start") == month.replace(day=1))
        if status is not None:
            status_group = status if status in STATUSES else _OTHER_STATUS
            df = df.filter(
                (col("status_group") == status_group) & (col(table.status) == status)
            )
        if users is not None:
            df = df.filter(col("user_id").isin(list(users)))
        return df.select(table.columns)

    def _register(self, table: Table) -> None:
        """Register a table written by another session in the catalog, including its bucket spec."""
        names = files.names_in(self.spark, self._path(table))
        markers = [name for name in names if name.startswith(_BUCKETS_MARKER)]
        if not markers:
            raise FileNotFoundError(f"no complete table at {self._path(table)}")
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name(table)}"
            f" ({table.ddl}, month_start date, status_group string)"
            " USING parquet PARTITIONED BY (month_start, status_group)"
            f" CLUSTERED BY (transaction_id) SORTED BY ({_SORT_COLUMN[table.name]})"
            f" INTO {int(markers[0].removeprefix(_BUCKETS_MARKER))} BUCKETS LOCATION {{path}}",
            path=self._path(table),
        )
        self.spark.catalog.recoverPartitions(self.catalog_name(table))

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"
