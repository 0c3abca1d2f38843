"""A directory of named Parquet tables, each fully overwritten on every write."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlebook.cluster.concurrency import run_concurrently
from settlebook.cluster.files import replacing


def replace_table(
    df: DataFrame, directory: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in ``directory`` with ``df`` and return the stored rows."""
    spark = df.sparkSession
    with replacing(spark, directory, name) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(df.schema).parquet(f"{directory}/{name}").select(df.columns)
    )


def read_report(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table that a previous run wrote to ``directory``."""
    return spark.read.parquet(f"{directory}/{name}")


def write_reports(
    spark: SparkSession, directory: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent reports concurrently, and return the stored tables by name."""

    def write(name: str) -> DataFrame:
        return replace_table(reports[name](), directory, name)

    return dict(
        zip(
            reports,
            run_concurrently(spark, *[partial(write, name) for name in reports]),
        )
    )
