"""Resumable end-to-end pipeline that loads the CSV exports and writes all reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from settlebook.cluster import files
from settlebook.plans import reporting
from settlebook.plans.load import load_tables
from settlebook.schema import PAYMENTS, TRANSACTIONS
from settlebook.sources import inputs
from settlebook.sources.reports import read_report, replace_table
from settlebook.sources.warehouse import Warehouse


def run_all(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Load, audit, reconcile and analyse the exports in ``input_dir``; return totals by status.

    Each stage writes to its own subdirectory of ``output_dir`` and then adds a completion marker.
    A rerun into the same directory skips completed stages and restarts an interrupted stage,
    overwriting its partial output. Use a new output directory for new exports.
    """
    warehouse = Warehouse(spark, f"{output_dir}/load")

    def read_tables() -> tuple[DataFrame, DataFrame]:
        return warehouse.read(TRANSACTIONS), warehouse.read(PAYMENTS)

    def run_load(stage_dir: str) -> None:
        counts = load_tables(*inputs.export_lines(spark, input_dir), stage_dir)
        replace_table(counts, stage_dir, "row_counts")

    stages = {
        "load": run_load,
        "audit": lambda stage_dir: reporting.run_audit(
            warehouse.read(TRANSACTIONS), stage_dir
        ),
        "reconciliation": lambda stage_dir: reporting.run_reconciliation(
            *read_tables(), stage_dir
        ),
        "analysis": lambda stage_dir: reporting.run_failure_analysis(
            *read_tables(), stage_dir, as_of
        ),
    }
    for name, run_stage in stages.items():
        marker = f"{output_dir}/{name}/_FINISHED"
        if not files.is_file(spark, marker):
            run_stage(f"{output_dir}/{name}")
            files.touch(spark, marker)

    # The view is session-scoped, so a resumed run must register it again.
    reporting.publish_clean_view(warehouse.read(TRANSACTIONS))
    summary = read_report(
        spark, f"{output_dir}/reconciliation", "reconciliation_summary"
    )
    return summary.drop("pct_of_total")
