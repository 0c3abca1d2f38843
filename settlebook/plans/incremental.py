"""Incremental reconciliation: scheduled runs update the reconciliation table from new rows only."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from settlebook.cluster.scratch import ScratchDir
from settlebook.functions.rules import reconciliation_status
from settlebook.functions.times import local_time_literal
from settlebook.operators.reconcile import aggregate_by_class
from settlebook.operators.records import (
    JOIN_KEY,
    inner_join_payments,
    build_settlement_records,
    unpaid_record_keys,
)
from settlebook.scaling.lookup import bloom_prefilter
from settlebook.scaling.skew import salted_join
from settlebook.schema import AMOUNT, PAYMENTS, TIME
from settlebook.sources.commits import COMMIT, AppendTable, KeyedTable
from settlebook.sources.listing import LISTING_DDL, source_files, source_path

RECORD_DDL = (
    f"transaction_id string, payment_id string, amount {AMOUNT}, processed_amount {AMOUNT},"
    f" created_at {TIME}, reconciliation_status string"
)
_TRANSACTION_DDL = (
    f"{JOIN_KEY} string, amount {AMOUNT}, status string, created_at {TIME}, bucket int"
)

# Sentinel cutoff that selects all remaining rows, including payments with a null timestamp.
FINAL_CUTOFF = datetime(9999, 12, 31)
# Commit number = cutoff in seconds * _RUNS_PER_CUTOFF + number of earlier runs with that cutoff.
_RUNS_PER_CUTOFF = 10**7
# Stored transactions are hash-partitioned by ID into this many buckets.
_NUM_BUCKETS = 32


class IncrementalReconciliation:
    """Maintains classified records for all rows before the last cutoff, including late arrivals.

    A row is new if it falls between the previous and current cutoffs, or its file was added or
    rewritten since the last run. Each run saves its file listing first, so that a restart replays
    it exactly, and writes its records last, in a commit numbered by its cutoff. The source tables
    are assumed to be append-only: an ingested transaction is never reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.records = KeyedTable(
            spark, f"{folder}/records", RECORD_DDL, [JOIN_KEY, "payment_id"]
        )
        self.waiting = KeyedTable(
            spark, f"{folder}/waiting_payments", PAYMENTS.ddl, [PAYMENTS.key]
        )
        self._charges = AppendTable(
            spark, f"{folder}/transactions", _TRANSACTION_DDL, ["bucket"]
        )
        self._listings = AppendTable(spark, f"{folder}/source_files", LISTING_DDL)

    def last_cutoff(self) -> datetime | None:
        """Return the cutoff of the last completed run, or None if no run has completed."""
        commits = self.records.commits()
        return _commit_to_cutoff(commits[-1]) if commits else None

    def run(
        self, transactions: DataFrame, payments: DataFrame, cutoff: datetime
    ) -> None:
        """Ingest new rows timestamped before ``cutoff``, which is truncated to whole seconds.

        The cutoff never moves backwards. If it was already reached, only new files are ingested.
        """
        listing = source_files(transactions).union(source_files(payments))
        commit = _cutoff_to_commit(cutoff)
        for last_started in self._listings.commits()[-1:]:
            changed_paths = self._unlisted(listing, last_started)
            if not self.records.has(last_started):
                saved_listing = self._listings.read([last_started])
                added_paths = self._unlisted(
                    listing.join(saved_listing, "path", "left_anti"), last_started
                )
                self._finish(
                    _exclude_files(transactions, added_paths),
                    _exclude_files(payments, added_paths),
                    last_started,
                )
            if commit <= last_started and not changed_paths:
                return
            commit = max(commit, last_started + 1)
        self._listings.append(listing, commit)
        self._finish(transactions, payments, commit)

    def totals(self, cutoff: datetime = FINAL_CUTOFF) -> DataFrame:
        """Return totals by class as of the last run with ``cutoff`` (default: the latest run)."""
        return aggregate_by_class(
            self.records.read(_cutoff_to_commit(cutoff) + _RUNS_PER_CUTOFF - 1)
        )

    def _finish(
        self, transactions: DataFrame, payments: DataFrame, commit: int
    ) -> None:
        cutoff = _commit_to_cutoff(commit)
        prev_cutoff = None
        changed_paths = []
        for prev_commit in self._listings.commits(commit)[-1:]:
            prev_cutoff = _commit_to_cutoff(prev_commit)
            changed_paths = self._unlisted(self._listings.read([commit]), prev_commit)
        new_txns = _filter_new_rows(
            transactions, "created_at", prev_cutoff, cutoff, changed_paths
        )
        new_txns = new_txns.select(
            JOIN_KEY, "amount", "status", "created_at", _bucket()
        )
        new_payments = _filter_new_rows(
            payments, "processed_at", prev_cutoff, cutoff, changed_paths
        ).dropna(subset=JOIN_KEY)
        waiting = self.waiting.read(commit - 1)

        with ScratchDir(self.spark) as scratch:
            if changed_paths:
                # Deduplicate against earlier runs: a rewritten file repeats ingested rows.
                new_txns = scratch.spill(
                    new_txns.join(self._stored(new_txns, commit), JOIN_KEY, "left_anti")
                )
                new_payments = scratch.spill(
                    new_payments.join(waiting, PAYMENTS.key, "left_anti")
                )
            matched_waiting = scratch.spill(
                salted_join(waiting, new_txns.select(JOIN_KEY), [JOIN_KEY], "left_semi")
            )
            # Most payments match a transaction in the same run; only the rest need a history lookup.
            unmatched = scratch.spill(
                salted_join(
                    new_payments, new_txns.select(JOIN_KEY), [JOIN_KEY], "left_anti"
                )
            )
            late_matches = scratch.spill(
                inner_join_payments(self._stored(unmatched, commit), unmatched)
            )
            stale_keys = unpaid_record_keys(late_matches)
            orphans = salted_join(
                unmatched, stale_keys.select(JOIN_KEY), [JOIN_KEY], "left_anti"
            )
            self.waiting.upsert(orphans, commit, matched_waiting)
            self._charges.append(new_txns.hint("rebalance", "bucket"), commit)
            updates = build_settlement_records(
                new_txns, new_payments.unionByName(matched_waiting)
            ).unionByName(late_matches.withColumn("has_payment", lit(True)))
            self.records.upsert(
                updates.select("*", reconciliation_status()), commit, stale_keys
            )

    def _stored(self, lookup_keys: DataFrame, commit: int) -> DataFrame:
        """Look up earlier runs' transactions by ID with bucket pruning; may return false positives."""
        earlier_pieces = self._charges.pieces(commit)
        buckets = (
            lookup_keys.agg(collect_set(_bucket())).first()[0] if earlier_pieces else []
        )
        stored_txns = self._charges.read_pieces(earlier_pieces).filter(
            col("bucket").isin(buckets)
        )
        return bloom_prefilter(stored_txns.drop(COMMIT), lookup_keys, [JOIN_KEY])

    def _unlisted(self, listing: DataFrame, commit: int) -> list[str]:
        """Return the paths in ``listing`` that were added or modified since ``commit``."""
        return [
            file.path
            for file in listing.subtract(self._listings.read([commit])).collect()
        ]


def _cutoff_to_commit(cutoff: datetime) -> int:
    return (
        (min(cutoff, FINAL_CUTOFF) - datetime.min)
        // timedelta(seconds=1)
        * _RUNS_PER_CUTOFF
    )


def _commit_to_cutoff(commit: int) -> datetime:
    return datetime.min + timedelta(seconds=commit // _RUNS_PER_CUTOFF)


def _bucket() -> Column:
    return pmod(xxhash64(JOIN_KEY), lit(_NUM_BUCKETS)).cast("int").alias("bucket")


def _exclude_files(df: DataFrame, paths: list[str]) -> DataFrame:
    return df.filter(~source_path().isin(paths)) if paths else df


def _filter_new_rows(
    df: DataFrame,
    time_col: str,
    prev_cutoff: datetime | None,
    cutoff: datetime,
    changed_paths: list[str],
) -> DataFrame:
    """Return rows between the two cutoffs, plus earlier rows from the files in ``changed_paths``."""

    def is_before(bound: datetime) -> Column:
        event_time = col(time_col)
        return (
            lit(True)
            if bound >= FINAL_CUTOFF
            else event_time.isNotNull() & (event_time < local_time_literal(bound))
        )

    if prev_cutoff is None:
        return df.filter(is_before(cutoff))
    in_window = df.filter(is_before(cutoff) & ~is_before(prev_cutoff))
    return (
        in_window.union(
            df.filter(source_path().isin(changed_paths) & is_before(prev_cutoff))
        )
        if changed_paths
        else in_window
    )
