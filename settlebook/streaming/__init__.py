"""Structured Streaming versions of the batch jobs.

Reconciliation must not lose late-arriving data, so no job here drops rows at a watermark. Each job
maintains stored tables that are correct for all rows seen so far, regardless of arrival order, and
updates them when late rows arrive.
"""
