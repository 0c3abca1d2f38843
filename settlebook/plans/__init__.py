"""Idempotent multi-step jobs that write to an output directory."""
