"""Joins, ranking and lag/lead lookups that stay parallel on skewed data."""
