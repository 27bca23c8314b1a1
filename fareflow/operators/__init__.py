"""Reusable DataFrame operators: joins, deduplication, checks, merges and layouts."""
