"""Idempotent writers for partitioned tables, report sections and file exports."""
