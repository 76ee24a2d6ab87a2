"""Spark jobs that build tables, reports and plans from a drink shop chain's point-of-sale data."""

__version__ = "0.1.0"
