"""Batch jobs that read tables, apply operators and write tables, reports or exports."""
