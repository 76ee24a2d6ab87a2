"""Readers for stored tables, raw order pages and manually maintained spreadsheets."""
