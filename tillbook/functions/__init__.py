"""Column expressions: exact amounts, Unicode text, calendars, line filters and report labels."""
