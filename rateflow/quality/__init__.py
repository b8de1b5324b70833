"""Data quality reports and gates that fail a run on violations."""
