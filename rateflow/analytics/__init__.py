"""Reports on interest, inflation and their revisions. Each report takes DataFrames and returns a DataFrame."""
