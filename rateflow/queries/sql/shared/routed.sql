-- Needs `silver`. Each row once for every series that its path names.
observations AS (
    SELECT * FROM silver JOIN (VALUES ('selic'), ('ipca')) names(series) ON contains(source_file, series)
)
