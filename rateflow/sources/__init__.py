"""Sources and sinks: input datasets, the landing directory, the bronze log, tables and the lakehouse layout."""
