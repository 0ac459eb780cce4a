"""Data sources and sinks: landing zone feeds, delimited files, workbooks and databases."""
