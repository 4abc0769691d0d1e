"""DataFrame -> DataFrame building blocks of loads, backfills and reports."""
