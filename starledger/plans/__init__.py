"""Complete jobs. Each public job is a function of (spark, folder) that reads
the raw tables in ``folder`` and returns a DataFrame."""
