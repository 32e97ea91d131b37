"""Complete jobs.  Each public job takes (spark, root) where root is the folder holding
the stored tables (one ``<name>.parquet`` per table) and returns a DataFrame."""
