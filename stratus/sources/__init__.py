"""Readers and writers: project tables, files, logs, the weather API and storage footprint."""
