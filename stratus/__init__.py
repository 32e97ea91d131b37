"""stratus: weather collection, film-rental reporting and data-cleaning jobs on Spark.

Every job is a DataFrame (or Structured Streaming) plan: operators take DataFrames and
return DataFrames, so Catalyst can prune columns, push filters into the Parquet scans
and pick join strategies.  Sub-packages:

- ``functions``  column expressions (time conversion, names, key-value text, sizes)
- ``sources``    readers and writers (project tables, CSV/JSON/Parquet, logs, API fetch,
                 catalog discovery, storage footprint)
- ``operators``  relational building blocks (weather, rentals, people, profiling,
                 table maintenance, rule checks)
- ``streaming``  message decoding, windowed statistics, idempotent stream sinks
- ``plans``      complete jobs over a folder of tables, one function per job
"""

__all__ = ["session"]
