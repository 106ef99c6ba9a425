"""Device usage, billing and fleet analytics on Spark.

Every job is a function of DataFrames that Spark plans and runs end to end.
Modules:

- ``sources``   declared table schemas, change-feed parsing, incremental reads,
                uploads, multi-schema reads
- ``functions`` Column expressions (megabyte rule, billing periods, time zones,
                rule expressions, typed coercion, text helpers)
- ``operators`` reusable DataFrame operators (device union, usage attribution,
                best-per-group, keyed merge, size-checked broadcast)
- ``sinks``     versioned table store, job state, CSV exports
- ``plans``     the reports, views and data-movement jobs
- ``streaming`` Structured Streaming forms of the incremental jobs
"""

__all__ = ["session"]
