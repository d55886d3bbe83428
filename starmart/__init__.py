"""starmart: music-streaming and travel-arrival data marts built as Spark jobs.

The package turns raw catalog records, event logs, CSV event exports and
monthly arrival extracts into star schemas, query-shaped lookup tables and
reports. Every builder is a function from DataFrames to a DataFrame, so Spark
plans, partitions and runs the whole job; reading and writing happen at the
edges (``sources`` and ``sinks``).

Subpackages:

- ``sources``: readers for raw tables, JSON trees, CSV trees, code lists and
  statistical-package extracts.
- ``sinks``: writers for Parquet (plain, partitioned, clustered, bucketed),
  quoted CSV and managed tables.
- ``functions``: column expressions (time conversions, calendar parts, text
  splitting, code decoding, hashed keys).
- ``operators``: reusable DataFrame operators (first row per key, upserts,
  sequence ids, quality checks, top-k).
- ``plans``: the table builders and reports of each mart.
- ``streaming``: incremental loads that take each arriving file exactly once.
"""

__all__ = ["session"]
