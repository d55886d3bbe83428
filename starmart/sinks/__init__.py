"""Writers: Parquet layouts, quoted CSV and table loads."""

from starmart.sinks.files import (
    write_bucketed,
    write_clustered,
    write_csv_quoted,
    write_observed,
    write_parquet,
    write_partitioned,
)
from starmart.sinks.tables import load_dimension, load_fact, load_from_sql, reload_behind_view, reset_schema

__all__ = [
    "write_bucketed",
    "write_clustered",
    "write_csv_quoted",
    "write_observed",
    "write_parquet",
    "write_partitioned",
    "load_dimension",
    "load_fact",
    "load_from_sql",
    "reload_behind_view",
    "reset_schema",
]
