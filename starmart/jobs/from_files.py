"""End-to-end runs from the original files: read the raw files, build, check and write each mart.

These are the entry points for data that still sits in its delivery
format: catalog JSON trees, JSON event logs, CSV event exports, ``code=label``
lists, the airport CSV and the monthly extracts. Each reads its inputs with
declared schemas, hands the DataFrames to the same builders the table jobs
use, and writes to ``out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import loads
from starmart.schemas import AIRPORT_COLUMNS
from starmart.session import use_utc
from starmart.sources.extracts import list_files, read_extracts
from starmart.sources.files import read_code_file, read_csv, read_csv_tree, read_event_logs, read_song_files


def keyed_star(spark: SparkSession, song_root: str, log_root: str, out: str, previous: str | None = None) -> DataFrame:
    """Catalog and log files to the keyed star; returns songplays as stored."""
    use_utc(spark)
    return loads.keyed_star_load(read_event_logs(spark, log_root), read_song_files(spark, song_root), out, previous)


def warehouse_star(spark: SparkSession, song_root: str, log_root: str, out: str) -> DataFrame:
    """Catalog and log files to the staged warehouse star; returns songplays as stored."""
    use_utc(spark)
    return loads.warehouse_star_load(read_event_logs(spark, log_root), read_song_files(spark, song_root), out)


def lake_star(spark: SparkSession, song_root: str, log_root: str, out: str) -> DataFrame:
    """Catalog and log files to the partitioned lake star; returns songplays as stored."""
    use_utc(spark)
    return loads.lake_star_load(read_event_logs(spark, log_root), read_song_files(spark, song_root), out)


def lookup_tables(spark: SparkSession, csv_root: str, out: str, **lookups) -> DataFrame:
    """CSV exports (any depth) to the consolidated CSV and the three lookup tables."""
    use_utc(spark)
    return loads.lookup_tables_load(read_csv_tree(spark, csv_root), out, **lookups)


def travel_star(
    spark: SparkSession,
    extract_root: str,
    port_file: str,
    state_file: str,
    country_file: str,
    airport_file: str,
    out: str,
    extract_pattern: str = "*.sas7bdat",
) -> DataFrame:
    """Monthly extracts, code lists and the airport CSV to the travel star; returns the fact as stored."""
    use_utc(spark)
    arrivals = read_extracts(spark, list_files(spark, extract_root, extract_pattern))
    return loads.travel_star_load(
        arrivals,
        read_code_file(spark, port_file, "value", "i94prtl"),
        read_code_file(spark, state_file, "value", "i94addrl"),
        read_code_file(spark, country_file, "value", "i94cntyl"),
        read_csv(spark, airport_file, AIRPORT_COLUMNS),
        out,
    )
