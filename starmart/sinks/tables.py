"""Table loads: append a fact, reload or append a dimension, run caller SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.sinks.versions import TableVersions


def reset_schema(spark: SparkSession, database: str, ddl: Mapping[str, str] | None = None, location: str | None = None) -> None:
    """Drop and recreate ``database`` and create its tables from ``ddl`` (name -> column list)."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for table, columns in (ddl or {}).items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet")


def load_fact(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append rows to a fact table (no deduplication); ``path`` makes a new table external."""
    writer = df.write.mode("append").format("parquet")
    if path and not df.sparkSession.catalog.tableExists(table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def load_dimension(df: DataFrame, table: str, mode: str = "insert-delete", path: str | None = None) -> None:
    """``insert-delete`` empties the table and inserts; any other mode appends.

    An existing table keeps its definition; rows are inserted by position,
    so ``df`` is reordered to the table's columns first. The inserted rows are
    written to the checkpoint folder first, so a statement may read the
    table it replaces.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        cols = spark.table(table).columns
        rows = df.select(*cols)
        if mode == "insert-delete":
            from starmart.session import materialize

            rows = materialize(rows, "reload")
        rows.write.insertInto(table, overwrite=(mode == "insert-delete"))
    else:
        writer = df.write.format("parquet")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)


def reload_behind_view(df: DataFrame, view: str, root: str, required: Sequence[str] = ()) -> dict:
    """Reload a table that is read through ``view``: its rows are written aside, then the view switches to them.

    Until the switch, and after a stop at any earlier point, the view shows the
    rows of the load before. ``df`` may read the view. ``root`` keeps the
    versions; replaced ones go with ``TableVersions.remove_replaced``. Returns the
    new rows' folder and what was counted while they were written.
    """
    versions = TableVersions(df.sparkSession, root)
    part = versions.write("rows", df, required)
    versions.publish({"rows": [part]}, versions.newest()[0])
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{part['folder']}`")
    return part


def load_from_sql(
    spark: SparkSession,
    query: str,
    table: str,
    mode: str = "append",
    views: Mapping[str, DataFrame] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Run caller-supplied SQL over registered views and load the result into ``table``.

    ``mode`` is ``append`` (a fact load) or ``insert-delete`` (a reload).
    Returns the table as stored.
    """
    for name, view in (views or {}).items():
        view.createOrReplaceTempView(name)
    result = spark.sql(query)
    if mode == "append":
        load_fact(result, table, path)
    else:
        load_dimension(result, table, mode, path)
    return spark.table(table)
