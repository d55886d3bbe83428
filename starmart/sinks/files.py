"""Parquet and CSV writers with the layouts the marts need.

- ``write_partitioned``: one folder per partition value, shuffled so that
  neither a huge folder nor thousands of tiny ones fall to one task.
- ``write_clustered``: key-ordered files (range-partitioned on key and order, sorted
  within files) so Parquet min/max statistics let a key lookup skip files;
  never a folder per key.
- ``write_bucketed``: a bucketed, sorted managed table; two tables bucketed
  the same way on a key join without a shuffle.

Default mode is ``errorifexists``: an existing output folder is refused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sinks.mounted import is_mounted, write_mounted_folders


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write plain Parquet; the default mode refuses an existing folder."""
    df.write.mode(mode).parquet(path)
    return path


def write_observed(df: DataFrame, path: str, required: Sequence[str] = (), mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> dict:
    """Write Parquet and return what passed by: ``rows``, and ``nulls`` of each ``required`` column.

    The counts are taken while the rows are written, so no table is read again for its checks.
    """
    seen = Observation()
    counts = [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(required)]
    laid_out = df.hint("rebalance", *partition_by) if partition_by else df
    laid_out.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.mode(mode).partitionBy(*partition_by).parquet(path)
    found = seen.get
    return {"rows": found.get("rows", 0), "nulls": {c: found.get(f"null_{i}", 0) for i, c in enumerate(required)}}


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists", tasks: int | None = None) -> str:
    """Write one folder per value of ``cols``.

    By default a ``rebalance`` on the columns lets AQE cut each folder's rows
    into advisory-sized tasks, so no large folder (a month of a fact) is
    written by a single task. For very many small folders (one per artist)
    pass ``tasks``: the folders are then dealt out to that many tasks, which
    create them in parallel. On a mounted disk the tasks create a new table's
    folders themselves, as Spark's writer starts several system commands for each.
    """
    if tasks and mode == "errorifexists" and is_mounted(df.sparkSession, path):
        return write_mounted_folders(df, path, cols, tasks)
    laid_out = df.repartition(tasks, *cols) if tasks else df.hint("rebalance", *cols)
    laid_out.write.mode(mode).partitionBy(*cols).parquet(path)
    return path


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What was written to ``path``; without rows there is no file to take the schema from, so it is given."""
    return spark.read.schema(schema).parquet(path)


def write_clustered(
    df: DataFrame, path: str, key: Sequence[str], order: Sequence[Column | str] = (), mode: str = "errorifexists", lookup: Mapping[str, int] | None = None
) -> str:
    """Rows range-partitioned and sorted by ``key``, then ``order``: a hot key's rows go on in the next file.

    ``lookup`` names columns that are looked up by value, with the distinct
    values expected in a row group: each row group gets a Bloom filter for them,
    and a lookup skips those that can't hold the value. Sorting alone does that
    for the first key only.
    """
    writer = df.repartitionByRange(*key, *order).sortWithinPartitions(*key, *order).write.mode(mode)
    for column, values in (lookup or {}).items():
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", str(values))
    writer.parquet(path)
    return path


def write_bucketed(df: DataFrame, table: str, key: Sequence[str], buckets: int, path: str | None = None, mode: str = "errorifexists", sort: Sequence[str] | None = None) -> str:
    """A managed (or external, with ``path``) table bucketed by ``key``, each bucket sorted by ``sort`` (default: the key)."""
    writer = df.write.mode(mode).format("parquet").bucketBy(buckets, *key).sortBy(*(sort or key))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return table


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header and every field quoted, text written exactly (no trimming).

    Every task writes its own part file with a header, so the folder reads
    back as one CSV data set and no task holds all rows.
    """
    (
        df.write.mode(mode)
        .options(
            header="true",
            quoteAll="true",
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            emptyValue='""',
        )
        .csv(path)
    )
    return path
