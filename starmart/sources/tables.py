"""Raw tables stored as one Parquet data set per source under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import RAW_TABLES


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``folder/name.parquet``) with its declared columns.

    Only the declared columns are selected, so Catalyst prunes the scan to
    the columns a job uses and pushes its filters into the Parquet reader.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = RAW_TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
