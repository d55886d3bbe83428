"""Keyed tables kept current from file streams, writing only the buckets a batch touched.

A table is stored partitioned by ``_bucket = pmod(xxhash64(key), buckets)``.
For each batch, the stored rows of the touched buckets are merged with the
batch by a group-by and written as those buckets' new version. Rows are dealt
out by bucket once, which serves both the group-by and the files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.streaming.files import partition_values, read_versions, write_version

BUCKET = "_bucket"


def with_bucket(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    """Add the bucket column derived from the key."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))


def merge_batch(
    batch_rows: DataFrame,
    path: str,
    key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
    buckets: int = 64,
) -> None:
    """Merge ``batch_rows`` (already in table shape) into the bucketed table at ``path``.

    A batch merges with versions of earlier batches only, so repeating it gives
    the same table. ``batch_rows`` is read twice.
    """
    new = with_bucket(batch_rows, key, buckets)
    touched = partition_values(new, BUCKET)
    if not touched:
        return
    stored = read_versions(batch_rows.sparkSession, path, BUCKET, touched, before=batch_id)
    combined = new if stored is None else stored.select(*new.columns).unionByName(new)
    write_version(merge(combined.repartition(BUCKET)), path, BUCKET, touched, batch_id)


def read_table(spark, path: str) -> DataFrame | None:
    """The stored table without its bucket column, or None if nothing is stored yet."""
    t = read_versions(spark, path, BUCKET)
    return None if t is None else t.drop(BUCKET)
