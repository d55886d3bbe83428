"""File-stream plumbing: read a landing folder, run each micro-batch, stop when caught up."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import checkpoint_dir

#: Log and catalog files, compressed or not.
JSON_FILES = "*.{json,json.gz}"
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

def landing_stream(
    spark: SparkSession,
    root: str,
    fmt: str,
    schema: T.StructType,
    options: Mapping[str, str] | None = None,
    max_files: int | None = None,
    file_col: str = "_file",
) -> DataFrame:
    """A streaming DataFrame over every file under ``root`` with the file path in ``file_col``."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(root).withColumn(file_col, F.col("_metadata.file_path"))


def landing_or_none(make_stream: Callable[[], DataFrame]) -> DataFrame | None:
    """The stream built by ``make_stream``, or None when its landing folder does not exist yet."""
    from pyspark.errors import AnalysisException

    try:
        return make_stream()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_available(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Process every file available now, batch by batch, then stop.

    The files of a batch are looked up by a few tasks, not by one for each file.
    """
    spark = stream.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(LOOKUP_TASKS, None)
    spark.conf.set(LOOKUP_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        query = (
            stream.writeStream.trigger(availableNow=True)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process)
            .start()
        )
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(LOOKUP_TASKS)
        else:
            spark.conf.set(LOOKUP_TASKS, before)
    if query.exception() is not None:
        raise query.exception()


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet data set at ``path``, or None if nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def partition_values(df: DataFrame, part_col: str) -> list[str]:
    """The partitions that ``df`` holds rows for, as their folders name them."""
    return sorted(str(r[0]) for r in df.select(part_col).distinct().collect())


def read_versions(
    spark: SparkSession, path: str, part_col: str, parts: list[str] | None = None, before: int | None = None
) -> DataFrame | None:
    """The newest finished version of each partition (of ``parts``, older than ``before``), or None without any.

    Only the folders of those versions are listed and read.
    """
    finished = read_if_exists(spark, f"{path}/_finished", "part string, version long")
    if finished is None:
        return None
    if parts is not None:
        finished = finished.where(F.col("part").isin(parts))
    if before is not None:
        finished = finished.where(F.col("version") < before)
    newest = finished.groupBy("part").agg(F.max("version").alias("version")).collect()
    if not newest:
        return None
    folders = [f"{path}/rows/version={r['version']}/{part_col}={r['part']}" for r in newest]
    return spark.read.option("basePath", f"{path}/rows").parquet(*folders).drop("version")


def write_version(rows: DataFrame, path: str, part_col: str, parts: list[str], version: int) -> None:
    """Store ``rows`` as the new version of the partitions ``parts``; no stored row is touched.

    Readers see the version once its last step, the list of its partitions, is
    written. Until then they get the one before, and a repeated batch writes
    the same version again. ``rows`` should come with each partition's rows
    together, as every task writes a file for each partition it has rows of.
    """
    rows.write.mode("overwrite").partitionBy(part_col).parquet(f"{path}/rows/version={version}")
    listed = rows.sparkSession.createDataFrame([(p,) for p in parts], "part string")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{path}/_finished/version={version}")
