"""Monthly arrival extracts in a statistical-package format, read in parallel by file.

The file list becomes a DataFrame with one row per file, spread over as many
partitions as there are files, and ``mapInPandas`` decodes each file in
chunks inside the task that owns it. Rows stream out chunk by chunk, so no
task holds a whole extract, and nothing passes through the driver but the
list of paths. Only the thirteen fields the travel mart uses are kept.

``.sas7bdat`` and ``.xpt`` files are decoded with ``pandas.read_sas``;
``.parquet`` files (extracts already converted) with ``pyarrow``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import ARRIVAL_RECORD

CHUNK_ROWS = 100_000


def _decode(paths: Iterator[pd.DataFrame], fields: list[str], types: dict) -> Iterator[pd.DataFrame]:
    for batch in paths:
        for path in batch["path"]:
            local = path[5:] if path.startswith("file:") else path
            for chunk in _chunks(local, fields):
                out = pd.DataFrame({f: chunk[f] if f in chunk else None for f in fields})
                for f in fields:
                    if types[f] == "string":
                        col = out[f]
                        out[f] = col.map(lambda v: v.decode("latin-1") if isinstance(v, bytes) else v).astype(object)
                        out[f] = out[f].where(out[f].notna(), None)
                    else:
                        out[f] = pd.to_numeric(out[f], errors="coerce").astype("float64")
                out["source_file"] = path
                yield out


def _chunks(path: str, fields: list[str]) -> Iterator[pd.DataFrame]:
    lower = path.lower()
    if lower.endswith(".parquet"):
        import pyarrow.parquet as pq

        pf = pq.ParquetFile(path)
        present = [f for f in fields if f in pf.schema_arrow.names]
        for rb in pf.iter_batches(batch_size=CHUNK_ROWS, columns=present):
            yield rb.to_pandas()
        return
    fmt = "xport" if lower.endswith(".xpt") else "sas7bdat"
    with pd.read_sas(path, format=fmt, chunksize=CHUNK_ROWS, encoding=None) as reader:
        for chunk in reader:
            yield chunk


def list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Paths of the files under ``root`` matching ``pattern``, listed by Spark (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path")
    )


def read_extracts(spark: SparkSession, paths, fields: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Read every extract exactly once, each file decoded by one task.

    ``paths`` is a list of paths or a DataFrame with a ``path`` column (for
    example from ``list_files``). Returns the requested fields (default:
    the thirteen arrival fields) plus ``source_file``.
    """
    record = ARRIVAL_RECORD if fields is None else T.StructType([ARRIVAL_RECORD[f] for f in fields])
    names = record.fieldNames()
    types = {f.name: f.dataType.simpleString() for f in record.fields}
    out_schema = T.StructType(list(record.fields) + [T.StructField("source_file", T.StringType(), True)])
    if isinstance(paths, DataFrame):
        listing = paths.select("path").distinct()
        n = partitions or spark.sparkContext.defaultParallelism
    else:
        unique = sorted(set(paths))
        listing = spark.createDataFrame([(p,) for p in unique], "path string")
        n = partitions or max(1, len(unique))
    listing = listing.repartition(n, "path")
    return listing.mapInPandas(lambda it: _decode(it, names, types), schema=out_schema)
