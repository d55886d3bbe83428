"""Schema reset, dimension reload or append, fact append and caller SQL (rows made up)."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from starmart.sinks.files import write_clustered
from starmart.sinks.tables import load_dimension, load_fact, load_from_sql, reload_behind_view, reset_schema


def test_reset_reload_append(spark, scratch):
    db = "starmart_test_" + os.path.basename(scratch).replace("-", "_")
    reset_schema(spark, db, {"users": "user_id BIGINT, level STRING"}, location=os.path.join(scratch, "db"))
    reset_schema(spark, db, {"users": "user_id BIGINT, level STRING"}, location=os.path.join(scratch, "db"))
    table = f"{db}.users"
    assert spark.table(table).count() == 0
    rows = spark.createDataFrame([("free", 1), ("paid", 2)], "level string, user_id long")
    load_dimension(rows, table, "insert-delete")
    load_dimension(rows, table, "insert-delete")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "free"), (2, "paid")]
    load_dimension(rows, table, "append")
    assert spark.table(table).count() == 4
    reloaded = load_from_sql(spark, f"SELECT DISTINCT user_id, level FROM {table}", table, "insert-delete")
    assert reloaded.count() == 2
    fact = f"{db}.plays"
    load_fact(rows, fact, path=os.path.join(scratch, "plays"))
    load_fact(rows, fact)
    assert spark.table(fact).count() == 4
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_a_stopped_reload_leaves_the_old_rows(spark, scratch):
    view = "users_" + os.path.basename(scratch).replace("-", "_")
    reload_behind_view(spark.range(3), view, f"{scratch}/users")
    with pytest.raises(Exception, match="stopped for the test"):
        reload_behind_view(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("id")).alias("id")), view, f"{scratch}/users")
    assert sorted(r.id for r in spark.table(view).collect()) == [0, 1, 2]
    part = reload_behind_view(spark.table(view).where("id > 0"), view, f"{scratch}/users", ["id"])
    assert (part["rows"], part["nulls"]) == (2, {"id": 0})
    assert sorted(r.id for r in spark.table(view).collect()) == [1, 2] and spark.table(view).columns == ["id"]
    spark.sql(f"DROP VIEW {view}")


def test_lookup_columns_have_bloom_filters(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "concat('song ', id * 7 % 1000) song", "id % 10 other")
    write_clustered(rows, f"{scratch}/t", ["id"], lookup={"song": 1000})
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(glob.glob(f"{scratch}/t/*.parquet")[0])
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark.sparkContext._jsc.hadoopConfiguration()))
    columns = reader.getFooter().getBlocks().get(0).getColumns()
    assert [c.getBloomFilterOffset() > 0 for c in columns] == [False, True, False]
    reader.close()
    assert spark.read.parquet(f"{scratch}/t").where("song = 'song 21'").count() == 1
