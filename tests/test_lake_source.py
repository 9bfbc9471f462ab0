"""Listing a real folder and reading its footers feeds the lake operators."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from driftway.operators import landing
from driftway.session import new_work_dir


def test_retyped_columns_survive_scan_compaction_and_reload(spark):
    lake = new_work_dir(spark, "retyped")
    spark.sql("SELECT 1L AS id, 7 AS size, 1 AS code").write.mode("append").parquet(lake)
    spark.sql("SELECT 2L AS id, 5000000000L AS size, 'x-2' AS code").write.mode("append").parquet(lake)
    spark.sql("SELECT 3L AS id, 1.5e-5D AS code, 'new' AS note").write.mode("append").parquet(lake)
    want = [(1, 7, "1", None), (2, 5_000_000_000, "x-2", None), (3, None, "0.000015", "new")]

    def rows(df):
        return sorted(tuple(r) for r in df.select("id", "size", "code", "note").collect())

    assert rows(landing.lake_table_scan(spark, lake)) == want
    target = new_work_dir(spark, "retyped-target")
    assert landing.reload_table(spark, lake, target, new_work_dir(spark, "staging"))["rows_after"] == 3
    assert rows(spark.read.parquet(target)) == want
    assert landing.compact_table(spark, lake, new_work_dir(spark, "staging"), 1)["files_after"] == 1
    assert rows(spark.read.parquet(lake)) == want
