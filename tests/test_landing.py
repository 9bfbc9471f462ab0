"""Landing text, byte caps, sinks and safe rewrites on small rows built here."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftway.functions.text import landing_text, utf8_prefix
from driftway.operators import landing as ops
from driftway.session import new_work_dir


def py_double_text(v):
    if v is None:
        return None
    if math.isnan(v) or math.isinf(v):
        return None
    text = repr(float(v))
    if "e" in text or "E" in text:
        from decimal import Decimal
        text = format(Decimal(text), "f")
        if "." not in text:
            text += ".0"
    return text


def test_double_and_timestamp_text(spark):
    values = [0.0, 1.0, 12.5, 0.1, 1e7, 12345678.9, 0.0001, 1.5e-5, 123456789012.0, -2.25, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(landing_text(F.col("x"), T.DoubleType())).collect()]
    assert got == [py_double_text(v) for v in values]
    ts = [dt.datetime(2024, 3, 1, 0, 0, 0), dt.datetime(2024, 3, 1, 12, 5, 9, 120000),
          dt.datetime(2024, 3, 1, 12, 5, 9, 123456), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [r[0] for r in df.select(landing_text(F.col("t"), T.TimestampNTZType())).collect()]
    assert got == ["2024-03-01 00:00:00", "2024-03-01 12:05:09.12", "2024-03-01 12:05:09.123456", None]


def py_prefix(s, cap):
    b = s.encode("utf-8")
    if len(b) <= cap:
        return s
    return b[:cap].decode("utf-8", errors="ignore")


def test_number_text_is_compiled(spark):
    """Java never compiles methods over 8,000 bytes, so every row would be interpreted."""
    text = spark.range(1).select(landing_text(F.col("id").cast("double"), T.DoubleType()))
    codegen = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    plan = text._jdf.queryExecution().explainString(codegen)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize("cap", [1, 2, 3, 4, 5, 7, 10])
def test_utf8_prefix_whole_characters(spark, cap):
    texts = ["abc", "é", "倉庫A-12", "ÉTAGÈRE 4", "a😀b😀c", "😀😀", "", "xyzxyzxyzxyz"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(utf8_prefix(F.col("s"), cap)).collect()]
    assert got == [py_prefix(t, cap) for t in texts]


def test_lob_truncate_flags(spark, odd_dir):
    changes = spark.read.parquet(f"{odd_dir}/stock_changes.parquet")
    rows = ops.lob_truncate(changes, "bin_note", 1).collect()
    notes = [r[0] for r in changes.filter(F.col("bin_note").isNotNull()).select("bin_note").collect()]
    assert len(rows) == len(notes)
    for r in rows:
        assert len(r.note.encode("utf-8")) <= 1024
        assert r.truncated == (r.bytes_before > 1024)


def test_stringify_projection_fills_absent(spark):
    df = spark.createDataFrame([(1, "A ", 2.5)], "stock_id long, SKU string, unit_cost double")
    got = ops.stringify_projection(df, ["Op", "stock_id", "sku", "unit_cost", "legacy_flag"]).first()
    assert tuple(got) == (None, "1", "A ", "2.5", None)
    assert ops.ensure_op(df).columns[0] == "Op"
    assert ops.ensure_op(df.withColumn("OP", F.lit("I"))).columns == ["stock_id", "SKU", "unit_cost", "OP"]


def test_partitioned_sink_keeps_text_keys(spark):
    root = new_work_dir(spark, "sinktest")
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 7, 5, 0), "x"), (2, dt.datetime(2024, 3, 7, 23, 59), "yy"),
                                (3, dt.datetime(2024, 3, 8, 0, 0), None)],
                               "reply_id long, delivered_at timestamp_ntz, body string")
    path = ops.partitioned_sink(df, root, "invoice", "delivered_at", "hour")
    back = ops.read_partitioned(spark, path, df.schema, "hour")
    got = sorted((r.year, r.month, r.day, r.hour, r.reply_id) for r in back.collect())
    assert got == [("2024", "03", "07", "05", 1), ("2024", "03", "07", "23", 2), ("2024", "03", "08", "00", 3)]


def test_compaction_failure_leaves_table(spark):
    root = new_work_dir(spark, "compact")
    table = f"{root}/t"
    spark.range(100).repartition(5).write.parquet(table)
    staging = f"{root}/staging"
    spark.range(1).write.parquet(staging)  # an occupied staging folder makes the rewrite fail
    with pytest.raises(Exception):
        ops.compact_table(spark, table, staging, 2)
    assert spark.read.parquet(table).count() == 100
    result = ops.compact_table(spark, table, f"{root}/staging2", 2)
    assert result == {"rows_before": 100, "rows_after": 100, "files_after": 2}


def test_reload_missing_source_keeps_target(spark):
    root = new_work_dir(spark, "reload")
    spark.range(3).write.parquet(f"{root}/target")
    out = ops.reload_table(spark, f"{root}/missing", f"{root}/target", f"{root}/staging")
    assert out["status"] == "failed" and spark.read.parquet(f"{root}/target").count() == 3
    spark.range(10).write.parquet(f"{root}/lake")
    out = ops.reload_table(spark, f"{root}/lake", f"{root}/target", f"{root}/staging")
    assert out == {"status": "loaded", "rows_before": 3, "rows_after": 10}
    out = ops.reload_table(spark, f"{root}/lake", f"{root}/target", f"{root}/staging3", truncate_only=True)
    assert out["rows_after"] == 0 and spark.read.parquet(f"{root}/target").count() == 0


def test_snapshot_slices_take_every_row_once(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (3,), (50,), (51,), (1000,)], "stock_id long")
    for slices in (1, 2, 3, 8):
        got = sorted((r.stock_id is None, r.stock_id or 0) for r in
                     ops.snapshot_in_slices(df, "stock_id", slices, "2024-03-01 00:00:00").collect())
        assert got == sorted((v is None, v or 0) for v in [None, 1, 2, 3, 50, 51, 1000])


def test_snapshot_slices_weigh_the_same(spark):
    # Nine of ten keys lie in one thousandth of the key range.
    keys = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.col("id")).otherwise(F.col("id") * 1000).alias("k"))
    bounds = ops.slice_bounds(keys, "k", 8)
    slices = [keys.filter(condition).count() for condition in ops.slice_predicates("k", bounds)]
    assert len(slices) == 8 and sum(slices) == 20_000 and max(slices) <= 1.1 * min(slices)
    snapshot = ops.snapshot_in_slices(keys, "k", 8, "2024-03-01 00:00:00")
    parts = snapshot.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r["count"] for r in parts) == sorted(slices)
    with_null = keys.limit(3).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    assert sum(with_null.filter(c).count() for c in ops.slice_predicates("k", [1, 5])) == 4
    assert ops.slice_predicates("k", []) == ["1 = 1"] and ops.slice_bounds(keys.limit(0), "k", 8) == []


def test_swap_keeps_the_old_contents(spark):
    root = new_work_dir(spark, "swap")
    spark.range(3).write.parquet(f"{root}/t")
    spark.range(5).write.parquet(f"{root}/staged")
    kept = ops.swap_folder(spark, f"{root}/staged", f"{root}/t")
    assert spark.read.parquet(f"{root}/t").count() == 5 and spark.read.parquet(kept).count() == 3
    assert spark.read.option("recursiveFileLookup", "true").parquet(root).count() == 5


def test_tables_that_own_their_files_are_not_dropped(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS landed_own (x INT) USING parquet")
    with pytest.raises(ValueError, match="owns its files"):
        ops.register_partitioned_tables(spark, new_work_dir(spark, "own"), ["own"], T.StructType([T.StructField("x", T.IntegerType())]))
    assert spark.catalog.tableExists("landed_own")
    spark.sql("DROP TABLE landed_own")
