"""Jobs that write are stopped half-way and run again: every row must land exactly once."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftway.functions.text import landing_text
from driftway.operators import landing
from driftway.plans.landing import warehouse_scan
from driftway.session import new_work_dir
from driftway.streaming import delivery


class Stopped(Exception):
    pass


def write_lake(folder, names, **columns):
    path = folder.removeprefix("file:")
    import os
    os.makedirs(path, exist_ok=True)
    for name in names:
        pq.write_table(pa.table({"stock_id": [1, 2], **columns}), f"{path}/{name}.parquet")
        os.utime(f"{path}/{name}.parquet", (1.7e9, 1.7e9))


def test_stopped_delivery_batch_is_replaced(spark, monkeypatch):
    source, out, progress = (new_work_dir(spark, name) for name in ("replies", "out", "progress"))
    at = dt.datetime(2024, 3, 2, 1)
    # The replies are made up; entity "new" has no declared schema.
    rows = [(1, "A", "customer", "u/1", at, 200, '{"id": "1"}'), (2, "A", "customer", "u/2", at, 200, "{"),
            (3, "A", "customer", "u/3", at, 500, "x"), (4, "A", "new", "u/4", at, 200, '{"id": "1"}')]
    replies = spark.createDataFrame(rows, "reply_id long, account string, entity string, url string, "
                                          "delivered_at timestamp_ntz, status_code int, body string")
    replies.coalesce(1).write.parquet(source)
    schemas = {"customer": T.StructType([T.StructField("id", T.StringType())])}
    original = delivery.replace_batch

    def stop(rows, path, *args):
        if path.endswith("/failed"):
            raise Stopped
        original(rows, path, *args)

    monkeypatch.setattr(delivery, "replace_batch", stop)
    with pytest.raises(Exception):
        delivery.json_delivery_stream(spark, source, replies.schema, schemas, out, progress)
    monkeypatch.setattr(delivery, "replace_batch", original)
    delivery.json_delivery_stream(spark, source, replies.schema, schemas, out, progress)
    found = {r.entity: (r.records, r.rejected, r.errors) for r in delivery.delivery_summary(spark, out, schemas).collect()}
    assert found == {"customer": (1, 1, 1), "new": (0, 1, 0)}
    # Replies delivered again after a restart, one of them under a new body, land no second time.
    later = [(1, "A", "customer", "u/1", at, 200, '{"id": "changed"}'), (3, "A", "customer", "u/3", at, 500, "x"), (5, "A", "customer", "u/5", at, 200, "{}")]
    spark.createDataFrame(later, replies.schema).coalesce(1).write.mode("append").parquet(source)
    delivery.json_delivery_stream(spark, source, replies.schema, schemas, out, progress)
    found = {r.entity: (r.records, r.rejected, r.errors) for r in delivery.delivery_summary(spark, out, schemas).collect()}
    assert found == {"customer": (2, 1, 1), "new": (0, 1, 0)}


def test_failed_swap_keeps_the_target(spark):
    target = new_work_dir(spark, "target")
    spark.range(3).write.parquet(target)
    with pytest.raises(Exception):
        landing.swap_folder(spark, f"{target}-missing", target)
    assert spark.read.parquet(target).count() == 3


def test_warehouse_scan_reads_the_folder_it_is_given(spark):
    found = []
    for name in ("first", "second"):
        folder = new_work_dir(spark, "tables")
        spark.createDataFrame([("STOCK_LEVEL", 1, name, "TEXT")], "table_name string, ordinal int, column_name string, "
                              "data_type string").write.parquet(f"{folder}/landing_columns.parquet")
        found += [row.column_name for row in warehouse_scan(spark, folder).collect()]
    assert found == ["first", "second"]


def test_extreme_doubles_as_plain_decimals(spark):
    values = [1.5e-19, 2e21, -1.2345678901234568e-05, 1e7, 12345678.5, 1.7976931348623157e308, 5e-324, 0.0, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", landing_text(F.col("x"), T.DoubleType()).alias("t"))
    for row in df.collect():
        assert float(row.t) == row.x and "E" not in row.t and "." in row.t
