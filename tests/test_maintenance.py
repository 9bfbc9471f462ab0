"""Retyping folder tables and syncing a small made-up lake of several tables."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftway.operators.landing import retype_column
from driftway.session import new_work_dir


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_retype_skips_and_isolates(spark):
    root = new_work_dir(spark, "retype")
    spark.sql("SELECT 1 AS id, '2024-03-01 00:00:00' AS _loaded_at").write.parquet(f"{root}/A")
    spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ'2024-03-01 00:00:00' AS _loaded_at").write.parquet(f"{root}/B")
    spark.sql("SELECT 1 AS id").write.parquet(f"{root}/C")
    spark.sql("SELECT 1 AS id, 'not a time' AS _loaded_at").write.parquet(f"{root}/D")
    got = {r.table_name: (r.status, r.type_after) for r in
           retype_column(spark, {t: f"{root}/{t}" for t in "ABCDE"}).collect()}
    assert got["A"] == ("retyped", "timestamp_ntz") and got["B"] == ("done", "timestamp_ntz")
    assert got["C"] == ("absent", None) and got["E"][0] == "failed"
    assert spark.read.parquet(f"{root}/A").schema["_loaded_at"].dataType.simpleString() == "timestamp_ntz"
    assert spark.read.parquet(f"{root}/A").columns == ["id", "_loaded_at"]


def write(folder, name, table, mtime):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))
    stamp = int((mtime - dt.datetime(1970, 1, 1)).total_seconds())
    os.utime(os.path.join(folder, name), (stamp, stamp))
