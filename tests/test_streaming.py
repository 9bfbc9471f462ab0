"""Change-file streams on a small lake written here: drift, restarts, replays and late files."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftway.session import new_work_dir
from driftway.streaming import counts


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_file(folder, name, rows, columns, mtime):
    os.makedirs(folder, exist_ok=True)
    types = {"Op": pa.string(), "_commit_ts": pa.timestamp("us"), "stock_id": pa.int64(), "qty": pa.int64(),
             "channel": pa.string(), "sku": pa.string(), "warehouse": pa.string()}
    table = pa.table({c: pa.array([r.get(c) for r in rows], types[c]) for c in columns})
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    stamp = int((mtime - dt.datetime(1970, 1, 1)).total_seconds())
    os.utime(path, (stamp, stamp))


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def base_lake(spark):
    folder = local(new_work_dir(spark, "mini-lake"))
    write_file(folder, "LOAD00000001.parquet",
               [{"_commit_ts": ts(1), "stock_id": 1, "qty": 5, "sku": "A"},
                {"_commit_ts": ts(1), "stock_id": 2, "qty": 7, "sku": "B"}],
               ["_commit_ts", "stock_id", "qty", "sku"], ts(1, 1))
    write_file(folder, "20240305-1.parquet",
               [{"Op": "U", "_commit_ts": ts(5), "stock_id": 1, "qty": 6, "sku": "A"},
                {"Op": "U", "_commit_ts": ts(5), "stock_id": 1, "qty": 6, "sku": "A"},
                {"Op": "D", "_commit_ts": ts(5, 2), "stock_id": 2, "sku": "B"}],
               ["Op", "_commit_ts", "stock_id", "qty", "sku"], ts(5, 3))
    return folder


def test_upsert_ignores_replays_and_late_older_commits(spark):
    folder = base_lake(spark)
    # A late file with an older commit for key 1, and the change file delivered again under a second name.
    write_file(folder, "20240304-late.parquet",
               [{"Op": "U", "_commit_ts": ts(4), "stock_id": 1, "qty": 99, "sku": "A"}],
               ["Op", "_commit_ts", "stock_id", "qty", "sku"], ts(9))
    write_file(folder, "20240305-1-copy.parquet",
               [{"Op": "U", "_commit_ts": ts(5), "stock_id": 1, "qty": 6, "sku": "A"},
                {"Op": "D", "_commit_ts": ts(5, 2), "stock_id": 2, "sku": "B"}],
               ["Op", "_commit_ts", "stock_id", "qty", "sku"], ts(9, 1))
    base = local(new_work_dir(spark, "mini-upsert"))
    rows = counts.upsert_current_state(spark, folder, f"{base}/out", f"{base}/_cp").collect()
    assert [(r.stock_id, r.last_commit_ts, r.versions) for r in rows] == [(1, ts(5), 3)]


def many_files(spark, n):
    folder = local(new_work_dir(spark, "many-files"))
    for i in range(n):
        write_file(folder, f"c{i:03d}.parquet", [{"Op": "U", "_commit_ts": ts(5), "stock_id": i % 7, "warehouse": "W1"}],
                   ["Op", "_commit_ts", "stock_id", "warehouse"], ts(5, 1))
    return folder


def batches(progress):
    return [name for name in os.listdir(f"{local(progress)}/commits") if name.isdigit()]


@pytest.mark.parametrize("job", [counts.running_change_counts, counts.hourly_change_counts])
def test_many_small_files_are_counted_in_one_batch(spark, job):
    folder, base = many_files(spark, 70), local(new_work_dir(spark, "many-counts"))
    assert [r.rows for r in job(spark, folder, f"{base}/out", f"{base}/_cp").collect()] == [70]
    assert len(batches(f"{base}/_cp")) == 1


def test_upsert_keeps_the_table_after_each_file(spark):
    folder = base_lake(spark)
    write_file(folder, "20240304-late.parquet",
               [{"Op": "U", "_commit_ts": ts(4), "stock_id": 1, "qty": 99, "sku": "late"},
                {"Op": "I", "_commit_ts": ts(8), "stock_id": 2, "sku": "back"}],
               ["Op", "_commit_ts", "stock_id", "qty", "sku"], ts(9))
    base = local(new_work_dir(spark, "steps"))
    counts.upsert_current_state(spark, folder, f"{base}/out", f"{base}/_cp")
    found = {name: sorted((r.stock_id, r.sku, r.last_commit_ts, r.versions) for r in
                          counts.table_after_file(spark, f"{base}/out", f"{name}.parquet").collect())
             for name in ("LOAD00000001", "20240305-1", "20240304-late")}
    assert found == {"LOAD00000001": [(1, "A", ts(1), 1), (2, "B", ts(1), 1)], "20240305-1": [(1, "A", ts(5), 2)],
                     "20240304-late": [(1, "A", ts(5), 3), (2, "back", ts(8), 3)]}
    assert len(batches(f"{base}/_cp")) == 1
