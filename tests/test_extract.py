"""Live extraction across accounts and entities, against a made-up in-process API."""

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import types as T

from driftway.operators.landing import compact_tables, reload_tables
from driftway.plans.extract import extract_entities
from driftway.session import new_work_dir

# Executors cannot import this test module, so its helpers travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made-up accounts, entities and records.
RECORDS = {("A1", "invoice"): [str(i) for i in range(30)], ("A1", "customer"): ["c1", "c2"],
           ("B2", "invoice"): ["9", "10"], ("B2", "vendor"): ["v1", "v2"]}


def list_page(account, entity, offset, limit):
    ids = RECORDS[(account, entity)]
    return {"totalResults": len(ids), "items": [{"id": i} for i in ids[offset:offset + limit]]}


def fetch(url):
    *_, entity, rid = url.split("/")
    if rid == "13":
        return 500, json.dumps({"title": "Internal Server Error", "status": 500})
    if rid == "c2":
        return 200, json.dumps({"ID": rid, "balance": "not a number"})
    return 200, json.dumps({"id": rid, "Total": "12.5" if entity == "invoice" else None, "balance": 3})


class Clock:
    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now

    def sleep(self, s):
        self.now += max(s, 1e-6)


def test_extract_entities(spark):
    schemas = {"invoice": T.StructType([T.StructField("id", T.StringType()), T.StructField("total", T.DoubleType())]),
               "customer": T.StructType([T.StructField("id", T.StringType()),
                                         T.StructField("balance", T.DoubleType())])}
    out = new_work_dir(spark, "extract")
    clock = Clock()
    got = extract_entities(spark, sorted(RECORDS), list_page, fetch, schemas, out,
                           lambda a: f"https://{a.lower()}.example/record/v1", clock=clock, sleep=clock.sleep)
    rows = {(r.account, r.entity): (r.listed, r.landed, r.rejected, r.dead) for r in got.collect()}
    assert rows == {("A1", "invoice"): (30, 29, 0, 1), ("A1", "customer"): (2, 1, 1, 0), ("B2", "invoice"): (2, 2, 0, 0),
                    ("B2", "vendor"): (2, 0, 2, 0)}
    landed = spark.read.parquet(f"{out}/output/invoice")
    assert landed.count() == 31 and set(landed.columns) >= {"rec_id", "rec_total", "year", "month", "day"}
    assert spark.read.parquet(f"{out}/dead_letters").count() == 1
    errors = spark.read.parquet(f"{out}/errors").collect()
    assert sorted((r.account, r.entity, r.url.rsplit("/", 1)[-1], r.reason) for r in errors) == [
        ("A1", "customer", "c2", "type_mismatch"), ("B2", "vendor", "v1", "no declared schema"),
        ("B2", "vendor", "v2", "no declared schema")]


def test_all_mode_compaction_and_reload(spark):
    root = new_work_dir(spark, "allmode")
    for name, n in (("a", 50), ("b", 20), ("skip_me", 5)):
        spark.range(n).repartition(4).write.parquet(f"{root}/lake/{name}")
    comp = {r.table_dir: (r.status, r.files_after, r.rows_after) for r in
            compact_tables(spark, f"{root}/lake", f"{root}/staging", 128, "all", ("skip_me",)).collect()}
    assert comp == {"a": ("compacted", 1, 50), "b": ("compacted", 1, 20)}
    rel = {r.table_dir: (r.status, r.rows_after) for r in
           reload_tables(spark, f"{root}/lake", f"{root}/wh", f"{root}/staging", "all").collect()}
    assert rel == {"a": ("loaded", 50), "b": ("loaded", 20), "skip_me": ("loaded", 5)}
