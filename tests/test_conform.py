"""Conversion to declared schemas against the plain-Python statement of the rules."""

import datetime as dt
from collections import defaultdict

import pytest
import reference_rules as rr
from test_replies import distinct_replies, load
from driftway.functions.jsonconform import conform_frame, schema_from_columns

FOLDERS = ["small_dir", "odd_dir"]


def declared(con):
    fields = defaultdict(dict)
    for r in load(con, "entity_schemas"):
        fields[r["entity"]][r["ordinal"]] = (r["column_name"], r["data_type"])
    return {e: [v for _, v in sorted(cols.items())] for e, cols in fields.items()}


def converted(con, entity=None):
    schemas = declared(con)
    out = []
    for r in distinct_replies(con):
        if r["status_code"] != 200 or r["entity"] not in schemas or (entity and r["entity"] != entity):
            continue
        rec, why = rr.conform(r["body"], schemas[r["entity"]])
        out.append((r, rec, why))
    return out


def latest(con, entity):
    best = {}
    for r, rec, why in converted(con, entity):
        if why or rec["id"] is None:
            continue
        t = rr.parse_utc(rec["lastmodifieddate"])
        if t is None:
            continue
        k = (r["account"], rec["id"])
        cand = (t, r["delivered_at"], r["reply_id"], rec)
        if k not in best or cand[:3] > best[k][:3]:
            best[k] = cand
    return {k: v[3] for k, v in best.items()}


def test_conform_rules_on_made_up_bodies(spark):
    # Made-up bodies covering each rule: case-insensitive keys, quoted numbers, dropped unknown keys,
    # objects as text, duplicates at every level, mismatches, and text that is no single object.
    fields = [("id", "string"), ("total", "double"), ("n", "int"), ("flag", "boolean"), ("o:e", "array<struct<detail:string,code:int>>"),
              ("ref", "struct<links:array<string>,id:string,refName:string>")]
    schema = schema_from_columns([(i, n, t) for i, (n, t) in enumerate(fields)])
    bodies = ['{"ID": 7, "Total": "1.5", "N": 3, "flag": false, "ref": {"links": [{"rel": "b", "a": 1}], "ID": "x"}, "extra": 1}',
              '{"id": "a", "total": [1]}', '{"id": "a", "iD": "b"}', '{"id": "a", "id": "b"}', '{"id": "a"', 'plain text', '{"id": "a"}{"id": "b"}',
              '{"id": "a"},{"id": "b"}', '{"id": "a"} x}', '[]', '5', 'null', '', None, '{"ref": {"id": "1", "Id": "2"}}', '{"n": "4.0"}',
              '{"n": 4.5}', '{"n": 3000000000}', '{"flag": 1}', '{"flag": "true"}', '{"ref": 5}', '{}', '{"id": {"b": 1.5, "a": [true, null]}}',
              '{"total": "1.5d"}', '{"total": true}', '{"id": true}', '{"id": null}', '{"O:E": [{"DETAIL": "x", "code": "5"}, null, {"detail": 3}]}',
              '{"o:e": [{"code": "z"}]}', '{"o:e": {"code": 1}}', '{"o:e": [{"a": 1, "A": 2}]}', '{"total": [], "o:e": [{"a": 1, "A": 2}]}',
              ' {"id": "é\\u00e9\\n"} ']
    df = spark.createDataFrame([(i, "thing", b) for i, b in enumerate(bodies)], "n int, entity string, body string")
    found = conform_frame(df, {"thing": schema}).orderBy("n").collect()
    got = [(r._rec_thing.asDict(recursive=True) if r._rec_thing else None, r._reason) for r in found]
    assert got == [rr.conform(body, fields) for body in bodies]
