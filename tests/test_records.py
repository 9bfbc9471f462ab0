"""Record reports against plain-Python statements of their rules, and on small made-up trees."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from helpers import duck
import reference_rules as rr
from test_conform import FOLDERS, converted, declared, latest
from test_replies import as_set, distinct_replies
from driftway.functions.jsonconform import schema_from_columns
from driftway.operators import records as ops
from driftway.plans import records as jobs


def self_links(value):
    if isinstance(value, dict):
        return [u for v in value.values() for u in self_links(v)]
    if isinstance(value, list):
        return [v["href"] for v in value if isinstance(v, dict) and v.get("rel") == "self" and v.get("href") is not None]
    return []


@pytest.mark.parametrize("folder", FOLDERS)
def test_unfetched_links(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duck(d)
    linked, fetched = defaultdict(set), defaultdict(list)
    for r, rec, why in converted(con):
        for url in self_links(rec) if not why else []:
            linked[(r["account"], url)].add(r["url"])
    for r in distinct_replies(con):
        fetched[(r["account"], r["url"])].append(rr.success(r["status_code"], r["body"]))
    want = []
    for (account, url), sources in linked.items():
        if not any(fetched[(account, url)]):
            rest = url.partition("/record/v1/")[2]
            kind = ("record" if re.fullmatch(r"[^/]+/[^/]+", rest) else
                    "sublist" if re.fullmatch(r"[^/]+/[^/]+/.+", rest, re.S) else "other")
            want.append((account, url, kind, len(sources), len(fetched[(account, url)])))
    assert want
    got = as_set(jobs.unfetched_link_frontier(spark, d), ["account", "url", "kind", "linked_from", "failed_fetches"])
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_history(spark, request, folder):
    d = request.getfixturevalue(folder)
    versions = defaultdict(dict)
    for r, rec, why in converted(duck(d)):
        t = None if why else rr.parse_utc(rec["lastmodifieddate"])
        if t is None or rec["id"] is None:
            continue
        shown = versions[(r["account"], r["entity"], rec["id"])]
        order = (r["delivered_at"], r["reply_id"])
        if t not in shown or order > shown[t][0]:
            shown[t] = (order, rec)
    want = []
    for record, shown in versions.items():
        times = sorted(shown)
        for before, after in zip(times, times[1:]):
            old, new = shown[before][1], shown[after][1]
            want += [(*record, after, c, before, "set" if old[c] is None else "cleared" if new[c] is None else "changed")
                     for c in new if c != "lastmodifieddate" and old[c] != new[c]]
    cols = ["account", "entity", "id", "modified_at", "column_name", "previous_at", "change"]
    assert as_set(jobs.record_change_history(spark, d), cols) == sorted(want, key=repr)


def replies(spark, records):
    """Made-up replies, one per (entity, record) pair."""
    at = dt.datetime(2024, 3, 1)
    rows = [(i, "a", entity, f"https://api.example/record/v1/{entity}/{rec.get('id')}", 1, at, at, 200, json.dumps(rec))
            for i, (entity, rec) in enumerate(records)]
    return spark.createDataFrame(rows, "reply_id long, account string, entity string, url string, attempt int, requested_at "
                                       "timestamp_ntz, delivered_at timestamp_ntz, status_code int, body string")


def test_number_written_as_text_is_no_change(spark):
    schema = {"invoice": schema_from_columns([(1, "id", "string"), (2, "lastmodifieddate", "string"), (3, "total", "double")])}
    versions = [12.5, "12.50", 13, None]
    made = replies(spark, [("invoice", {"id": "1", "lastModifiedDate": f"2024-0{m}-01T00:00:00Z", "total": v})
                           for m, v in enumerate(versions, 1)])
    rows = ops.record_change_history(made, schema).orderBy("modified_at").collect()
    assert [(r.modified_at.month, r.change, r.old_value, r.new_value) for r in rows] == [
        (3, "changed", "12.5", "13.0"), (4, "cleared", "13.0", None)]


def test_versions_are_converted_once_and_meet_by_shuffle(spark, tmp_path):
    schema = {"invoice": schema_from_columns([(1, "id", "string"), (2, "lastmodifieddate", "string"), (3, "total", "double")])}
    replies(spark, [("invoice", {"id": "1", "lastModifiedDate": "2024-01-01T00:00:00Z", "total": 1})]).write.parquet(f"{tmp_path}/replies")
    plan = ops.record_change_history(spark.read.parquet(f"{tmp_path}/replies"), schema)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan and "from_json" not in plan


BILLING = {
    "invoice": [(1, "id", "string"), (2, "lastmodifieddate", "string"), (3, "total", "double"),
                (4, "subsidiary", "struct<id:string>"), (5, "currency", "struct<id:string>")],
    "subsidiary": [(1, "id", "string"), (2, "lastmodifieddate", "string"), (3, "name", "string"),
                   (4, "parent", "struct<id:string>")]}


def test_billing_follows_chains_and_cycles(spark):
    # A chain 1 <- 2 <- ... <- 9 and a cycle x -> y -> z -> x with w below it; invoice i of 2**i in each.
    parents = {str(i): str(i - 1) for i in range(2, 10)} | {"x": "y", "y": "z", "z": "x", "w": "x"}
    when = {"lastModifiedDate": "2024-03-01T00:00:00Z"}
    members = ["1", *parents]
    amounts = {m: 2 ** i for i, m in enumerate(members)}
    made = [("subsidiary", {"id": m, "name": f"S{m}", "parent": {"id": p}, **when}) for m, p in parents.items()]
    made += [("invoice", {"id": f"i{m}", "total": v, "subsidiary": {"id": m}, "currency": {"id": "1"}, **when})
             for m, v in amounts.items()]
    made.append(("invoice", {"id": "lone", "total": 5, **when}))
    groups = {m: {m} for m in members}
    for m in members:
        up = m
        while up in parents and m not in groups[parents[up]]:
            up = parents[up]
            groups[up].add(m)
    want = {(m, "1", None if m == "1" else f"S{m}", 1, amounts[m], len(g), sum(amounts[x] for x in g))
            for m, g in groups.items()} | {(None, None, None, 1, 5, 1, 5)}
    schemas = {entity: schema_from_columns(columns) for entity, columns in BILLING.items()}
    rows = ops.subsidiary_consolidated_billing(replies(spark, made), schemas).drop("account").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_billing_keeps_every_invoice(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = defaultdict(lambda: [0, 0.0])
    for (account, _), rec in latest(duck(d), "invoice").items():
        key = (account, (rec["subsidiary"] or {}).get("id"), (rec["currency"] or {}).get("id"))
        want[key][0] += 1
        want[key][1] += rec["total"] or 0
    rows = [r for r in jobs.subsidiary_consolidated_billing(spark, d).collect() if r.own_invoices]
    assert {(r.account, r.subsidiary_id, r.currency): (r.own_invoices, round(r.own_total, 4)) for r in rows} == {
        k: (n, round(total, 4)) for k, (n, total) in want.items()}


KINDS = {list: "array", bool: "boolean", int: "number", float: "number", str: "string", rr.PairList: "object"}


def walk(value, path=""):
    if isinstance(value, rr.PairList):
        for k, v in value:
            name = f"{path}.{k.lower()}" if path else k.lower()
            yield name, KINDS.get(type(v))
            yield from walk(v, name)
    elif isinstance(value, list):
        for v in value:
            yield from walk(v, path + "[]")


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_discovery(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duck(d)
    seen = defaultdict(lambda: (set(), set(), []))
    for r in distinct_replies(con):
        if rr.success(r["status_code"], r["body"]):
            for path, kind in walk(json.loads(r["body"], object_pairs_hook=rr.PairList)):
                ids, kinds, times = seen[(r["entity"], path)]
                ids.add(r["reply_id"])
                kinds.update([kind] if kind else [])
                times.append(r["delivered_at"])
    top = {(e, name) for e, cols in declared(con).items() for name, _ in cols}
    want = [(e, p, len(ids), ",".join(sorted(kinds)) or None, min(times), max(times))
            for (e, p), (ids, kinds, times) in seen.items()]
    found = jobs.entity_schema_discovery(spark, d)
    assert as_set(found, ["entity", "path", "replies", "kinds", "first_seen", "last_seen"]) == sorted(want, key=repr)
    rows = found.collect()
    assert {(r.entity, r.path) for r in rows if r.declared and "." not in r.path} == {k for k in seen if k in top}
    assert {r.declared for r in rows if r.path == "links[].rel"} == {True}
