"""REST page and reply operators against SQL and brute-force Python references."""

import datetime as dt
import math
from collections import defaultdict

import pytest
import reference_rules as rr
from driftway.operators import replies as ops

FOLDERS = ["small_dir", "odd_dir"]


def load(con, table):
    cur = con.execute(f"SELECT * FROM {table}")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def distinct_replies(con):
    seen = {}
    for r in load(con, "api_replies"):
        seen.setdefault(r["reply_id"], r)
    return list(seen.values())


def run_of(con):
    """Map each reply id to its run: latest run of the account started at or before the request."""
    starts = defaultdict(list)
    first = {}
    for p in load(con, "list_pages"):
        k = (p["account"], p["run_date"], p["run_attempt"])
        first[k] = min(first.get(k, p["requested_at"]), p["requested_at"])
    for (acct, d, a), t in first.items():
        starts[acct].append((t, d, a))
    out = {}
    for r in distinct_replies(con):
        cands = [s for s in starts[r["account"]] if s[0] <= r["requested_at"]]
        if cands:
            t, d, a = max(cands)
            out[r["reply_id"]] = (d, a)
    return out


def as_set(df, cols):
    out = []
    for row in df.collect():
        out.append(tuple(norm(row[c]) for c in cols))
    return sorted(out, key=repr)


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def versions(con, rule):
    out = []
    for r in distinct_replies(con):
        if not rr.success(r["status_code"], r["body"]):
            continue
        obj = rr.parse_object(r["body"])
        rid = rr.member(obj, "id")
        text = rr.member(obj, "lastModifiedDate")
        t = rr.parse_utc(text)
        if rule == "strict" and (rr.has_dup(r["body"]) or rid is None or t is None):
            continue
        if rule == "versioned" and (rr.key_count(r["body"], "id") != 1 or rr.key_count(r["body"], "lastModifiedDate") != 1
                                    or rid is None or text is None):
            continue
        if rule == "dated" and (rr.key_count(r["body"], "lastModifiedDate") != 1 or t is None):
            continue
        out.append(dict(r, rid=rr.compact_value(rid) if rid is not None else None,
                        text=rr.compact_value(text) if text is not None else None, lm=t))
    return out


def run_groups(con):
    runs = run_of(con)
    groups = defaultdict(list)
    for r in distinct_replies(con):
        if r["reply_id"] in runs:
            dte, att = runs[r["reply_id"]]
            groups[(r["account"], dte, att, r["url"])].append(r)
    return groups


def reply(reply_id, body):
    """A successful reply made up for these tests."""
    at = dt.datetime(2024, 3, 1, 12, reply_id)
    return reply_id, "acct", "invoice", f"https://example.org/{reply_id}", 1, 200, at, at, body


REPLY = ("reply_id bigint, account string, entity string, url string, attempt int, status_code int, "
         "requested_at timestamp_ntz, delivered_at timestamp_ntz, body string")


def test_latest_version_skips_keys_equal_ignoring_case(spark):
    rows = [reply(1, '{"id": "7", "lastModifiedDate": "2024-02-01T00:00:00Z"}'),
            reply(2, '{"id": "7", "ID": "8", "lastModifiedDate": "2024-02-02T00:00:00Z"}')]
    got = ops.entity_latest_version(spark.createDataFrame(rows, REPLY)).collect()
    assert [(r.id, r.reply_id, r.versions, r.fetches) for r in got] == [("7", 1, 1, 1)]


def test_latest_version_skips_replies_without_a_record(spark):
    rows = [reply(1, '{"id": "7", "lastModifiedDate": "2024-02-01T00:00:00Z"}'), reply(2, "[]"), reply(3, "{}"), reply(4, None)]
    got = ops.entity_latest_version(spark.createDataFrame(rows, REPLY)).collect()
    assert [(r.id, r.reply_id, r.fetches) for r in got] == [("7", 1, 1)]
