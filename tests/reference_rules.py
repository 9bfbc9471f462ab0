"""Plain-Python statements of the reply rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
import math


class Dup(Exception):
    pass


def parse_object(body):
    """The body as a dict if it is one JSON object, else None."""
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def top_keys(body):
    """Top-level keys in order, duplicates kept (None unless an object)."""
    keys = []

    def hook(pairs):
        return pairs

    try:
        parsed = json.loads(body, object_pairs_hook=hook)
    except (ValueError, TypeError):
        return None
    if not isinstance(parsed, list):
        return None
    keys = [k for k, _ in parsed]
    return keys


def success(status, body):
    return status == 200 and parse_object(body) is not None


def member(obj, name):
    for k, v in obj.items():
        if k.lower() == name.lower():
            return v
    return None


def key_count(body, name):
    keys = top_keys(body) or []
    return sum(1 for k in keys if k.lower() == name.lower())


def has_dup(body):
    keys = top_keys(body) or []
    low = [k.lower() for k in keys]
    return len(low) != len(set(low))


def parse_utc(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def compact(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def convert(value, dtype):
    """(converted, mismatch, duplicate) of a parsed JSON value against a declared type string."""
    if value is None:
        return None, False, False
    if dtype == "string":
        return compact_value(value), False, False
    if dtype in ("double", "int"):
        num = None
        if isinstance(value, bool):
            pass
        elif isinstance(value, (int, float)):
            num = value
        elif isinstance(value, str):
            try:
                num = float(value)
            except ValueError:
                num = None
        if num is None:
            return None, True, False
        if dtype == "double":
            return float(num), False, False
        if isinstance(num, float) and (math.isnan(num) or math.isinf(num) or num != math.floor(num)):
            return None, True, False
        num = int(num)
        if not -2**31 <= num < 2**31:
            return None, True, False
        return num, False, False
    if dtype == "boolean":
        if value is True or value is False:
            return value, False, False
        if value in ("true", "false"):
            return value == "true", False, False
        return None, True, False
    if dtype.startswith("array<"):
        if not isinstance(value, list):
            return None, True, False
        inner = dtype[len("array<"):-1]
        parts = [convert(v, inner) for v in value]
        return ([p[0] for p in parts], any(p[1] for p in parts), any(p[2] for p in parts))
    if dtype.startswith("struct<"):
        if not isinstance(value, PairList):
            return None, True, False
        return convert_object(value, split_fields(dtype[len("struct<"):-1]))
    raise ValueError(dtype)


def compact_value(v):
    if isinstance(v, str):
        return v
    return json.dumps(to_plain(v), separators=(",", ":"), ensure_ascii=False)


def to_plain(v):
    if isinstance(v, PairList):
        return {k: to_plain(x) for k, x in v}
    if isinstance(v, list):
        return [to_plain(x) for x in v]
    return v


class PairList(list):
    pass


def split_fields(text):
    out, depth, cur = [], 0, ""
    for ch in text:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return [(f.partition(":")[0], f.partition(":")[2]) for f in out]


def convert_object(pairs, fields):
    low = [k.lower() for k, _ in pairs]
    dup = len(low) != len(set(low))
    lookup = {}
    for k, v in pairs:
        lookup.setdefault(k.lower(), v)
    out, mismatch = {}, False
    for name, t in fields:
        value, m, d = convert(lookup.get(name.lower()), t)
        out[name] = value
        mismatch, dup = mismatch or m, dup or d
    return out, mismatch, dup


def conform(body, fields):
    """(record dict or None, reason or None) by the conversion rules."""
    if parse_object(body) is None:
        return None, "malformed_json"
    pairs = json.loads(body, object_pairs_hook=PairList)
    record, mismatch, dup = convert_object(pairs, fields)
    if dup:
        return None, "duplicate_key"
    if mismatch:
        return None, "type_mismatch"
    return record, None
