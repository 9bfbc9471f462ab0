"""Reports over whole records: their links, their history, their fields, and billing along the subsidiary tree.

Inputs are the raw replies of the accounting API (``api_replies``) and the entities' declared schemas as
:func:`driftway.operators.conform.declared_schemas` reads them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftway.functions.jsonconform import conform_frame
from driftway.operators.changelog import next_in_key
from driftway.operators.conform import conform_entity, latest_per_record, utc_time
from driftway.operators.replies import distinct_replies, is_success
from driftway.session import checkpoint_root, new_work_dir
from driftway.sources.tables import store

# JSON kinds in alphabetical order; kind number i is bit i of a field's kind mask.
JSON_KINDS = ["array", "boolean", "number", "object", "string"]


def converted_replies(api_replies: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """The 200 replies that convert to their entity's schema, one per reply id, with one ``_rec_<entity>`` each."""
    good = (api_replies.filter((F.col("status_code") == 200) & F.col("entity").isin(list(schemas)))
            .select("reply_id", "account", "entity", "url", "delivered_at", "body"))
    return conform_frame(distinct_replies(good), schemas).filter(F.col("_reason").isNull()).drop("_reason", "body")


def _link_lists(value: Column, dtype: T.DataType) -> list[Column]:
    """Every list of ``{rel, href}`` links in a value, its structs included."""
    if isinstance(dtype, T.StructType):
        return [found for f in dtype.fields for found in _link_lists(value.getField(f.name), f.dataType)]
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType) \
            and {"rel", "href"} <= set(dtype.elementType.names):
        return [F.transform(value, lambda link: F.struct(link["rel"].alias("rel"), link["href"].alias("href")))]
    return []


def unfetched_link_frontier(api_replies: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Every URL that an account's records link to and that was never fetched with success.

    Links are the ``self`` links in the declared link lists of converted records.  ``linked_from`` counts the
    distinct URLs linking to one; ``failed_fetches`` the account's replies for it.
    """
    lists = [found for entity, schema in sorted(schemas.items()) for found in _link_lists(F.col(f"_rec_{entity}"), schema)]
    no_links = F.array().cast("array<struct<rel:string,href:string>>")
    links = (converted_replies(api_replies, schemas)
             .select("account", F.col("url").alias("source"),
                     F.explode(F.flatten(F.array(*[F.coalesce(found, no_links) for found in lists]))).alias("link"))
             .filter((F.col("link.rel") == "self") & F.col("link.href").isNotNull())
             .groupBy("account", F.col("link.href").alias("url"))
             .agg(F.count_distinct("source").alias("linked_from")))
    fetched = (distinct_replies(api_replies).groupBy("account", "url")
               .agg(F.max(is_success()).alias("ok"), F.count(F.lit(1)).alias("fetches")))
    after = F.regexp_extract("url", r"(?s)^.*?/record/v1/(.*)\z", 1)
    kind = (F.when(after.rlike(r"(?s)\A[^/]+/[^/]+\z"), "record")
            .when(after.rlike(r"(?s)\A[^/]+/[^/]+/.+\z"), "sublist").otherwise("other"))
    return (links.join(fetched, ["account", "url"], "left").filter(~F.coalesce("ok", F.lit(False)))
            .select("account", "url", kind.alias("kind"), "linked_from",
                    F.coalesce("fetches", F.lit(0)).cast("bigint").alias("failed_fetches")))


def _as_text(value: Column, dtype: T.DataType) -> Column:
    """A converted value as text that differs exactly when the value does."""
    if isinstance(dtype, (T.StructType, T.ArrayType)):
        return F.to_json(value)
    if isinstance(dtype, T.DoubleType):
        return (value + F.lit(0.0)).cast("string")  # -0.0 and 0.0 are one value
    return value.cast("string")


def record_change_history(api_replies: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Which declared fields changed between successive versions of every record, and when.

    A version is a distinct last-modified time, shown by its latest delivered reply (then the greatest reply
    id).  Each version meets the one before it by a join on record and time, so a record with very many
    versions is spread over tasks.  The versions are stored below the checkpoint folder first, so every reply
    is converted once.  Records without an id or a readable last-modified time are left out.
    """
    def for_entity(build) -> Column:
        return F.coalesce(*[F.when(F.col("entity") == e, build(e, schemas[e])) for e in sorted(schemas)])

    good = converted_replies(api_replies, schemas).select(
        F.struct("account", "entity", for_entity(lambda e, s: F.col(f"_rec_{e}").getField("id")).alias("id")).alias("record"),
        utc_time(for_entity(lambda e, s: F.col(f"_rec_{e}").getField("lastmodifieddate"))).alias("modified_at"),
        "delivered_at", "reply_id",
        for_entity(lambda e, s: F.array(*[_as_text(F.col(f"_rec_{e}").getField(f.name), f.dataType) for f in s.fields]))
        .alias("shown"))
    versions = (good.filter(F.col("record.id").isNotNull() & F.col("modified_at").isNotNull())
                .groupBy("record", "modified_at")
                .agg(F.max(F.struct("delivered_at", "reply_id", "shown")).getField("shown").alias("shown")))
    # Stored texts take far less room than in memory, so the joins are told not to send them whole.
    versions = store(versions, new_work_dir(api_replies.sparkSession, "versions")).hint("merge")
    steps = (next_in_key(versions.select("record", "modified_at"), "record", "modified_at",
                         F.date_trunc("month", "modified_at"))
             .filter(F.col("next_ts").isNotNull())
             .select("record", F.col("modified_at").alias("previous_at"), F.col("next_ts").alias("modified_at")))
    old = versions.select("record", F.col("modified_at").alias("previous_at"), F.col("shown").alias("old")).hint("merge")
    names = F.coalesce(*[F.when(F.col("record.entity") == e, F.array(*[F.lit(n) for n in s.names]))
                         for e, s in sorted(schemas.items())])
    fields = (steps.join(old, ["record", "previous_at"]).join(versions, ["record", "modified_at"])
              .select("record.*", "modified_at", "previous_at",
                      F.explode(F.arrays_zip(names.alias("column_name"), F.col("old").alias("old_value"),
                                             F.col("shown").alias("new_value"))).alias("f"))
              .select("account", "entity", "id", "modified_at", "previous_at", "f.*"))
    change = (F.when(F.col("old_value").isNull(), "set").when(F.col("new_value").isNull(), "cleared").otherwise("changed"))
    return (fields.filter(~F.col("old_value").eqNullSafe(F.col("new_value")) & (F.col("column_name") != "lastmodifieddate"))
            .select("account", "entity", "id", "modified_at", "column_name", "previous_at", change.alias("change"),
                    "old_value", "new_value"))


def subsidiary_consolidated_billing(api_replies: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Invoice totals per subsidiary and currency: its own, and those of its whole group.

    A group is a subsidiary and all below it along ``parent.id``, each once, also where parents form a cycle.
    Invoices are summed per subsidiary and currency first.  The pairs of a subsidiary and one above it grow by
    doubling their reach until none is new, which takes the logarithm of the tree's depth in rounds; they
    number the subsidiaries times their depth, whatever the number of invoices.  Invoices without a subsidiary
    are a group alone.
    """
    checkpoint_root(api_replies.sparkSession)

    def latest(entity: str, *columns: Column) -> DataFrame:
        good, _ = conform_entity(distinct_replies(api_replies), entity, schemas[entity])
        return latest_per_record(good.select(
            F.col("_reply_id").alias("reply_id"), F.col("_account").alias("account"),
            F.col("_delivered_at").alias("delivered_at"), "id", "lastmodifieddate", *columns))

    own = (latest("invoice", F.col("subsidiary.id").alias("member"), F.col("currency.id").alias("currency"), F.col("total"))
           .groupBy("account", "member", "currency")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum(F.coalesce("total", F.lit(0.0))).alias("total"))).checkpoint()
    subsidiaries = latest("subsidiary", F.col("name"), F.col("parent.id").alias("parent")).checkpoint()
    parents = (subsidiaries.filter(F.col("parent").isNotNull())
               .select("account", F.col("id").alias("member"), F.col("parent").alias("subsidiary_id")))
    known = reduce(DataFrame.unionByName, [
        own.filter(F.col("member").isNotNull()).select("account", "member"), subsidiaries.select("account", F.col("id").alias("member")),
        parents.select("account", F.col("subsidiary_id").alias("member"))])
    groups = known.withColumn("subsidiary_id", F.col("member")).unionByName(parents).distinct().checkpoint()
    size, reached = 0, groups.count()
    while reached > size:
        upper = groups.select("account", F.col("member").alias("subsidiary_id"), F.col("subsidiary_id").alias("above"))
        groups = (groups.join(upper, ["account", "subsidiary_id"])
                  .select("account", "member", F.col("above").alias("subsidiary_id")).distinct().checkpoint())
        size, reached = reached, groups.count()
    alone = own.filter(F.col("member").isNull()).withColumn("subsidiary_id", F.lit(None).cast("string"))
    is_own = F.col("member").eqNullSafe(F.col("subsidiary_id"))
    return (own.join(groups, ["account", "member"]).unionByName(alone)
            .groupBy("account", "subsidiary_id", "currency")
            .agg(F.coalesce(F.sum(F.when(is_own, F.col("invoices"))), F.lit(0)).alias("own_invoices"),
                 F.coalesce(F.sum(F.when(is_own, F.col("total"))), F.lit(0.0)).alias("own_total"),
                 F.sum("invoices").alias("group_invoices"), F.sum("total").alias("group_total"))
            .join(subsidiaries.select("account", F.col("id").alias("subsidiary_id"), "name"),
                  ["account", "subsidiary_id"], "left")
            .select("account", "subsidiary_id", "currency", "name", "own_invoices", "own_total", "group_invoices",
                    "group_total"))


def json_fields(body: str | None) -> dict[str, int]:
    """Lower-case path and mask of JSON kinds (see ``JSON_KINDS``) of every key of a JSON object.

    Other text, and an object nested deeper than Python can follow, has none.
    """
    try:
        parsed = json.loads(body or "", object_pairs_hook=tuple)
    except (ValueError, RecursionError):
        return {}
    found: dict[str, int] = {}
    left = [("", parsed)] if isinstance(parsed, tuple) else []
    while left:
        path, value = left.pop()
        if isinstance(value, list):
            left += [(path + "[]", item) for item in value]
        elif isinstance(value, tuple):
            for key, item in value:
                name = (f"{path}." if path else "") + key.lower()
                kind = {list: 1, bool: 2, int: 4, float: 4, tuple: 8, str: 16}.get(type(item), 0)
                found[name] = found.get(name, 0) | kind
                left.append((name, item))
    return found


def declared_paths(dtype: T.DataType, path: str = "") -> list[str]:
    """Lower-case paths of all fields of a declared schema, nested ones included."""
    if isinstance(dtype, T.ArrayType):
        return declared_paths(dtype.elementType, path + "[]")
    if not isinstance(dtype, T.StructType):
        return []
    names = [((f"{path}." if path else "") + f.name.lower(), f.dataType) for f in dtype.fields]
    return [p for name, inner in names for p in [name, *declared_paths(inner, name)]]


def entity_schema_discovery(api_replies: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Every field that arrived in the records of each entity, and whether its declared schema has it.

    Keys equal ignoring case share a path; ``[]`` marks an array on the way.  Entities without a declared
    schema are listed too.
    """
    def fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(entity, at, path, kinds) for entity, at, body in batch.itertuples(index=False, name=None)
                    for path, kinds in json_fields(body).items()]
            yield pd.DataFrame(rows, columns=["entity", "delivered_at", "path", "kinds"])

    good = distinct_replies(api_replies.filter(F.col("status_code") == 200)
                            .select("reply_id", "entity", "delivered_at", "body"))
    found = (good.select("entity", "delivered_at", "body")
             .mapInPandas(fields, "entity string, delivered_at timestamp_ntz, path string, kinds int")
             .groupBy("entity", "path")
             .agg(F.count(F.lit(1)).alias("replies"), F.bit_or("kinds").alias("kinds"),
                  F.min("delivered_at").alias("first_seen"), F.max("delivered_at").alias("last_seen")))
    declared = api_replies.sparkSession.createDataFrame(
        sorted({(entity, path, True) for entity, schema in schemas.items() for path in declared_paths(schema)}),
        "entity string, path string, declared boolean")
    kinds = F.concat_ws(",", *[F.when(F.col("kinds").bitwiseAND(1 << i) > 0, kind) for i, kind in enumerate(JSON_KINDS)])
    return (found.join(declared, ["entity", "path"], "left")
            .select("entity", "path", "replies", F.nullif(kinds, F.lit("")).alias("kinds"), "first_seen", "last_seen",
                    F.coalesce("declared", F.lit(False)).alias("declared")))
