"""Live extraction of several entities and accounts from a REST API in one job.

For each (account, entity) the ids are listed page by page, all records are
fetched together under each account's rate limit with retry rounds, and the
replies are converted to each entity's declared schema and landed in its own
day-partitioned table; replies that do not convert, or whose entity has no
schema, go to an errors table with the reason, and failures after the last
round to a dead-letter table.  Everything after the listing is one set of Spark jobs over all
entities and accounts at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftway.functions.jsonconform import conform_frame
from driftway.operators.conform import NO_SCHEMA
from driftway.operators.landing import partitioned_sink
from driftway.sources.rest import fetch_with_retries, final_outcomes, rest_list_ids


def extract_entities(spark: SparkSession, targets: list[tuple[str, str]], list_page: Callable,
                     fetch: Callable, schemas: dict[str, T.StructType], out_root: str,
                     base_url: Callable[[str], str], rate: int = 10, period: float = 5.0,
                     rounds: int = 5, wait_s: float = 5.0, tasks_per_account: int = 1,
                     clock=None, sleep=None) -> DataFrame:
    """Extract every (account, entity) in ``targets``; one row of counts per pair.

    ``list_page(account, entity, offset, limit)`` and ``fetch(url)`` reach the
    API; ``base_url(account)`` gives the record URL prefix.
    """
    listed = None
    for account, entity in targets:
        ids = (rest_list_ids(spark, entity, lambda e, o, n, a=account: list_page(a, e, o, n), 1000,
                             base_url(account))
               .select(F.lit(account).alias("account"), F.lit(entity).alias("entity"), "id", "url"))
        listed = ids if listed is None else listed.unionByName(ids)
    kwargs = {k: v for k, v in (("clock", clock), ("sleep", sleep)) if v is not None}
    replies = fetch_with_retries(listed, fetch, rounds, wait_s, rate, period, tasks_per_account, **kwargs)
    ok = replies.filter("ok").dropDuplicates(["url"]).withColumn("delivered_at", F.localtimestamp())
    converted = conform_frame(ok, schemas).persist()
    for entity, schema in sorted(schemas.items()):
        good = (converted.filter((F.col("entity") == entity) & F.col("_reason").isNull())
                .select("account", "url", "delivered_at",
                        *[F.col(f"_rec_{entity}").getField(f.name).alias(f"rec_{f.name}") for f in schema.fields]))
        partitioned_sink(good, out_root, entity, "delivered_at", "day")
    declared = F.col("entity").isin(sorted(schemas))
    judged = converted.withColumn("reason", F.when(declared, F.col("_reason")).otherwise(NO_SCHEMA))
    (judged.filter(F.col("reason").isNotNull()).select("account", "entity", "url", "delivered_at", "reason", "body")
     .write.mode("append").partitionBy("entity").parquet(f"{out_root}/errors"))
    outcomes = final_outcomes(replies)
    outcomes.filter(F.col("outcome") == "dead").write.mode("append").parquet(f"{out_root}/dead_letters")
    landed = judged.filter(F.col("reason").isNull()).groupBy("account", "entity").agg(
        F.count(F.lit(1)).alias("landed"))
    rejected = judged.filter(F.col("reason").isNotNull()).groupBy("account", "entity").agg(
        F.count(F.lit(1)).alias("rejected"))
    per = outcomes.groupBy("account", "entity").agg(
        F.count(F.lit(1)).alias("listed"), F.count(F.when(F.col("outcome") == "dead", 1)).alias("dead"))
    zero = F.lit(0).cast("bigint")
    result = (per.join(landed, ["account", "entity"], "left").join(rejected, ["account", "entity"], "left")
              .select("account", "entity", "listed", F.coalesce("landed", zero).alias("landed"),
                      F.coalesce("rejected", zero).alias("rejected"), "dead"))
    return result
