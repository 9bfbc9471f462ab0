"""Delivering API replies as a stream: buffer, convert to entity schemas, land by delivery day.

Replies arrive as files of delivered records (oldest first).  Each
micro-batch buffers up to ``max_bytes_per_trigger`` of files (64 MB by
default; the 60-second trigger bounds its age when running continuously),
drops replies already delivered under the same ``reply_id``,
converts successful replies to their entity's declared schema and writes

    <out>/<entity>/batch=/year=/month=/day=/          converted records
    <out>/errors/batch=/entity=/year=/month=/day=/    replies that do not convert, with the reason
    <out>/failed/batch=/entity=/year=/month=/day=/    failed fetches (no 200 status)

with keys from the delivery time.  Replies of an entity without a declared
schema are kept among the errors.  Delivered ids are kept in the stream's state
store, keyed by id, so a batch looks up its own ids only, however many came before.
Every folder of a batch is written with overwrite, and a batch that was stopped
half-way is run again from the state before it: a restart from the checkpoint
neither loses nor repeats replies.  A new checkpoint needs a new output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftway.functions.jsonconform import conform_frame
from driftway.functions.timecols import zero_padded_keys
from driftway.operators.conform import NO_SCHEMA
from driftway.session import group_listed_paths
from driftway.streaming.ingest import exists

KEYS = ["year", "month", "day"]


def replace_batch(df: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    # Rebalance on the folder keys: about one file per folder; AQE splits an oversized day.
    df.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).parquet(f"{path}/batch={batch_id:09d}")


def json_delivery_stream(spark: SparkSession, source_dir: str, replies_schema: T.StructType,
                         schemas: dict[str, T.StructType], out: str, checkpoint: str,
                         max_bytes_per_trigger: int = 64 * 1024 * 1024, available_now: bool = True) -> None:
    """Run the delivery stream over ``source_dir`` until caught up (or every 60 s when not ``available_now``)."""
    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        keyed = fresh.select("*", *zero_padded_keys("delivered_at"))
        ok = keyed.filter(F.col("status_code") == 200)
        converted = conform_frame(ok, schemas).persist()
        for entity, schema in sorted(schemas.items()):
            mine = converted.filter(F.col("entity") == entity)
            good = mine.filter(F.col("_reason").isNull()).select(
                F.col("reply_id").alias("_reply_id"), F.col("account").alias("_account"),
                F.col("delivered_at").alias("_delivered_at"),
                *[F.col(f"_rec_{entity}").getField(f.name).alias(f.name) for f in schema.fields], *KEYS)
            replace_batch(good, f"{out}/{entity}", batch_id, KEYS)
        declared = F.coalesce(F.col("entity").isin(sorted(schemas)), F.lit(False))
        reason = F.when(declared, F.col("_reason")).otherwise(NO_SCHEMA)
        rejected = converted.filter(reason.isNotNull()).select(
            "reply_id", "account", "entity", "url", "delivered_at", reason.alias("reason"), "body", *KEYS)
        replace_batch(rejected, f"{out}/errors", batch_id, ["entity", *KEYS])
        failed = keyed.filter(F.col("status_code").isNull() | (F.col("status_code") != 200))
        replace_batch(failed, f"{out}/failed", batch_id, ["entity", *KEYS])
        converted.unpersist()
        fresh.unpersist()

    group_listed_paths(spark)
    stream = (spark.readStream.schema(replies_schema).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
              .option("maxFileAge", "36500d").parquet(source_dir).dropDuplicates(["reply_id"]))
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def delivery_summary(spark: SparkSession, out: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """Records, rejects and failed fetches per entity and delivery day, read back from the folders."""
    parts = []
    places = [(f"{out}/{entity}", F.lit(entity), "records") for entity in sorted(schemas)]
    places += [(f"{out}/errors", F.col("entity"), "rejected"), (f"{out}/failed", F.col("entity"), "errors")]
    for path, entity, kind in places:
        if exists(spark, path):
            names = KEYS if kind == "records" else ["entity", *KEYS]
            fields = [T.StructField(name, T.StringType()) for name in ["_k", *names]]
            df = spark.read.schema(T.StructType(fields)).option("basePath", path).parquet(path)
            parts.append(df.groupBy(entity.alias("entity"), *KEYS).agg(F.count(F.lit(1)).alias("n"))
                         .select("entity", *KEYS, F.lit(kind).alias("kind"), "n"))
    if not parts:
        return spark.createDataFrame([], "entity string, year string, month string, day string, records bigint, "
                                         "rejected bigint, errors bigint")
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return (allp.groupBy("entity", *KEYS)
            .agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(k)
                   for k in ("records", "rejected", "errors")]))
