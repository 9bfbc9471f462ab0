"""Running aggregates and keyed state over a stream of change files.

Every job reads the folder as a file stream (oldest modification time
first), keeps its progress in a checkpoint and writes each micro-batch's
contribution to a folder named by the batch id with overwrite, so a replayed
batch never counts twice and the result does not depend on batch sizes or
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftway.functions.text import op_label
from driftway.operators.changelog import STATE_COLUMNS, version_rank
from driftway.session import group_listed_paths
from driftway.streaming.ingest import bound_batches, read_text, widest_schema, write_text


def change_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's change rows as a stream, read with the union of the file schemas."""
    group_listed_paths(spark)
    return (bound_batches(spark.readStream, max_files_per_trigger).schema(widest_schema(spark, folder))
            .option("maxFileAge", "36500d").parquet(folder))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def running_change_counts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Change rows and distinct keys per warehouse and operation, kept while files stream in.

    Each batch stores its partial counts per (warehouse, op, key); the result
    sums rows and counts distinct keys over all batches.  Warehouse values
    are kept as stored, NULL being a group of its own.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("warehouse", op_label().alias("op"), "stock_id")
         .agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{out}/partials/b{batch_id:09d}"))

    _run(change_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(save)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    partials = spark.read.schema("warehouse string, op string, stock_id bigint, rows bigint") \
        .option("recursiveFileLookup", "true").parquet(f"{out}/partials")
    return (partials.groupBy("warehouse", "op")
            .agg(F.sum("rows").alias("rows"), F.count_distinct("stock_id").alias("keys")))


STREAM_CHANGE_COUNTS_SQL = """
SELECT warehouse, coalesce(Op, 'LOAD') AS op, count(*) AS rows, count(DISTINCT stock_id) AS keys
FROM stock_changes GROUP BY ALL
"""


def hourly_change_counts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Change rows per hour of commit time, late files included, window state in the checkpoint.

    No watermark is set, so a file arriving days late still updates its
    windows; the state holds one row per hour, which stays small.  Each
    trigger rewrites the result table from the complete state.
    """
    ts = F.col("_commit_ts")
    counts = (change_stream(spark, folder, max_files_per_trigger)
              .groupBy(F.window(ts, "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("Op") == "D", 1)).alias("deletes"),
                   F.count(F.when(F.col("stock_id") == 7, 1)).alias("hot")))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/result")

    _run(counts.writeStream.outputMode("complete").foreachBatch(save)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    result = spark.read.parquet(f"{out}/result")
    return result.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "rows", "deletes",
                         (F.col("hot") / F.col("rows")).alias("hot_share"))


STREAM_HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', _commit_ts) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE Op = 'D') AS deletes, count(*) FILTER (WHERE stock_id = 7) / count(*) AS hot_share
FROM stock_changes GROUP BY 1
"""


STATE_SCHEMA = ("stock_id bigint, last struct<_commit_ts: timestamp_ntz, v: struct<deleted: boolean, Op: string, "
                "sku: string, warehouse: string, qty_on_hand: bigint, qty_reserved: bigint, "
                "unit_cost: double, lot_code: string, channel: string, updated_at: timestamp_ntz>>, "
                "versions bigint")
MERGED_SCHEMA = f"{STATE_SCHEMA}, file struct<batch: bigint, arrived: timestamp, path: string>"


def upsert_current_state(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         files_per_merge: int | None = None) -> DataFrame:
    """Keyed current state, merged file by file in arrival order.

    State per key: its latest row by commit time (deletes kept as
    tombstones, so an older change arriving later cannot revive the key)
    and the number of distinct commit times seen.  A file replayed, or
    repeated under another name, adds nothing: its (key, commit time) pairs
    are already in the seen set.

    A micro-batch takes many files and works out the merge of each: the keys
    a file touched, as they stand after it, go to ``merged``, from which
    ``table_after_file`` gives the whole table after any file.  The state
    after the batch is a new version; ``_state.json`` names the latest, so a
    restart resumes from the last merged file.
    """
    def current_version() -> str | None:
        text = read_text(spark, f"{out}/_state.json")
        return text.strip() if text else None

    types = ["string", "string", "string", "bigint", "bigint", "double", "string", "string", "timestamp_ntz"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        version, prev = f"v{batch_id:09d}", current_version()
        if prev == version:
            return  # this batch was merged before a restart
        cols = {c.lower(): c for c in batch.columns}
        vals = [(F.col(cols[c.lower()]) if c.lower() in cols else F.lit(None)).cast(t)
                for c, t in zip(["Op"] + STATE_COLUMNS, types)]
        file = F.struct(F.lit(batch_id).cast("bigint").alias("batch"), F.col("_arrived").alias("arrived"), F.col("_path").alias("path"))
        rows = (batch.select("stock_id", "_commit_ts", file.alias("file"), *[v.alias(n) for v, n in zip(vals, ["Op"] + STATE_COLUMNS)])
                .select("stock_id", "_commit_ts", "file", version_rank(STATE_COLUMNS).alias("v")))
        # Each commit time counts for the first file that brings it.
        fresh = rows.groupBy("stock_id", "_commit_ts").agg(F.min("file").alias("file"))
        seen = spark.read.schema("stock_id bigint, _commit_ts timestamp_ntz, file struct<batch: bigint, arrived: timestamp, path: string>")
        if prev is not None:
            before = (seen.option("recursiveFileLookup", "true").parquet(f"{out}/seen")
                      .filter(~F.col("_metadata.file_path").contains(f"/b{batch_id:09d}/")))
            fresh = fresh.join(before, ["stock_id", "_commit_ts"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out}/seen/b{batch_id:09d}")
        counted = (spark.read.schema(fresh.schema).parquet(f"{out}/seen/b{batch_id:09d}")
                   .groupBy("stock_id", "file").agg(F.count(F.lit(1)).alias("versions")))
        steps = (rows.groupBy("stock_id", "file").agg(F.max(F.struct("_commit_ts", "v")).alias("last"))
                 .join(counted, ["stock_id", "file"], "left")
                 .select("stock_id", "last", F.coalesce("versions", F.lit(0)).alias("versions"), "file"))
        old = spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state/{prev}") if prev else spark.createDataFrame([], STATE_SCHEMA)
        # The state before the batch has no file and comes first.  A key has one row per file, however often it changed.
        so_far = Window.partitionBy("stock_id").orderBy("file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        (steps.unionByName(old, allowMissingColumns=True)
         .select("stock_id", F.max("last").over(so_far).alias("last"), F.sum("versions").over(so_far).alias("versions"), "file")
         .filter("file IS NOT NULL").write.mode("overwrite").parquet(f"{out}/merged/b{batch_id:09d}"))
        merged = spark.read.schema(MERGED_SCHEMA).parquet(f"{out}/merged/b{batch_id:09d}").drop("file")
        (old.unionByName(merged).groupBy("stock_id").agg(F.max("last").alias("last"), F.max("versions").alias("versions"))
         .write.mode("overwrite").parquet(f"{out}/state/{version}"))
        write_text(spark, f"{out}/_state.json", version)

    stream = change_stream(spark, folder, files_per_merge).select(
        "*", F.col("_metadata.file_modification_time").alias("_arrived"), F.col("_metadata.file_path").alias("_path"))
    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return _living(spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state/{current_version()}"))


def _living(state: DataFrame) -> DataFrame:
    return (state.filter(~F.col("last.v.deleted"))
            .select("stock_id", *[F.col(f"last.v.{c}").alias(c) for c in STATE_COLUMNS],
                    F.col("last._commit_ts").alias("last_commit_ts"), "versions"))


def table_after_file(spark: SparkSession, out: str, file_name: str) -> DataFrame:
    """The keyed table of ``upsert_current_state`` as it stood once the file of this name was merged."""
    merged = spark.read.schema(MERGED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/merged")
    until = merged.filter(F.col("file.path").endswith(f"/{file_name}")).agg(F.max("file").alias("until"))
    return _living(merged.crossJoin(until).filter("file <= until").groupBy("stock_id")
                   .agg(F.max("last").alias("last"), F.max("versions").alias("versions")))
