"""Landing change rows and API replies as tables, and rewriting tables safely.

Landing tables are append-only: a load-time column first, then ``Op`` and
every source column as text.  Writers here go through staging folders so a
failed rewrite leaves the old table readable, and they return what they read
back from disk so callers can verify the round trip.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftway.functions.text import landing_text, utf8_prefix
from driftway.functions.timecols import ntz, zero_padded_keys
from driftway.sources.lake import read_lake_table
from driftway.sources.tables import forget_external_table

log = logging.getLogger(__name__)

LOADED_AT = "_loaded_at"


def ensure_op(df: DataFrame, op: str = "Op") -> DataFrame:
    """Prepend a NULL ``Op`` column unless one exists in any case (full-load files lack it)."""
    if any(c.lower() == op.lower() for c in df.columns):
        return df
    return df.select(F.lit(None).cast("string").alias(op), *[F.col(f"`{c}`") for c in df.columns])


def stringify_projection(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project ``df`` onto a landing column list by name, every value as text.

    A listed column the input lacks is NULL.  Names match ignoring case, as
    landing tables keep the source's spelling of each column.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for name in columns:
        f = by_lower.get(name.lower())
        if f is None:
            out.append(F.lit(None).cast("string").alias(name))
        else:
            out.append(landing_text(F.col(f"`{f.name}`"), f.dataType).alias(name))
    return df.select(*out)


def stamp_load_time(df: DataFrame, loaded_at: str | dt.datetime | None = None) -> DataFrame:
    """Prepend ``_loaded_at`` (timestamp without zone): a given literal, or the scan start time."""
    stamp = ntz(loaded_at) if loaded_at is not None else F.localtimestamp()
    return df.select(stamp.alias(LOADED_AT), "*")


def lob_truncate(df: DataFrame, column: str = "bin_note", max_kb: int = 32,
                 keep: tuple[str, ...] = ("file_path", "stock_id", "_commit_ts")) -> DataFrame:
    """Cap a text column at ``max_kb`` KB of UTF-8, cutting back to a whole character.

    Returns rows where the column is set, with ``bytes_before``, ``note`` (the
    capped text) and ``truncated``.  Long values never fail the load.
    """
    cap = max_kb * 1024
    c = F.col(column)
    nbytes = F.octet_length(c).cast("bigint")
    return (df.filter(c.isNotNull())
            .select(*keep, nbytes.alias("bytes_before"),
                    F.when(nbytes > cap, utf8_prefix(c, cap)).otherwise(c).alias("note"),
                    (nbytes > cap).alias("truncated")))


def landed_rows(df: DataFrame, columns: list[str], loaded_at: str | dt.datetime | None = None) -> DataFrame:
    """Rows as a landing table holds them: ``_loaded_at``, then ``columns`` as text."""
    return stamp_load_time(stringify_projection(ensure_op(df), columns), loaded_at)


def changelog_sink(changes: DataFrame, root: str, schema: str, table: str) -> DataFrame:
    """Append change rows as GZIP Parquet under ``<root>/<schema>/<table>/`` and read them back.

    No date folders and no transaction grouping, as a replication task writes
    them.  Existing files are never overwritten.
    """
    path = f"{root.rstrip('/')}/{schema}/{table}"
    changes.write.mode("append").option("compression", "gzip").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def partitioned_sink(df: DataFrame, root: str, entity: str, arrival_ts: str = "delivered_at",
                     grain: str = "day") -> str:
    """Append Snappy Parquet under ``<root>/output/<entity>/year=/month=/day=[/hour=]``.

    The keys come from the arrival time as zero-padded text, never from a
    record field, so a late delivery lands on its arrival day.  Returns the
    entity folder.
    """
    keys = zero_padded_keys(arrival_ts, grain)
    names = ["year", "month", "day"] + (["hour"] if grain == "hour" else [])
    path = f"{root.rstrip('/')}/output/{entity}"
    # Rebalance on the keys: about one file per folder, and AQE splits a folder too big for one task.
    (df.select("*", *keys).hint("rebalance", *names).write.mode("append").option("compression", "snappy")
     .partitionBy(*names).parquet(path))
    return path


def read_partitioned(spark: SparkSession, path: str, data_schema: T.StructType, grain: str = "day") -> DataFrame:
    """Read a folder written by :func:`partitioned_sink`, keeping partition keys as text."""
    names = ["year", "month", "day"] + (["hour"] if grain == "hour" else [])
    schema = T.StructType(list(data_schema.fields) + [T.StructField(n, T.StringType()) for n in names])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def sink_by_entity(df: DataFrame, root: str, grain: str = "day", entity_col: str = "entity",
                   arrival_ts: str = "delivered_at") -> DataFrame:
    """Write every entity of ``df`` to its own folder ``<root>/output/<entity>/...``; read all back.

    Entities are few (one per API record type), so each gets its own append
    job; the result has ``entity`` and the text partition keys.
    """
    entities = sorted(r[0] for r in df.select(entity_col).distinct().collect())
    data = df.drop(entity_col)
    parts = []
    for entity in entities:
        path = partitioned_sink(df.filter(F.col(entity_col) == entity).drop(entity_col), root, entity,
                                arrival_ts, grain)
        parts.append(read_partitioned(df.sparkSession, path, data.schema, grain)
                     .select(F.lit(entity).alias("entity"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sink_summary(read_back: DataFrame, grain: str = "day") -> DataFrame:
    """Rows and body bytes per written folder."""
    names = ["entity", "year", "month", "day"] + (["hour"] if grain == "hour" else [])
    return (read_back.groupBy(*names)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("bytes_in")))


PARTITIONED_SINK_DAILY_SQL = """
SELECT entity, strftime(delivered_at, '%Y') AS year, strftime(delivered_at, '%m') AS month,
       strftime(delivered_at, '%d') AS day, count(*) AS rows, coalesce(sum(strlen(body)), 0) AS bytes_in
FROM api_replies GROUP BY ALL
"""

PARTITIONED_SINK_HOURLY_SQL = """
SELECT entity, strftime(delivered_at, '%Y') AS year, strftime(delivered_at, '%m') AS month,
       strftime(delivered_at, '%d') AS day, strftime(delivered_at, '%H') AS hour, count(*) AS rows,
       coalesce(sum(strlen(body)), 0) AS bytes_in
FROM api_replies GROUP BY ALL
"""


def register_partitioned_tables(spark: SparkSession, root: str, entities: list[str], data_schema: T.StructType,
                                prefix: str = "landed_") -> DataFrame:
    """Register one catalog table per entity folder and rebuild its partitions from the folders.

    Each table is dropped and recreated over its files (the files stay), then
    its partitions are recovered from the layout, with keys kept as text.
    Returns ``(entity, spec, rows)`` read through the registered tables.
    """
    results = []
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_schema.fields)
    for entity in entities:
        name = f"{prefix}{entity}"
        location = f"{root.rstrip('/')}/output/{entity}"
        forget_external_table(spark, name)
        spark.sql(f"CREATE TABLE `{name}` ({cols}, year STRING, month STRING, day STRING) USING parquet "
                  f"PARTITIONED BY (year, month, day) LOCATION '{location}'")
        spark.catalog.recoverPartitions(name)
        specs = spark.sql(f"SHOW PARTITIONS `{name}`").select(F.col("partition").alias("spec"))
        counts = (spark.table(name).groupBy(F.concat(F.lit("year="), "year", F.lit("/month="), "month",
                                                     F.lit("/day="), "day").alias("spec"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        results.append(specs.join(counts, "spec", "left").select(F.lit(entity).alias("entity"), "spec",
                                                                F.coalesce("rows", F.lit(0)).alias("rows")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def hidden_beside(folder: str, purpose: str) -> str:
    """A new name next to ``folder`` that Spark passes over when it reads the parent folder."""
    parent, name = folder.rstrip("/").rsplit("/", 1)
    return f"{parent}/.{name}.{purpose}-{uuid.uuid4().hex[:8]}"


def swap_folder(spark: SparkSession, staged: str, target: str) -> str | None:
    """Put ``staged`` in the place of ``target`` with Hadoop renames; return where the old contents are kept.

    They stay next to the target under a hidden name that readers pass over, for the caller to restore or
    to remove.  Object stores do not rename atomically; a single writer is assumed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = tpath.getFileSystem(conf)
    aside = jvm.org.apache.hadoop.fs.Path(hidden_beside(target, "old"))
    had_target = fs.exists(tpath)
    if had_target and not fs.rename(tpath, aside):
        raise OSError(f"could not move {target} aside")
    try:
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), tpath):
            raise OSError(f"could not move {staged} into place")
    except Exception:
        if had_target:
            fs.rename(aside, tpath)
        raise
    if not had_target:
        return None
    log.info("old contents of %s kept in %s", target, aside)
    return str(aside)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files directly in a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(1 for s in fs.listStatus(p) if s.getPath().getName().endswith(".parquet"))


def compact_table(spark: SparkSession, table_path: str, staging_path: str, target_files: int) -> dict:
    """Rewrite a lake table into ``target_files`` files through a staging folder.

    Reads every file with merged schemas (drifted and retyped columns kept), writes the
    staging folder, verifies the row count, then swaps it in; if anything
    fails before the swap the old folder is untouched.  The staging folder is
    gone after the swap.
    """
    n = max(1, int(target_files))
    source = read_lake_table(spark, table_path)
    rows_before = source.count()
    source.repartition(n).write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    rows_staged = staged.count()
    if rows_staged != rows_before:
        raise RuntimeError(f"staged {rows_staged} rows, expected {rows_before}; table left unchanged")
    # Round-robin repartition may leave a partition empty; the writer skips it.
    swap_folder(spark, staging_path, table_path)
    log.info("compacted %s: %d rows into %d files", table_path, rows_before, n)
    return {"rows_before": rows_before, "rows_after": spark.read.parquet(table_path).count(),
            "files_after": count_data_files(spark, table_path)}


def reload_table(spark: SparkSession, source_path: str, target_path: str, staging_path: str,
                 truncate_only: bool = False) -> dict:
    """Replace a warehouse table's contents by its lake folder, with the lake's own types.

    The new contents are staged first and swapped in after their count is
    checked, so the target is never empty mid-way.  A missing source folder
    leaves the target untouched and reports failure.  ``truncate_only``
    writes an empty table with the target's schema.
    """
    before = spark.read.parquet(target_path).count() if path_exists(spark, target_path) else 0
    if truncate_only:
        schema = spark.read.parquet(target_path).schema
        spark.createDataFrame([], schema).write.parquet(staging_path)
        swap_folder(spark, staging_path, target_path)
        return {"status": "truncated", "rows_before": before, "rows_after": 0}
    if not path_exists(spark, source_path):
        log.error("reload: source %s is missing; %s left unchanged", source_path, target_path)
        return {"status": "failed", "rows_before": before, "rows_after": before}
    source = read_lake_table(spark, source_path)
    expected = source.count()
    source.write.parquet(staging_path)
    staged = spark.read.parquet(staging_path).count()
    if staged != expected:
        raise RuntimeError(f"staged {staged} rows, expected {expected}; target left unchanged")
    swap_folder(spark, staging_path, target_path)
    after = spark.read.parquet(target_path).count()
    log.info("reloaded %s: %d rows before, %d after", target_path, before, after)
    return {"status": "loaded", "rows_before": before, "rows_after": after}


def rewrite_and_reload(spark: SparkSession, folder: str, warehouse_table: str, target_files: int) -> DataFrame:
    """Compact a lake folder, reload the warehouse table from the result and return the table's rows."""
    compact_table(spark, folder, hidden_beside(folder, "staging"), target_files)
    reload_table(spark, folder, warehouse_table, hidden_beside(warehouse_table, "staging"))
    return spark.read.parquet(warehouse_table)


def lake_table_scan(spark: SparkSession, table_path: str, with_file_path: bool = True) -> DataFrame:
    """Every row of every Parquet file of one lake table, schemas merged by name.

    Full-load and change files are read together; a column a file lacks is
    NULL on its rows, and one whose type changed is read in a type that holds
    all its values.  ``file_path`` comes from the file metadata.
    """
    return read_lake_table(spark, table_path, with_file_path)


def slice_bounds(source: DataFrame, split_col: str, slices: int) -> list:
    """Ascending keys that cut ``source`` into up to ``slices`` ranges of near equal row counts.

    They come from a quantile sketch over the key column, the only column read, so a crowded key range
    gets more cuts.  Rows with one and the same key are never cut apart.  Without keys there are no bounds.
    """
    shares = [i / slices for i in range(1, slices)]
    if not shares:
        return []
    found = source.agg(F.percentile_approx(split_col, shares, 100_000)).first()[0]
    return sorted(set(found or []))


def slice_predicates(split_col: str, bounds: list) -> list[str]:
    """One SQL condition per key range; together they hold for every row exactly once, NULL keys in the first."""
    edges = [None, *bounds, None]
    return [" AND ".join([f"{split_col} > {low}"] * (low is not None) + [f"{split_col} <= {high}"] * (high is not None))
            + (f" OR {split_col} IS NULL" if low is None and high is not None else "") or "1 = 1"
            for low, high in zip(edges, edges[1:])]


def snapshot_in_slices(source: DataFrame, split_col: str, slices: int,
                       commit_ts: str | dt.datetime) -> DataFrame:
    """A full load in ``slices`` partitions of near equal size by numeric key, stamped with a commit time.

    The source is scanned once for all slices, after one pass over its keys alone.  Every row comes
    exactly once, those without a key in the first slice.  No ``Op`` column is added.
    """
    bounds = slice_bounds(source, split_col, slices)
    key = F.col(split_col)
    number = sum((F.coalesce(key > bound, F.lit(False)).cast("int") for bound in bounds), F.lit(0))
    return (source.repartitionById(len(bounds) + 1, number)
            .select(ntz(commit_ts).alias("_commit_ts"), *[F.col(x) for x in source.columns]))


def jdbc_snapshot(spark: SparkSession, url: str, table: str, split_col: str, slices: int = 8,
                  commit_ts: str | dt.datetime | None = None, properties: dict | None = None) -> DataFrame:
    """A full load of a database table over JDBC, one query per key range of near equal size, stamped with a commit time."""
    properties = properties or {}
    bounds = slice_bounds(spark.read.jdbc(url, table, properties=properties), split_col, slices)
    rows = spark.read.jdbc(url, table, predicates=slice_predicates(split_col, bounds), properties=properties)
    stamp = ntz(commit_ts) if commit_ts is not None else F.localtimestamp()
    return rows.select(stamp.alias("_commit_ts"), "*")


def warehouse_scan(spark: SparkSession, table: str, predicate: Column | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Read a named table with its filter and column choice pushed to the source scan.

    Works for catalog tables over files (filters reach the Parquet reader)
    and JDBC tables (filters become the remote WHERE clause).
    """
    df = spark.table(table)
    if predicate is not None:
        df = df.filter(predicate)
    return df.select(*columns) if columns else df


def _retype_folder(spark: SparkSession, path: str, column: str, target: T.DataType) -> T.DataType | None:
    """Give ``column`` the target type in one folder of files; returns the type it had, None if it is absent."""
    df = spark.read.parquet(path)
    before = next((f.dataType for f in df.schema.fields if f.name == column), None)
    if before not in (None, target):
        staged = hidden_beside(path, "retype")
        df.select(*[(F.col(f"`{c}`").cast(target) if c == column else F.col(f"`{c}`")).alias(c)
                    for c in df.columns]).write.parquet(staged)
        if spark.read.parquet(staged).count() != df.count():
            raise RuntimeError("row count changed in the copy")
        swap_folder(spark, staged, path)
    return before


def retype_column(spark: SparkSession, tables: dict[str, str], column: str = "_loaded_at",
                  target: str = "timestamp_ntz") -> DataFrame:
    """Retype one column of each table, copying with the cast and then swapping.

    Tables lacking the column (exact name) are 'absent', tables already of
    the type 'done'.  Otherwise the table is copied with the column cast
    (column order unchanged) to a staging folder, the count is checked and
    the copy swapped in; the old table stays readable until the swap.  A
    landing table's batches are retyped one by one, each keeping its folder, so
    its stream goes on and a stopped retype is finished by the next one.  One
    table's failure is reported and does not stop the others.
    """
    target_type = T.DataType.fromDDL(target) if target else T.TimestampNTZType()
    out = []
    for name, path in sorted(tables.items()):
        try:
            path = path.rstrip("/")
            landing = path_exists(spark, f"{path}/_landing.json")
            folders = [f"{path}/data/{batch}" for batch in _folders(spark, f"{path}/data")] if landing else [path]
            before = [_retype_folder(spark, folder, column, target_type) for folder in folders]
            stale = [was for was in before if was not in (None, target_type)]
            found = [was for was in before if was is not None]
            out.append((name, "retyped" if stale else "done" if found else "absent",
                        (stale or found)[0].simpleString() if found else None,
                        target_type.simpleString() if found else None, None))
        except Exception as exc:
            log.error("retype of %s failed: %s", name, exc)
            out.append((name, "failed", None, None, str(exc)))
    return spark.createDataFrame(out, "table_name string, status string, type_before string, type_after string, "
                                      "error string")


def _folders(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
                  and not s.getPath().getName().startswith(("_", ".")))


def compact_tables(spark: SparkSession, lake_root: str, staging_root: str, target_mb: int = 128,
                   table: str = "all", exclude: tuple[str, ...] = ()) -> DataFrame:
    """Compact one lake folder, or every folder ('all') except exact-name exclusions.

    Each folder's target file count is its total size over ``target_mb``
    (at least one); one folder's failure is reported and the others go on.
    """
    names = _folders(spark, lake_root) if table == "all" else [table]
    names = [n for n in names if not (table == "all" and n in exclude)]
    out = []
    for name in names:
        path = f"{lake_root.rstrip('/')}/{name}"
        try:
            jvm = spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(path)
            size = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
            target = max(1, size // (target_mb * 1_048_576))
            r = compact_table(spark, path, f"{staging_root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}", target)
            out.append((name, "compacted", int(target), r["files_after"], r["rows_before"], r["rows_after"], None))
        except Exception as exc:
            out.append((name, "failed", None, None, None, None, str(exc)))
    return spark.createDataFrame(out, "table_dir string, status string, target_files bigint, files_after bigint, "
                                      "rows_before bigint, rows_after bigint, error string")


def reload_tables(spark: SparkSession, lake_root: str, warehouse_root: str, staging_root: str,
                  table: str = "all", exclude: tuple[str, ...] = (), truncate_only: bool = False) -> DataFrame:
    """Reload one warehouse table from its lake folder, or every folder ('all') except exclusions."""
    names = _folders(spark, lake_root) if table == "all" else [table]
    names = [n for n in names if not (table == "all" and n in exclude)]
    out = []
    for name in names:
        try:
            r = reload_table(spark, f"{lake_root.rstrip('/')}/{name}", f"{warehouse_root.rstrip('/')}/{name}",
                             f"{staging_root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}", truncate_only)
            out.append((name, r["status"], r["rows_before"], r["rows_after"], None))
        except Exception as exc:
            out.append((name, "failed", None, None, str(exc)))
    return spark.createDataFrame(out, "table_dir string, status string, rows_before bigint, rows_after bigint, "
                                      "error string")
