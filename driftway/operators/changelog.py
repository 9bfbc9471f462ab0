"""Reducing and auditing an append-only change log.

A change log holds full-load rows (``Op`` NULL) and change rows (``Op`` in
I, U, D) of one keyed source table, each with its commit time.  Files may
arrive late, out of commit order and more than once, so every reduction here
orders by commit time only and counts exact copies once.

Skew: a single key can hold a large share of all rows.  Reductions per key are
therefore aggregations (partial aggregation runs before the shuffle), and the
one ordered step per key (validity intervals) splits each key's timeline into
time buckets so no task holds a whole hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.functions.text import op_label
from driftway.functions.timecols import floor_seconds, ntz

KEY = "stock_id"
TS = "_commit_ts"


def _cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]


STATE_COLUMNS = ["sku", "warehouse", "qty_on_hand", "qty_reserved", "unit_cost", "lot_code",
                 "channel", "updated_at"]


def version_rank(value_cols: list[str]) -> Column:
    """A change row as a struct whose greatest value wins among rows of one key and commit time.

    A delete wins; otherwise the greatest ``Op``, then the greatest values in the listed order, with NULL
    lowest.
    """
    return F.struct(F.coalesce(F.col("Op") == "D", F.lit(False)).alias("deleted"), *_cols(["Op"] + value_cols))


def latest_state(changes: DataFrame, value_cols: list[str], key: str = KEY, ts: str = TS,
                 as_of: str | dt.datetime | None = None) -> DataFrame:
    """Latest surviving version of every key, optionally as of a past moment.

    Exact copies share ``(key, ts)`` and collapse in the first aggregation, where
    :func:`version_rank` settles ties between different rows; the second keeps each key's greatest commit time.  Both aggregations combine
    map-side, so a hot key costs one partial row per input partition.
    Returns ``key``, ``Op``, the value columns, ``last_commit_ts`` and
    ``versions`` (distinct commit times up to ``as_of``); deleted keys are absent.
    """
    if as_of is not None:
        changes = changes.filter(F.col(ts) <= ntz(as_of))
    per_commit = (changes
                  .groupBy(key, ts)
                  .agg(F.max(version_rank(value_cols)).alias("v")))
    per_key = (per_commit
               .groupBy(key)
               .agg(F.max(F.struct(F.col(ts), F.col("v"))).alias("last"),
                    F.count(F.lit(1)).alias("versions")))
    return (per_key
            .filter(~F.col("last.v.deleted"))
            .select(F.col(key),
                    *[F.col(f"last.v.{c}").alias(c) for c in value_cols],
                    F.col(f"last.{ts}").alias("last_commit_ts"),
                    F.col("versions")))


def changelog_current_state(changes: DataFrame) -> DataFrame:
    """Current state of the source table: the latest non-deleted version per key."""
    return latest_state(changes, STATE_COLUMNS)


CURRENT_STATE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY stock_id ORDER BY _commit_ts DESC, coalesce(Op, '') = 'D' DESC, Op DESC NULLS LAST, sku DESC NULLS LAST,
           warehouse DESC NULLS LAST, qty_on_hand DESC NULLS LAST, qty_reserved DESC NULLS LAST,
           unit_cost DESC NULLS LAST, lot_code DESC NULLS LAST, channel DESC NULLS LAST,
           updated_at DESC NULLS LAST) AS rn
  FROM stock_changes),
n AS (SELECT stock_id, count(DISTINCT _commit_ts) AS versions FROM stock_changes GROUP BY stock_id)
SELECT r.stock_id, sku, warehouse, qty_on_hand, qty_reserved, unit_cost, lot_code, channel,
       updated_at, _commit_ts AS last_commit_ts, versions
FROM r JOIN n USING (stock_id) WHERE rn = 1 AND (Op IS NULL OR Op <> 'D')
"""


def stock_as_of_snapshot(changes: DataFrame, as_of: str | dt.datetime = "2024-03-15 12:00:00") -> DataFrame:
    """The source table as it stood at ``as_of``: latest non-deleted version per key."""
    state = latest_state(changes, ["warehouse", "qty_on_hand", "qty_reserved"], as_of=as_of)
    return state.select(KEY, "warehouse", "qty_on_hand", "qty_reserved", "last_commit_ts")


AS_OF_SNAPSHOT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY stock_id ORDER BY _commit_ts DESC, coalesce(Op, '') = 'D' DESC, Op DESC NULLS LAST,
           warehouse DESC NULLS LAST, qty_on_hand DESC NULLS LAST, qty_reserved DESC NULLS LAST) AS rn
  FROM stock_changes WHERE _commit_ts <= TIMESTAMP '2024-03-15 12:00:00')
SELECT stock_id, warehouse, qty_on_hand, qty_reserved, _commit_ts AS last_commit_ts
FROM r WHERE rn = 1 AND (Op IS NULL OR Op <> 'D')
"""


def warehouse_daily_stock(changes: DataFrame, first_day: str = "2024-03-01", last_day: str = "2024-03-31") -> DataFrame:
    """Closing stock of every warehouse on each day, by the latest row of every key at the day's end.

    Each key's last row of a day adds its stock to its warehouse from that day on and takes it out again on
    the key's next day with changes, so keys are not repeated for the days between.  Running sums over a
    warehouse's days (at most one row a day) give the closing figures.  Earlier history counts into the first
    day.  A NULL warehouse is one of its own; NULL quantities count as 0.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    day = F.greatest(F.to_date(TS), first)
    closing = (changes.filter(F.to_date(TS) <= last)
               .groupBy(KEY, day.alias("day"))
               .agg(F.max(F.struct(F.col(TS), version_rank(STATE_COLUMNS).alias("v"))).alias("last"))
               .withColumn("until", F.lead("day").over(Window.partitionBy(KEY).orderBy("day")))
               .filter(~F.col("last.v.deleted")))

    def move(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("day"), F.lit(sign).cast("bigint").alias("items"),
                        *[(sign * F.coalesce(f"last.v.{q}", F.lit(0))).alias(q) for q in ("qty_on_hand", "qty_reserved")])

    figures = ["items", "qty_on_hand", "qty_reserved"]
    moves = (closing.select(F.col("last.v.warehouse").alias("warehouse"),
                            F.explode(F.array(move("day", 1), move("until", -1))).alias("m"))
             .select("warehouse", "m.*").filter(F.col("day").isNotNull())
             .groupBy("warehouse", "day").agg(*[F.sum(c).alias(c) for c in figures]))
    days = Window.partitionBy("warehouse").orderBy("day")
    levels = moves.select("warehouse", "day", F.coalesce(F.date_sub(F.lead("day").over(days), 1), last).alias("until"),
                          *[F.sum(c).over(days).alias(c) for c in figures])
    return (levels.filter(F.col("items") > 0)
            .select(F.explode(F.sequence("day", "until")).alias("day"), "warehouse", *figures))


WAREHOUSE_DAILY_STOCK_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
r AS (
  SELECT d.day, c.*, row_number() OVER (
           PARTITION BY d.day, stock_id ORDER BY _commit_ts DESC, coalesce(Op, '') = 'D' DESC, Op DESC NULLS LAST,
           sku DESC NULLS LAST, warehouse DESC NULLS LAST, qty_on_hand DESC NULLS LAST,
           qty_reserved DESC NULLS LAST, unit_cost DESC NULLS LAST, lot_code DESC NULLS LAST,
           channel DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
  FROM d JOIN stock_changes c ON c._commit_ts < d.day + INTERVAL 1 DAY)
SELECT day, warehouse, count(*) AS items, CAST(sum(coalesce(qty_on_hand, 0)) AS BIGINT) AS qty_on_hand,
       CAST(sum(coalesce(qty_reserved, 0)) AS BIGINT) AS qty_reserved
FROM r WHERE rn = 1 AND (Op IS NULL OR Op <> 'D') GROUP BY day, warehouse
"""


def next_in_key(df: DataFrame, key: str, ts: str, bucket: Column) -> DataFrame:
    """Add ``next_ts``: the key's next greater ``ts`` (NULL for its last row).

    ``df`` must hold one row per ``(key, ts)``.  Rows are ordered inside
    ``(key, bucket)`` groups, where ``bucket`` is a coarse function of ``ts``
    (for example its hour), so a hot key is spread over many tasks.  The last
    row of a bucket takes the first ``ts`` of the key's next non-empty bucket,
    found on the small table of bucket minima.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    in_bucket = with_bucket.withColumn(
        "next_ts", F.lead(ts).over(Window.partitionBy(key, "_bucket").orderBy(ts)))
    bounds = (in_bucket.groupBy(key, "_bucket").agg(F.min(ts).alias("_bucket_min"))
              .withColumn("_next_bucket_min",
                          F.lead("_bucket_min").over(Window.partitionBy(key).orderBy("_bucket")))
              .select(key, "_bucket", "_next_bucket_min"))
    return (in_bucket.join(bounds.hint("merge"), [key, "_bucket"])
            .withColumn("next_ts", F.coalesce("next_ts", "_next_bucket_min"))
            .drop("_bucket", "_next_bucket_min"))


def stock_validity_intervals(changes: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Validity intervals: each version valid from its commit until the key's next one."""
    versions = (changes.groupBy(KEY, TS)
                .agg(F.max(F.struct("Op", "qty_on_hand", "warehouse")).alias("v")))
    with_next = next_in_key(versions, KEY, TS, F.date_trunc(bucket_unit, F.col(TS)))
    op = op_label("v.Op")
    return with_next.select(
        F.col(KEY), F.col(TS).alias("valid_from"), F.col("next_ts").alias("valid_to"),
        op.alias("op"), F.col("v.qty_on_hand").alias("qty_on_hand"),
        F.col("v.warehouse").alias("warehouse"),
        (F.col("next_ts").isNull() & (op != "D")).alias("is_current"))


VALIDITY_INTERVALS_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT stock_id, _commit_ts, Op, qty_on_hand, warehouse, row_number() OVER (
             PARTITION BY stock_id, _commit_ts
             ORDER BY Op DESC NULLS LAST, qty_on_hand DESC NULLS LAST, warehouse DESC NULLS LAST) AS rn
    FROM stock_changes) WHERE rn = 1)
SELECT stock_id, _commit_ts AS valid_from,
       lead(_commit_ts) OVER (PARTITION BY stock_id ORDER BY _commit_ts) AS valid_to,
       coalesce(Op, 'LOAD') AS op, qty_on_hand, warehouse,
       (lead(_commit_ts) OVER (PARTITION BY stock_id ORDER BY _commit_ts) IS NULL
        AND coalesce(Op, 'LOAD') <> 'D') AS is_current
FROM v
"""


def duplicate_change_rows(changes: DataFrame) -> DataFrame:
    """Change rows delivered more than once, within a file or through a replayed file."""
    return (changes.groupBy(KEY, TS)
            .agg(F.max(op_label()).alias("op"), F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("file_path").alias("files"))
            .filter(F.col("copies") > 1)
            .select(KEY, TS, "op", "copies", "files"))


DUPLICATE_CHANGE_ROWS_SQL = """
SELECT stock_id, _commit_ts, max(coalesce(Op, 'LOAD')) AS op, count(*) AS copies,
       count(DISTINCT file_path) AS files
FROM stock_changes GROUP BY stock_id, _commit_ts HAVING count(*) > 1
"""


def change_volume_by_day(changes: DataFrame, hot_key: int = 7) -> DataFrame:
    """Change rows and distinct changed keys per commit day and operation."""
    return (changes.groupBy(F.to_date(TS).alias("day"), op_label().alias("op"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("keys"),
                 F.count(F.when(F.col(KEY) == hot_key, 1)).alias("hot_rows")))


CHANGE_VOLUME_BY_DAY_SQL = """
SELECT CAST(_commit_ts AS DATE) AS day, coalesce(Op, 'LOAD') AS op, count(*) AS rows,
       count(DISTINCT stock_id) AS keys, count(*) FILTER (WHERE stock_id = 7) AS hot_rows
FROM stock_changes GROUP BY 1, 2
"""


def change_lags(changes: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Change rows (Op not NULL) with their file's landing time and lag.

    The file listing is joined on the file path; rows of one file are bounded
    by the file size, so the join has no hot key.
    """
    files = lake_files.select(F.col("path").alias("file_path"), "modified_at")
    return (changes.filter(F.col("Op").isNotNull())
            .select("file_path", TS, KEY)
            .join(files, "file_path")
            .withColumn("day", F.to_date(TS)))


def commit_lag_report(changes: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Delay between a change's commit and its file landing, per commit day."""
    lag = floor_seconds(TS, "modified_at")
    return (change_lags(changes, lake_files)
            .withColumn("lag", lag)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("lag").alias("max_lag_seconds"),
                 F.count(F.when(F.col("lag") > 3600, 1)).alias("over_hour"),
                 F.count(F.when(F.col("lag") > 86400, 1)).alias("over_day")))


COMMIT_LAG_REPORT_SQL = """
WITH j AS (
  SELECT CAST(c._commit_ts AS DATE) AS day,
         CAST(floor((epoch_us(f.modified_at) - epoch_us(c._commit_ts)) / 1000000.0) AS BIGINT) AS lag
  FROM stock_changes c JOIN lake_files f ON c.file_path = f.path WHERE c.Op IS NOT NULL)
SELECT day, count(*) AS rows, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS over_hour, count(*) FILTER (WHERE lag > 86400) AS over_day
FROM j GROUP BY day
"""


def late_file_report(changes: DataFrame, lake_files: DataFrame, min_lag_seconds: int = 3600) -> DataFrame:
    """Change files that landed long after the newest commit they hold.

    ``older_than_previous`` marks files that arrived after a file holding newer
    commits, which a stream or an age cutoff would treat differently.  It is a
    running maximum over the folder's files by landing time; the files are
    grouped per folder and landing day first so a large folder is not ordered
    in one task.
    """
    per_file = (changes.groupBy("file_path")
                .agg(F.max(TS).alias("max_commit"), F.count(F.lit(1)).alias("rows")))
    files = per_file.join(
        lake_files.select(F.col("path").alias("file_path"), "table_dir", "modified_at"), "file_path")
    files = files.withColumn("_day", F.to_date("modified_at"))
    # Greatest max_commit among the folder's files landing strictly earlier:
    # a strict running max inside each landing day, combined with the strict
    # running max over earlier days (computed on one row per folder and day).
    earlier = Window.unboundedPreceding
    per_time = (files.groupBy("table_dir", "_day", "modified_at")
                .agg(F.max("max_commit").alias("_tmax"))
                .withColumn("_prev_in_day", F.max("_tmax").over(
                    Window.partitionBy("table_dir", "_day").orderBy("modified_at").rowsBetween(earlier, -1))))
    per_day = (per_time.groupBy("table_dir", "_day").agg(F.max("_tmax").alias("_dmax"))
               .withColumn("_prev_days", F.max("_dmax").over(
                   Window.partitionBy("table_dir").orderBy("_day").rowsBetween(earlier, -1))))
    prev = (per_time.join(per_day.select("table_dir", "_day", "_prev_days"), ["table_dir", "_day"])
            .select("table_dir", "modified_at",
                    F.greatest("_prev_in_day", "_prev_days").alias("_prev_max")))
    lag = floor_seconds("max_commit", "modified_at")
    return (files.join(prev, ["table_dir", "modified_at"])
            .withColumn("lag_seconds", lag)
            .filter(F.col("lag_seconds") > min_lag_seconds)
            .select("file_path", "modified_at", "max_commit", "lag_seconds", "rows",
                    F.coalesce(F.col("_prev_max") > F.col("max_commit"), F.lit(False))
                    .alias("older_than_previous")))


LATE_FILE_REPORT_SQL = """
WITH pf AS (SELECT file_path, max(_commit_ts) AS max_commit, count(*) AS rows
            FROM stock_changes GROUP BY file_path),
f AS (SELECT pf.*, l.table_dir, l.modified_at FROM pf JOIN lake_files l ON pf.file_path = l.path)
SELECT a.file_path, a.modified_at, a.max_commit,
       CAST(floor((epoch_us(a.modified_at) - epoch_us(a.max_commit)) / 1000000.0) AS BIGINT) AS lag_seconds,
       a.rows,
       EXISTS (SELECT 1 FROM f b WHERE b.table_dir = a.table_dir AND b.modified_at < a.modified_at
               AND b.max_commit > a.max_commit) AS older_than_previous
FROM f a
WHERE floor((epoch_us(a.modified_at) - epoch_us(a.max_commit)) / 1000000.0) > 3600
"""


def column_fill_rates(changes: DataFrame, skip: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """How often each column of the landed change log is filled.

    One scan computes every count; the per-column rows are unpivoted from
    that single result row.
    """
    cols = [c for c in changes.columns if c not in skip]
    counts = changes.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"))
        for i, c in enumerate(cols)]))
    return (counts.select(F.col("_rows").alias("rows"), stacked.alias("s"))
            .select(F.col("s.column_name").alias("column_name"), "rows",
                    F.col("s.non_null").alias("non_null"),
                    (F.col("s.non_null") / F.col("rows")).alias("fill_rate")))


def landing_dedup_view(changes: DataFrame) -> DataFrame:
    """Each distinct change once, with how often it arrived and the first file holding it."""
    cols = ["stock_id", "_commit_ts", "Op", "sku", "warehouse", "qty_on_hand", "qty_reserved",
            "unit_cost", "bin_note", "lot_code", "updated_at", "channel"]
    return (changes.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("file_path").alias("first_file")))


LANDING_DEDUP_VIEW_SQL = """
SELECT stock_id, _commit_ts, Op, sku, warehouse, qty_on_hand, qty_reserved, unit_cost, bin_note,
       lot_code, updated_at, channel, count(*) AS copies, min(file_path) AS first_file
FROM stock_changes
GROUP BY stock_id, _commit_ts, Op, sku, warehouse, qty_on_hand, qty_reserved, unit_cost, bin_note,
         lot_code, updated_at, channel
"""


def drifting_changelog_summary(changes: DataFrame) -> DataFrame:
    """Rows per operation and how many of them filled each drifting column."""
    return (changes.groupBy(op_label().alias("op"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("channel").alias("n_channel"),
                 F.count("lot_code").alias("n_lot_code"), F.count("bin_note").alias("n_bin_note"),
                 F.min(TS).alias("first_commit"), F.max(TS).alias("last_commit")))


DRIFTING_CHANGELOG_SUMMARY_SQL = """
SELECT coalesce(Op, 'LOAD') AS op, count(*) AS n_rows, count(channel) AS n_channel,
       count(lot_code) AS n_lot_code, count(bin_note) AS n_bin_note,
       min(_commit_ts) AS first_commit, max(_commit_ts) AS last_commit
FROM stock_changes GROUP BY 1
"""


def hot_key_top_k(changes: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with the most change rows, and their share of all rows.

    The per-key count combines map-side; the top k is taken per partition and
    merged (no global sort); the total is a scalar subquery.
    """
    total = changes.select(F.count(F.lit(1))).scalar()
    top = (changes.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
           .orderBy(F.col("rows").desc(), F.col(KEY).asc()).limit(k))
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(KEY).asc())).cast("int").alias("rank"),
        KEY, "rows", (F.col("rows") / total).alias("share"))


HOT_KEY_TOP_K_SQL = """
WITH c AS (SELECT stock_id, count(*) AS rows FROM stock_changes GROUP BY stock_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, stock_id) AS INTEGER) AS rank, stock_id, rows,
       rows / (SELECT count(*) FROM stock_changes) AS share
FROM c ORDER BY rows DESC, stock_id LIMIT 10
"""


def approx_distinct_keys(changes: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct changed keys per commit day, from a theta sketch of ``2 ** log_entries`` hashes.

    A day with fewer keys than that is counted exactly; beyond it the standard
    error is ``1 / sqrt(2 ** log_entries)``, under 1 % by default.
    """
    return (changes.groupBy(F.to_date(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(KEY, log_entries)).cast("bigint").alias("keys")))


APPROX_DISTINCT_KEYS_EXACT_SQL = """
SELECT CAST(_commit_ts AS DATE) AS day, count(*) AS rows, count(DISTINCT stock_id) AS keys
FROM stock_changes GROUP BY 1
"""


def approx_commit_lag_quantiles(changes: DataFrame, lake_files: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Median and tail commit-to-landing lag per commit day (Greenwald-Khanna sketch).

    ``percentile_approx`` returns actual values whose rank error is at most
    ``1 / accuracy`` of the day's rows; the sketch merges map-side.
    """
    lag = (F.timestamp_diff("MICROSECOND", F.col(TS), F.col("modified_at")) / F.lit(1e6))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (change_lags(changes, lake_files)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_sketch(changes: DataFrame, threshold: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Every key holding at least ``threshold`` of all change rows, counted with bounded memory.

    One pass keeps a frequent-items sketch of ``tracked`` keys.  Its counts are never below the true ones
    and at most about ``3.5 / tracked`` of all rows above them, so no key at the threshold is missed.
    """
    summary = changes.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({KEY}, {int(2 / threshold)}, {tracked})").alias("top"))
    return (summary.select("n", F.explode("top").alias("top")).filter(F.col("top.count") >= F.lit(threshold) * F.col("n"))
            .select(F.col("top.item").alias(KEY), F.col("top.count").alias("rows"),
                    (F.col("top.count") / F.col("n")).alias("share")))

