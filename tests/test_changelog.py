"""Change-log reductions against DuckDB SQL on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from driftway.operators import changelog as ops
from driftway.plans import changelog as jobs

CASES = [
    (jobs.drifting_changelog_summary, ops.DRIFTING_CHANGELOG_SUMMARY_SQL),
    (jobs.changelog_current_state, ops.CURRENT_STATE_SQL),
    (jobs.stock_as_of_snapshot, ops.AS_OF_SNAPSHOT_SQL),
    (jobs.warehouse_daily_stock, ops.WAREHOUSE_DAILY_STOCK_SQL),
    (jobs.stock_validity_intervals, ops.VALIDITY_INTERVALS_SQL),
    (jobs.duplicate_change_rows, ops.DUPLICATE_CHANGE_ROWS_SQL),
    (jobs.change_volume_by_day, ops.CHANGE_VOLUME_BY_DAY_SQL),
    (jobs.commit_lag_report, ops.COMMIT_LAG_REPORT_SQL),
    (jobs.late_file_report, ops.LATE_FILE_REPORT_SQL),
    (jobs.landing_dedup_view, ops.LANDING_DEDUP_VIEW_SQL),
    (jobs.hot_key_top_k, ops.HOT_KEY_TOP_K_SQL),
    (jobs.approx_distinct_keys, ops.APPROX_DISTINCT_KEYS_EXACT_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_validity_buckets_cross_hours(spark):
    # A key whose versions sit in different hours and days: the bucketed lead
    # must still link each version to the next one.
    rows = [(1, "2024-03-01 00:10:00", None), (1, "2024-03-01 00:20:00", "U"),
            (1, "2024-03-01 05:00:00", "U"), (1, "2024-03-03 01:00:00", "D"),
            (2, "2024-03-02 00:00:00", "I"), (2, "2024-03-02 00:00:00", "I")]
    df = (spark.createDataFrame(rows, "stock_id long, ts string, Op string")
          .select("stock_id", F.to_timestamp_ntz("ts").alias("_commit_ts"), "Op",
                  F.lit(5).cast("long").alias("qty_on_hand"), F.lit("W").alias("warehouse")))
    got = {(r.stock_id, str(r.valid_from)): (str(r.valid_to), r.op, r.is_current)
           for r in ops.stock_validity_intervals(df).collect()}
    assert got == {
        (1, "2024-03-01 00:10:00"): ("2024-03-01 00:20:00", "LOAD", False),
        (1, "2024-03-01 00:20:00"): ("2024-03-01 05:00:00", "U", False),
        (1, "2024-03-01 05:00:00"): ("2024-03-03 01:00:00", "U", False),
        (1, "2024-03-03 01:00:00"): ("None", "D", False),
        (2, "2024-03-02 00:00:00"): ("None", "I", True),
    }


def test_fill_rates_count_blank_text(spark, small_dir):
    con = duck(small_dir)
    got = {r.column_name: (r.rows, r.non_null) for r in jobs.column_fill_rates(spark, small_dir).collect()}
    cols = [c for c in con.execute("SELECT * FROM stock_changes LIMIT 0").fetchdf().columns if c != "file_path"]
    assert sorted(got) == sorted(cols)
    for c in cols:
        want = con.execute(f'SELECT count(*), count("{c}") FROM stock_changes').fetchone()
        assert got[c] == want


def test_lag_quantiles_are_actual_lags_within_rank_error(spark, small_dir):
    con = duck(small_dir)
    lags = con.execute("""
        SELECT CAST(c._commit_ts AS DATE) AS day, (epoch_us(f.modified_at) - epoch_us(c._commit_ts)) / 1e6
        FROM stock_changes c JOIN lake_files f ON c.file_path = f.path WHERE c.Op IS NOT NULL""").fetchall()
    by_day = {}
    for day, lag in lags:
        by_day.setdefault(str(day), []).append(lag)
    for r in jobs.approx_commit_lag_quantiles(spark, small_dir).collect():
        vals = sorted(by_day[str(r.day)])
        n = len(vals)
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(vals) if abs(v - est) < 1e-6]
            assert ranks, f"{est} is not an actual lag"
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= max(1, 0.01 * n) + 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_heavy_hitters_within_error_band(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    n = con.execute("SELECT count(*) FROM stock_changes").fetchone()[0]
    exact = dict(con.execute("SELECT stock_id, count(*) FROM stock_changes GROUP BY 1").fetchall())
    got = {r.stock_id: r.rows for r in jobs.heavy_hitter_sketch(spark, data_dir).collect()}
    for key, f in exact.items():
        if f >= 0.01 * n:
            assert key in got
        if f < 0.009 * n:
            assert key not in got
        if key in got:
            assert f <= got[key] <= f + 0.001 * n


def test_heavy_hitters_sketch_under_pressure(spark):
    # Many distinct keys against few counters forces the summary to subtract.
    keys = [7] * 3000 + [8] * 900 + list(range(100, 6100))
    df = spark.createDataFrame([(k,) for k in keys], "stock_id long").repartition(4)
    got = {r.stock_id: r.rows for r in ops.heavy_hitter_sketch(df, threshold=0.05, tracked=400).collect()}
    n = len(keys)
    assert set(got) == {7, 8}
    assert 3000 <= got[7] <= 3000 + 0.01 * n and 900 <= got[8] <= 900 + 0.01 * n


def test_delete_wins_a_tie_on_commit_time(spark):
    rows = [(1, "D", 5), (1, "U", 9), (2, "I", 1), (2, "U", 0), (3, None, 7)]
    changes = (spark.createDataFrame(rows, "stock_id long, Op string, qty_on_hand long")
               .withColumn("_commit_ts", F.to_timestamp_ntz(F.lit("2024-03-01 00:00:00"))))
    assert {tuple(r)[:2] for r in ops.latest_state(changes, ["qty_on_hand"]).collect()} == {(2, 0), (3, 7)}
