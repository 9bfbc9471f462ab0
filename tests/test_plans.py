"""Physical-plan checks: filters and columns reach the scan, aggregation combines map-side,
and table reports run without Python evaluation."""

import pytest

from driftway.plans import changelog


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(changelog.stock_as_of_snapshot(spark, small_dir))
    assert "PushedFilters: [IsNotNull(_commit_ts), LessThanOrEqual(_commit_ts," in plan
    assert "bin_note" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_current_state_combines_before_the_shuffle(spark, small_dir):
    plan = plan_of(changelog.changelog_current_state(spark, small_dir))
    assert "partial_max" in plan and "Exchange hashpartitioning(stock_id" in plan


def test_times_become_text_in_one_step(spark):
    from driftway.operators.landing import stringify_projection
    rows = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-01 00:00:00.120' AS a, TIMESTAMP_NTZ'0099-01-02 03:04:05' AS b")
    text = stringify_projection(rows, ["a", "b"])
    assert "date_format" not in text._jdf.queryExecution().analyzed().toString()
    assert text.first() == ("2024-03-01 00:00:00.12", "0099-01-02 03:04:05")
