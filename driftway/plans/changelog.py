"""Change-log reports over a data folder holding ``stock_changes`` and ``lake_files``.

Each function reads the tables it needs from ``data_dir`` and returns the
operator's DataFrame unevaluated, so callers decide how to act on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftway.operators import changelog as ops
from driftway.sources.tables import read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_changes")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_files")


def drifting_changelog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per operation, and how many filled each drifting column."""
    return ops.drifting_changelog_summary(_changes(spark, data_dir))


def changelog_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest surviving version of each key."""
    return ops.changelog_current_state(_changes(spark, data_dir))


def stock_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as it stood at 2024-03-15 12:00."""
    return ops.stock_as_of_snapshot(_changes(spark, data_dir), "2024-03-15 12:00:00")


def warehouse_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock of every warehouse on each day of March 2024."""
    return ops.warehouse_daily_stock(_changes(spark, data_dir), "2024-03-01", "2024-03-31")


def stock_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of every version."""
    return ops.stock_validity_intervals(_changes(spark, data_dir))


def duplicate_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows delivered more than once."""
    return ops.duplicate_change_rows(_changes(spark, data_dir))


def change_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keys per commit day and operation."""
    return ops.change_volume_by_day(_changes(spark, data_dir))


def commit_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit-to-landing delay per commit day."""
    return ops.commit_lag_report(_changes(spark, data_dir), _files(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landing over an hour after their newest commit."""
    return ops.late_file_report(_changes(spark, data_dir), _files(spark, data_dir))


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate of each landed column."""
    return ops.column_fill_rates(_changes(spark, data_dir))


def landing_dedup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct change once, with its arrival count."""
    return ops.landing_dedup_view(_changes(spark, data_dir))


def hot_key_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keys with the most changes."""
    return ops.hot_key_top_k(_changes(spark, data_dir), 10)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per commit day."""
    return ops.approx_distinct_keys(_changes(spark, data_dir))


def approx_commit_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated lag quantiles per commit day."""
    return ops.approx_commit_lag_quantiles(_changes(spark, data_dir), _files(spark, data_dir))


def heavy_hitter_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding at least one percent of all change rows."""
    return ops.heavy_hitter_sketch(_changes(spark, data_dir), 0.01)
