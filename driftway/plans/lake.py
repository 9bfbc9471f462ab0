"""Lake metadata reports over a data folder holding ``lake_files``,
``file_columns`` and ``landing_columns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftway.operators import lake as ops
from driftway.session import new_work_dir
from driftway.sources.tables import read_table


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables and the Parquet files in them."""
    return ops.lake_inventory(read_table(spark, data_dir, "lake_files"))


def table_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders taken by sync and by compaction."""
    return ops.table_selection(read_table(spark, data_dir, "lake_files"))


def newest_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each table's newest file."""
    return ops.newest_file_schema(read_table(spark, data_dir, "lake_files"),
                                  read_table(spark, data_dir, "file_columns"))


def schema_drift_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, missing and case-changed columns against the landing tables."""
    return ops.schema_drift_diff(read_table(spark, data_dir, "lake_files"),
                                 read_table(spark, data_dir, "file_columns"),
                                 read_table(spark, data_dir, "landing_columns"))


def lake_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance of every table column."""
    return ops.lake_schema_history(read_table(spark, data_dir, "lake_files"),
                                   read_table(spark, data_dir, "file_columns"))


def type_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns stored with different types across files."""
    return ops.type_drift_report(read_table(spark, data_dir, "lake_files"),
                                 read_table(spark, data_dir, "file_columns"))


def widest_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column each table ever had, with a type holding all values."""
    return ops.widest_table_schema(read_table(spark, data_dir, "lake_files"),
                                   read_table(spark, data_dir, "file_columns"))


def source_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column catalog with portable types and freshness thresholds, published as JSON and read back."""
    catalog = ops.source_catalog(read_table(spark, data_dir, "lake_files"), read_table(spark, data_dir, "file_columns"))
    path = new_work_dir(spark, "catalog")
    ops.write_catalog(catalog, path)
    return spark.read.schema(catalog.schema).json(path)


def ensure_op_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's column list with an operation column first."""
    return ops.ensure_op_column(read_table(spark, data_dir, "file_columns"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target file count per table at 128 MB per file."""
    return ops.compaction_plan(read_table(spark, data_dir, "lake_files"), 128)


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small files per table (below 8 MB)."""
    return ops.small_file_report(read_table(spark, data_dir, "lake_files"))


def schema_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files at which each table's column set changes."""
    return ops.schema_change_events(read_table(spark, data_dir, "lake_files"),
                                    read_table(spark, data_dir, "file_columns"))
