"""Landing jobs over a data folder: text projection, load stamps, LOB caps and sinks.

Jobs that write put their output below a fresh folder under the session's
checkpoint root and return what they read back from it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.operators import landing as ops
from driftway.session import new_work_dir
from driftway.sources.tables import read_table

LANDING_COLUMNS = ["Op", "_commit_ts", "stock_id", "sku", "warehouse", "qty_on_hand", "qty_reserved",
                   "unit_cost", "bin_note", "lot_code", "updated_at", "channel", "legacy_flag"]
LOADED_AT = "2024-04-01 06:00:00"


def stringify_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows projected as text onto the landing column list."""
    return ops.stringify_projection(read_table(spark, data_dir, "stock_changes"), LANDING_COLUMNS)


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with a load-time column first."""
    return ops.stamp_load_time(read_table(spark, data_dir, "stock_changes"), LOADED_AT)


def lob_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin notes capped at 32 KB of UTF-8."""
    return ops.lob_truncate(read_table(spark, data_dir, "stock_changes"), "bin_note", 32)


def changelog_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows appended as GZIP Parquet under <root>/opsdb/stock_level/, read back."""
    changes = read_table(spark, data_dir, "stock_changes").filter(F.col("Op").isNotNull()).drop("file_path")
    return ops.changelog_sink(changes, new_work_dir(spark, "changelog"), "opsdb", "stock_level")


def partitioned_sink_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies landed in entity and day folders by arrival time; rows and bytes per folder."""
    back = ops.sink_by_entity(read_table(spark, data_dir, "api_replies"), new_work_dir(spark, "sink"), "day")
    return ops.sink_summary(back, "day")


def partitioned_sink_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies landed in entity, day and hour folders; rows and bytes per folder."""
    back = ops.sink_by_entity(read_table(spark, data_dir, "api_replies"), new_work_dir(spark, "sink"), "hour")
    return ops.sink_summary(back, "hour")


def catalog_partition_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity tables registered over the daily sink with their partitions rebuilt from folders."""
    replies = read_table(spark, data_dir, "api_replies")
    root = new_work_dir(spark, "catalog")
    back = ops.sink_by_entity(replies, root, "day")
    entities = sorted(r[0] for r in back.select("entity").distinct().collect())
    return ops.register_partitioned_tables(spark, root, entities, replies.drop("entity").schema)


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing column listing read as a catalog table, filter and columns sent to the scan."""
    location = f"{data_dir.rstrip('/')}/landing_columns.parquet"
    name = f"landing_columns_{hashlib.sha256(location.encode()).hexdigest()[:16]}"  # one table per folder
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
    return ops.warehouse_scan(spark, name, F.col("table_name") == "STOCK_LEVEL",
                              ["ordinal", "column_name", "data_type"])
