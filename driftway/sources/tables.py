"""Reading the project's Parquet tables by name from a data folder, and storing results as new tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return what it holds."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def forget_external_table(spark: SparkSession, name: str) -> None:
    """Take ``name`` out of the catalog if it is there; its files stay.

    Refuses tables whose files the catalog would delete with them.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} owns its files; drop it yourself or choose another name")
        spark.sql(f"DROP TABLE {name}")
