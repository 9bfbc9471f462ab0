"""Record reports over a data folder holding ``api_replies`` and ``entity_schemas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftway.operators import records as ops
from driftway.operators.conform import declared_schemas
from driftway.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "api_replies"),
            declared_schemas(read_table(spark, data_dir, "entity_schemas")))


def unfetched_link_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked URLs that were never fetched with success."""
    return ops.unfetched_link_frontier(*_inputs(spark, data_dir))


def record_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed fields between successive versions of every record."""
    return ops.record_change_history(*_inputs(spark, data_dir))


def subsidiary_consolidated_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and group invoice totals per subsidiary and currency."""
    return ops.subsidiary_consolidated_billing(*_inputs(spark, data_dir))


def entity_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields found in each entity's records, and whether they are declared."""
    return ops.entity_schema_discovery(*_inputs(spark, data_dir))
