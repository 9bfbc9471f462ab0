"""Operators: DataFrame-to-DataFrame steps of ingestion and upkeep."""
