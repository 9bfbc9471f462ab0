"""driftway: ingestion, schema evolution and table upkeep on Apache Spark.

The library lands operational change logs and REST API replies in analytics
tables and keeps those tables healthy.  Every job is a DataFrame-to-DataFrame
function or a thin writer on top of one, so Catalyst plans the work and the
caller passes in clocks, paths and parameters for repeatable results.

Subpackages
-----------
sources    readers for project tables, lake listings, JDBC and recorded REST replies
functions  column expressions shared by the operators (text, time, JSON)
operators  the individual operators: change-log reduction, lake schema, conform, maintenance
plans      multi-step jobs built from operators: table sync, entity extraction
streaming  Structured Streaming jobs: auto-ingest, delivery, running counts
"""

__version__ = "0.1.0"
