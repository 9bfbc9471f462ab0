"""Readers: project tables, lake listings, JDBC sources and recorded REST replies."""
