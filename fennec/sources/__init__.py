"""Typed readers, file sinks and ingest jobs for the raw tables."""
