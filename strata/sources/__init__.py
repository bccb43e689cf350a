"""Scans and sinks: parquet tables, CSV, landed JSON documents, HTML pages."""
