"""Spark jobs for a marketplace warehouse: file loads, marts, event ingest and table maintenance."""

__version__ = "0.1.0"
