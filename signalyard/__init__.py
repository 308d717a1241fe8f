"""Incremental ingestion, export and analysis of signal telemetry on Spark."""

__version__ = "0.1.0"
