"""Streaming jobs: continuous ingestion, export, and materialized views over the lake."""
