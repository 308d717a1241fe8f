"""Batch jobs that write data: ingestion, the signal map, audits, recovery and lake maintenance."""
