"""Readers and writers for Avro sessions, CSV tables, the Parquet lake and export targets."""
