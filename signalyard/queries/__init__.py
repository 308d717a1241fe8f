"""Built-in reports, each a function that takes a Spark session and a table source.

The source is a directory of Parquet tables or the settings of a running ingestion; see `tables`.
Reports that can be expressed in SQL are followed by an equivalent DuckDB query, and the tests
compare the two results.
"""
