"""Readers for named tables, partitioned CSV and Parquet datasets, and raw input lines."""
