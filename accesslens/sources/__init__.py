"""Readers: the landing tables, raw text log files, staged Parquet and JDBC tables."""
