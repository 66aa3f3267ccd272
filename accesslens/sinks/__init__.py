"""Writers: staged and archived Parquet, request and mart tables, JDBC tables."""
