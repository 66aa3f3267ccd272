"""accesslens: Spark-native processing of web-server access logs.

Raw log lines become typed request records; records are gated on parse
loss, staged and archived as partitioned Parquet, loaded into a
day-partitioned request table without duplicates, and summarised into
traffic and error tables with an audit trail of every step.

Everything is expressed with DataFrame operations so that the same code
runs on one day or a multi-year backfill and on one core or a cluster.
"""

__all__ = ["config", "session", "schemas"]
