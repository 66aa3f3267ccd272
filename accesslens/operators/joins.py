"""Joins of log lines and records with lists of files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from accesslens.session import stored


def join_lookup(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Joins ``big`` with a usually small table on the key columns ``on``.

    The small side is computed once and stored, so its real size decides
    between a broadcast and a shuffle, in which Spark splits a hot key's rows.
    """
    return big.join(stored(small, "lookup"), on=on, how=how)
