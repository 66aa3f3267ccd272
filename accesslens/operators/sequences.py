"""Page sequences that many visits have in common."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.sessions import session_requests
from accesslens.session import stored

MIN_SHARE = 0.02
ANY_LENGTH = 1 << 30


def visit_pages(requests: DataFrame) -> DataFrame:
    """``remote_ip``, ``sid`` and ``pages``: a visit's pages in order, without immediate repeats.

    Repeats are first taken out within each client's minute, so a client that
    asks for one page all the time leaves one row a minute to gather.
    """
    pages = session_requests(requests).withColumn("minute", F.date_trunc("minute", "ts")).where("path_clean is not null")
    minute = Window.partitionBy("remote_ip", "sid", "minute").orderBy("ts", "line_hash")
    turns = pages.withColumn("before", F.lag("path_clean").over(minute)).where("not path_clean <=> before")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("ts", "line_hash", "path_clean"))),
                           lambda r: r["path_clean"])
    visits = turns.groupBy("remote_ip", "sid").agg(in_order.alias("pages"))
    return visits.withColumn("pages", F.expr("filter(pages, (p, i) -> i = 0 or p <> pages[i - 1])"))


def frequent_sequences(requests: DataFrame, visits: int, min_share: float = MIN_SHARE) -> DataFrame:
    """``pages``, ``visits`` and ``share`` of every sequence of two or more pages in at least ``min_share`` of all visits.

    A visit contains a sequence if its pages occur in that order, with or
    without others in between. ``visits`` is the number of all visits.
    """
    found = stored(visit_pages(requests).select(F.transform("pages", lambda p: F.array(p)).alias("sequence")), "visits")
    with_pages = found.count()
    needed = max(1, math.ceil(round(min_share * visits, 6)))
    if needed > with_pages:
        return requests.sparkSession.createDataFrame([], "pages array<string>, visits bigint, share double")
    # Half a visit less, so that rounding can't ask for one visit more.
    miner = PrefixSpan(minSupport=(needed - 0.5) / with_pages, maxPatternLength=ANY_LENGTH)
    return (miner.findFrequentSequentialPatterns(found).where(F.size("sequence") > 1)
            .select(F.flatten("sequence").alias("pages"), F.col("freq").alias("visits"),
                    (F.col("freq") / F.lit(visits)).alias("share")))
