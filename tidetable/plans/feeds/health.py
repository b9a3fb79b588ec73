"""Health checks for feed problems that do not fail a job: rejected lines and arrival gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_millis

from tidetable.functions.numbers import floor_to
from tidetable.functions.times import MINUTE_MS, utc_day
from tidetable.operators.ordered import KeyedOrder
from tidetable.session import materialize
from tidetable.sources import tables
from tidetable.sources.readers import read_table
from tidetable.sources.records import REJECT_REASON
from tidetable.streaming.feeds import AUDIT_FOLDER, AUDIT_TOPIC, BROWSER_FOLDER

_EVENT_FEEDS = (AUDIT_FOLDER, AUDIT_TOPIC, BROWSER_FOLDER)


def feed_reject_summary(spark: SparkSession, source: tables.Source) -> DataFrame:
    """Compute each event feed's rejection rate per UTC day and reject reason.

    Jobs quarantine invalid lines without failing, so a producer's format errors surface only here.
    """
    parse_results = (
        feed.parse(read_table(spark, source, feed.table)).select(
            lit(feed.table.name).alias("feed"),
            utc_day(unix_millis("arrived_at")).alias("arrival_day"),
            REJECT_REASON,
        )
        for feed in _EVENT_FEEDS
    )
    daily_total = F.sum("line_count").over(Window.partitionBy("feed", "arrival_day"))
    return (
        reduce(DataFrame.union, parse_results)
        .groupBy("feed", "arrival_day", REJECT_REASON)
        .agg(count("*").alias("line_count"))
        .withColumns(
            {"day_lines": daily_total, "line_share": col("line_count") / daily_total}
        )
        .dropna(subset=REJECT_REASON)
    )


def feed_silences(
    spark: SparkSession, source: tables.Source, *, longer_than_ms: int = MINUTE_MS
) -> DataFrame:
    """Find gaps longer than ``longer_than_ms`` between consecutive arrivals in each event feed.

    During a gap, the feed's windows stay open and its joins stall. Arrivals are grouped into time
    buckets as wide as the threshold. A longer gap cannot fit inside a bucket, so only each
    bucket's first and last arrivals are compared.
    """
    arrivals = (
        read_table(spark, source, table).select(
            lit(table.name).alias("feed"), "arrived_at"
        )
        for table in (tables.AUDIT_TRAIL, *(feed.table for feed in _EVENT_FEEDS))
    )
    buckets = materialize(
        reduce(DataFrame.union, arrivals)
        .groupBy(
            "feed", floor_to(unix_millis("arrived_at"), longer_than_ms).alias("cell_ms")
        )
        .agg(
            F.min("arrived_at").alias("silent_until"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    gap_ms = unix_millis("silent_until") - unix_millis("silent_from")
    return (
        KeyedOrder(buckets, ["feed"], ["cell_ms"])
        .previous(buckets, silent_from="last_arrival")
        .select("feed", "silent_from", "silent_until", gap_ms.alias("silence_ms"))
        .where(col("silence_ms") > longer_than_ms)
    )
