"""Approximate statistics over the trip tables, for profiling and outlier thresholds.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so every task builds a partial sketch and only sketches are
shuffled: a hot file or service never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import epoch_seconds, strict_int_from_text
from fareflow.schemas import DROPOFF_COLUMN, PICKUP_COLUMN
from fareflow.sources import tables

#: Relative standard deviation of the distinct-count sketch (1%: a 5% miss is five deviations out).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def zone_pair_counts(trips: DataFrame, service: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct (pickup, dropoff) zone pairs per source file; both IDs non-NULL."""
    pu, do = F.col("pulocationid"), F.col("dolocationid")
    if service == "yellow":
        pu, do = strict_int_from_text(pu), strict_int_from_text(do)
    pair = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu.alias("pu"), do.alias("do")))
    return trips.groupBy("source_file").agg(F.approx_count_distinct(pair, rsd).alias("zone_pairs")).select(
        F.lit(service).alias("service"), "source_file", "zone_pairs")


def duration_quantiles(durations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``seconds`` per ``service``."""
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return durations.groupBy("service").agg(q.alias("q")).select(
        "service", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def trip_durations(spark: SparkSession, base: str) -> DataFrame:
    """(service, seconds) for every trip with both times, negative durations kept."""
    parts = []
    for service in ("yellow", "green", "fhv"):
        p, d = PICKUP_COLUMN[service], DROPOFF_COLUMN[service]
        t = tables.raw_trips(spark, base, service).select(p, d).filter(F.col(p).isNotNull() & F.col(d).isNotNull())
        parts.append(t.select(F.lit(service).alias("service"), (epoch_seconds(d) - epoch_seconds(p)).alias("seconds")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_distinct_zone_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct zone pairs per monthly file of yellow and green trips."""
    return zone_pair_counts(tables.raw_trips(spark, base, "yellow"), "yellow").unionByName(
        zone_pair_counts(tables.raw_trips(spark, base, "green"), "green"))


def trip_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate duration quantiles per service."""
    return duration_quantiles(trip_durations(spark, base))
