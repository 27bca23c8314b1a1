"""Table layouts for trip data: file sizing, partitioning, clustering and retention.

Jobs write under the shared root and answer from the written table, so the
result shows what the layout holds. The dropoff-date copy is kept per version
of its source and reused by the range report, which then reads only the day
folders its range can match.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import time_unit_start
from fareflow.operators import layout
from fareflow.session import fresh_dir, shared_root, table_path
from fareflow.sources import tables


def partitioned_copy(spark: SparkSession, yellow: DataFrame, path: str) -> DataFrame:
    """Copy yellow trips partitioned by dropoff date and clustered by vendor; return the copy."""
    layout.write_partitioned(yellow.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime")),
                             path, ["dropoff_date"], ["vendorid"])
    return spark.read.parquet(path)


def vendors_in_dropoff_range(trips: DataFrame, after: str = "2020-03-01 00:00:00",
                             until: str = "2020-03-15 00:00:00") -> DataFrame:
    """Distinct vendors with a dropoff in ``(after, until]``.

    On the partitioned copy the matching date range is added as a predicate on
    the partition column, so only those day folders are listed and read.
    """
    ts = F.col("tpep_dropoff_datetime")
    cond = (ts > F.lit(after).cast("timestamp_ntz")) & (ts <= F.lit(until).cast("timestamp_ntz"))
    if "dropoff_date" in trips.columns:
        lo = datetime.fromisoformat(after).date()
        hi = datetime.fromisoformat(until).date()
        cond = F.col("dropoff_date").between(F.lit(lo), F.lit(hi)) & cond
    return trips.filter(cond).select("vendorid").distinct()


def current_partitioned_copy(spark: SparkSession, base: str) -> tuple[str, DataFrame]:
    """The dropoff-date copy of a folder's yellow trips, built once per version of the source.

    The copy lives under the shared root in a folder named after the source
    path and the size and modification time of its files, so every report
    reads the same copy until the source changes, and a changed source gets a
    new copy.
    """
    source = table_path(base, "yellow_trips")
    path = f"{shared_root(spark)}/fareflow/yellow_by_dropoff_date/{layout.source_stamp(spark, source)}"
    if not layout.is_complete(spark, path):
        partitioned_copy(spark, tables.raw_trips(spark, base, "yellow"), path)
    return path, spark.read.parquet(path)


def partitioned_clustered_copy(spark: SparkSession, base: str) -> DataFrame:
    """Rows per dropoff-date partition of the clustered copy of the yellow trips."""
    path = fresh_dir(spark, "yellow_by_dropoff_date")
    partitioned_copy(spark, tables.raw_trips(spark, base, "yellow"), path)
    return layout.partition_counts(spark, path, "dropoff_date", "date")


def report_vendors_in_dropoff_range(spark: SparkSession, base: str) -> DataFrame:
    """Vendors with a dropoff in (2020-03-01, 2020-03-15], read from the partitioned copy."""
    _, copy = current_partitioned_copy(spark, base)
    return vendors_in_dropoff_range(copy)


def repartitioned_parquet_write(spark: SparkSession, base: str, files: int = 4) -> DataFrame:
    """Yellow trips rewritten as ``files`` even files; rows per written file."""
    path = fresh_dir(spark, "yellow_even_files")
    layout.write_even_files(tables.raw_trips(spark, base, "yellow"), path, files)
    return layout.data_file_rows(spark, path)


def coalesced_parquet_write(spark: SparkSession, base: str, max_files: int = 2) -> DataFrame:
    """For-hire trips written as at most ``max_files`` files without a shuffle; rows per file."""
    path = fresh_dir(spark, "fhv_coalesced")
    layout.write_coalesced(tables.raw_trips(spark, base, "fhv"), path, max_files)
    return layout.data_file_rows(spark, path)


def partition_by_time_unit(spark: SparkSession, base: str, unit: str = "day") -> DataFrame:
    """Green trips partitioned by pickup time cut to ``unit``; rows per partition."""
    path = fresh_dir(spark, f"green_by_{unit}")
    green = tables.raw_trips(spark, base, "green")
    layout.write_partitioned(green.withColumn("partition_start", time_unit_start("lpep_pickup_datetime", unit)),
                             path, ["partition_start"])
    return layout.partition_counts(spark, path, "partition_start", "timestamp_ntz")


def load_with_ingestion_date(df: DataFrame, path: str, load_time: str | datetime) -> None:
    """Write a load into the partition of its load date; other dates stay untouched."""
    stamped = df.withColumn("ingestion_date", F.to_date(F.lit(str(load_time)).cast("timestamp_ntz")))
    layout.write_partitioned(stamped, path, ["ingestion_date"], dynamic=True)


def partition_by_ingestion_time(spark: SparkSession, base: str,
                                load_time: str = "2026-01-05 08:00:00") -> DataFrame:
    """For-hire trips partitioned by their load date; rows per partition."""
    path = fresh_dir(spark, "fhv_by_ingestion_date")
    load_with_ingestion_date(tables.raw_trips(spark, base, "fhv"), path, load_time)
    return layout.partition_counts(spark, path, "ingestion_date", "date")


def partition_by_int_range(spark: SparkSession, base: str, lo: int = 0, hi: int = 8, step: int = 2) -> DataFrame:
    """Yellow trips partitioned by passenger-count range; rows per bucket."""
    path = fresh_dir(spark, "yellow_by_passenger_bucket")
    yellow = tables.raw_trips(spark, base, "yellow")
    layout.write_partitioned(yellow.withColumn("bucket", layout.int_range_bucket("passenger_count", lo, hi, step)),
                             path, ["bucket"])
    return layout.partition_counts(spark, path, "bucket", "int")


def expire_partitions(spark: SparkSession, base: str, as_of: str = "2021-01-01", retention_days: int = 365) -> DataFrame:
    """Green trips by pickup date with partitions older than the retention removed."""
    table = layout.DayPartitionedTable(spark, fresh_dir(spark, "green_by_pickup_date"), "pickup_date")
    green = tables.raw_trips(spark, base, "green")
    table.write(green.withColumn("pickup_date", F.to_date("lpep_pickup_datetime")))
    table.expire(date.fromisoformat(as_of), retention_days)
    return layout.partition_counts(spark, table.path, "pickup_date", "date")


PARTITIONED_COPY_SQL = """
select cast(tpep_dropoff_datetime as date) as dropoff_date, count(*) as rows from yellow_trips group by 1"""

VENDORS_IN_DROPOFF_RANGE_SQL = """
select distinct vendorid from yellow_trips
where tpep_dropoff_datetime > timestamp '2020-03-01 00:00:00' and tpep_dropoff_datetime <= timestamp '2020-03-15 00:00:00'"""

DAY_PARTITIONS_SQL = """
select date_trunc('day', lpep_pickup_datetime) as partition_start, count(*) as rows from green_trips group by 1"""

INGESTION_DATE_PARTITIONS_SQL = "select date '2026-01-05' as ingestion_date, count(*) as rows from fhv_trips"

PASSENGER_BUCKETS_SQL = """
select case when passenger_count is null then null
            when passenger_count >= 0 and passenger_count < 8 then cast(floor(passenger_count / 2) as integer)
            else -1 end as bucket, count(*) as rows
from yellow_trips group by 1"""

UNEXPIRED_DAYS_SQL = """
select cast(lpep_pickup_datetime as date) as pickup_date, count(*) as rows from green_trips
where cast(lpep_pickup_datetime as date) >= date '2020-01-02' group by 1"""
