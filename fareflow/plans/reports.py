"""Reports over the raw trip tables and the revenue mart.

Dates, zones, thresholds and ``k`` are arguments with the defaults the
warehouse's analysts use. Time ranges are written as ranges on the raw column,
never as a function of it, so the filter reaches the Parquet scan. Top-k
reports use ``orderBy().limit()``, which Spark runs as a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.columns import duration_hours, strict_int_from_text
from fareflow.plans import warehouse
from fareflow.sources import tables


def _ts(value: str | datetime | date) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def month_bounds(month: str) -> tuple[str, str]:
    """``'2019-11'`` -> (``'2019-11-01 00:00:00'``, ``'2019-12-01 00:00:00'``)."""
    y, m = (int(p) for p in month.split("-"))
    nxt = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01 00:00:00", f"{nxt[0]:04d}-{nxt[1]:02d}-01 00:00:00"


def between(c: str, lo: str, hi: str, lo_open: bool = False, hi_open: bool = True) -> Column:
    """Time range predicate with explicit bounds: ``[lo, hi)`` by default."""
    col = F.col(c)
    left = col > _ts(lo) if lo_open else col >= _ts(lo)
    right = col < _ts(hi) if hi_open else col <= _ts(hi)
    return left & right


def with_rank(top: DataFrame, *order: Column) -> DataFrame:
    """Number the rows of an already limited top-k result 1..k."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ----------------------------------------------------------------------------
# Raw-table reports.


def short_trips(green: DataFrame, month: str = "2019-11", max_distance: float = 1.0) -> DataFrame:
    """Trips picked up in ``month`` with a distance of at most ``max_distance`` (NULL distance not counted)."""
    lo, hi = month_bounds(month)
    return (green.filter(between("lpep_pickup_datetime", lo, hi) & (F.col("trip_distance") <= max_distance))
            .agg(F.count(F.lit(1)).alias("trips")))


def longest_trip_day(green: DataFrame, below: float = 100.0) -> DataFrame:
    """Pickup date and distance of the longest trip under ``below`` miles; ties go to the earliest pickup."""
    return (green.filter(F.col("trip_distance") < below)
            .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc())
            .limit(1)
            .select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance"))


def top_pickup_zone(green: DataFrame, zone_lookup: DataFrame, after: str = "2019-11-17 00:00:00",
                    before: str = "2019-11-19 00:00:00") -> DataFrame:
    """Zone name with the highest total amount for pickups strictly inside the range; trips without a zone
    are left out, IDs sharing a name add up, ties go to the smaller name."""
    trips = green.filter(between("lpep_pickup_datetime", after, before, lo_open=True, hi_open=True))
    z = zone_lookup.select("locationid", "zone")
    return (trips.join(z, F.col("pulocationid") == F.col("locationid"), "inner")
            .groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("zone").asc_nulls_last())
            .limit(1))


def top_tip_dropoff(green: DataFrame, zone_lookup: DataFrame, pickup_zone_id: int = 82,
                    month: str = "2019-11") -> DataFrame:
    """Dropoff zone of the largest tip from pickups in the named zone of ``pickup_zone_id`` during ``month``;
    ties go to the earliest pickup, then the smaller dropoff zone name."""
    lo, hi = month_bounds(month)
    z = zone_lookup.select("locationid", "zone")
    target = z.filter(F.col("locationid") == pickup_zone_id).select(F.col("zone").alias("_target"))
    pu = z.select(F.col("locationid").alias("_pu"), F.col("zone").alias("_pu_zone"))
    do = z.select(F.col("locationid").alias("_do"), F.col("zone").alias("dropoff_zone"))
    trips = (green.filter(between("lpep_pickup_datetime", lo, hi))
             .join(pu, F.col("pulocationid") == F.col("_pu"), "inner")
             .join(target, F.col("_pu_zone") == F.col("_target"), "inner")
             .join(do, F.col("dolocationid") == F.col("_do"), "inner"))
    return (trips.orderBy(F.col("tip_amount").desc_nulls_last(), F.col("lpep_pickup_datetime").asc(),
                          F.col("dropoff_zone").asc_nulls_last())
            .limit(1).select("dropoff_zone", "tip_amount"))


def distinct_locations(yellow: DataFrame) -> DataFrame:
    """Distinct pickup zones and distinct pickup-dropoff pairs (both non-NULL), compared as stored."""
    pu, do = F.col("pulocationid"), F.col("dolocationid")
    return yellow.agg(
        F.count_distinct(pu).alias("pickup_zones"),
        F.count_distinct(F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))).alias("zone_pairs"),
    )


def zero_fares(yellow: DataFrame) -> DataFrame:
    """Trips whose fare equals 0 (negative zero included, NULL not)."""
    return yellow.agg(F.count_if(F.col("fare_amount") == 0).alias("trips"))


def fhv_with_base(fhv: DataFrame) -> DataFrame:
    """For-hire trips that name a dispatching base."""
    return fhv.agg(F.count("dispatching_base_num").alias("trips"))


def trips_on_day(yellow: DataFrame, day: str = "2020-11-15") -> DataFrame:
    """Trips picked up on ``day`` (a half-open day range on the raw column)."""
    start = datetime.fromisoformat(day)
    end = start + timedelta(days=1)
    return (yellow.filter(between("tpep_pickup_datetime", str(start), str(end)))
            .agg(F.count(F.lit(1)).alias("trips")))


def longest_durations(yellow: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest trips in hours (half up, 3 places), numbered; NULL dropoffs never rank,
    ties go to the earlier pickup, then the earlier dropoff."""
    order = [F.col("trip_duration").desc(), F.col("tpep_pickup_datetime").asc(),
             F.col("tpep_dropoff_datetime").asc()]
    top = (yellow.filter(F.col("tpep_dropoff_datetime").isNotNull())
           .select("tpep_pickup_datetime", "tpep_dropoff_datetime",
                   duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"))
           .orderBy(*order).limit(k))
    return with_rank(top, *order).select("rank", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_duration")


def rarest_zones(yellow: DataFrame, zone_lookup: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` least-used pickup zone IDs with their names; counts are taken before the broadcast join,
    IDs without a zone row are left out, ties go to the smaller ID."""
    counts = (yellow.select(strict_int_from_text("pulocationid").alias("locationid"))
              .filter(F.col("locationid").isNotNull())
              .groupBy("locationid").agg(F.count(F.lit(1)).alias("location_count")))
    z = zone_lookup.select(F.col("locationid").cast("int").alias("locationid"), "zone")
    return (counts.join(z, "locationid", "inner")
            .orderBy(F.col("location_count").asc(), F.col("locationid").asc()).limit(k)
            .select("locationid", "zone", "location_count"))


# ----------------------------------------------------------------------------
# Mart reports.


def mart_size(mart: DataFrame) -> DataFrame:
    """Number of rows in the revenue mart."""
    return mart.agg(F.count(F.lit(1)).alias("rows"))


def best_zone_year(mart: DataFrame, service: str = "Green", year: int = 2020) -> DataFrame:
    """Zone with the highest summed total for ``service`` in ``year``, read as a month range so the
    filter reaches the scan; ties go to the smaller name."""
    lo, hi = date(year, 1, 1), date(year + 1, 1, 1)
    m = F.col("revenue_month")
    return (mart.filter((F.col("service_type") == service) & (m >= F.lit(lo)) & (m < F.lit(hi)))
            .groupBy("pickup_zone").agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc()).limit(1))


def trips_in_month(mart: DataFrame, service: str = "Green", month: str = "2019-10") -> DataFrame:
    """Trips of ``service`` in ``month`` according to the mart (0 when none)."""
    first = date.fromisoformat(f"{month}-01")
    return (mart.filter((F.col("service_type") == service) & (F.col("revenue_month") == F.lit(first)))
            .agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("trips")))


# ----------------------------------------------------------------------------
# Query functions: (spark, data folder) -> DataFrame.


def report_short_trips(spark: SparkSession, base: str) -> DataFrame:
    """Green trips in 2019-11 of at most one mile."""
    return short_trips(tables.raw_trips(spark, base, "green"))


def report_longest_trip_day(spark: SparkSession, base: str) -> DataFrame:
    """Pickup date of the longest green trip under 100 miles."""
    return longest_trip_day(tables.raw_trips(spark, base, "green"))


def report_top_pickup_zone(spark: SparkSession, base: str) -> DataFrame:
    """Zone with the highest green total between 2019-11-17 and 2019-11-19, both open."""
    return top_pickup_zone(tables.raw_trips(spark, base, "green"), tables.zones(spark, base))


def report_top_tip_dropoff(spark: SparkSession, base: str) -> DataFrame:
    """Dropoff zone of the largest green tip from zone 82's name in 2019-11."""
    return top_tip_dropoff(tables.raw_trips(spark, base, "green"), tables.zones(spark, base))


def report_distinct_locations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct yellow pickup zones and pickup-dropoff pairs."""
    return distinct_locations(tables.raw_trips(spark, base, "yellow"))


def report_zero_fares(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero."""
    return zero_fares(tables.raw_trips(spark, base, "yellow"))


def report_fhv_with_base(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips that name a dispatching base."""
    return fhv_with_base(tables.raw_trips(spark, base, "fhv"))


def report_trips_on_day(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips starting on 2020-11-15."""
    return trips_on_day(tables.raw_trips(spark, base, "yellow"))


def report_longest_durations(spark: SparkSession, base: str) -> DataFrame:
    """The five longest yellow trips in hours."""
    return longest_durations(tables.raw_trips(spark, base, "yellow"))


def report_rarest_zones(spark: SparkSession, base: str) -> DataFrame:
    """The five least-used yellow pickup zones, by ID, named."""
    return rarest_zones(tables.raw_trips(spark, base, "yellow"), tables.zones(spark, base))


def report_mart_size(spark: SparkSession, base: str) -> DataFrame:
    """Rows in the monthly zone revenue mart."""
    return mart_size(warehouse.fct_monthly_zone_revenue(spark, base))


def report_best_zone_year(spark: SparkSession, base: str) -> DataFrame:
    """Highest-revenue green zone in 2020."""
    return best_zone_year(warehouse.fct_monthly_zone_revenue(
        spark, base, ("2020-01-01 00:00:00", "2021-01-01 00:00:00")))


def report_trips_in_month(spark: SparkSession, base: str) -> DataFrame:
    """Green trips in 2019-10 according to the mart."""
    return trips_in_month(warehouse.fct_monthly_zone_revenue(
        spark, base, ("2019-10-01 00:00:00", "2019-11-01 00:00:00")))


#: The rarest-zones report in Spark SQL, over the trip and zone tables registered as views.
RAREST_ZONES_SPARK_SQL = """
SELECT z.locationid, z.zone, c.location_count
FROM (SELECT CAST(CAST(pulocationid AS DOUBLE) AS INT) AS locationid, COUNT(*) AS location_count
      FROM yellow_trips WHERE pulocationid IS NOT NULL GROUP BY 1) c
JOIN taxi_zones z ON c.locationid = z.locationid
ORDER BY c.location_count ASC, z.locationid ASC
LIMIT 5"""


def report_rarest_zones_sql(spark: SparkSession, base: str) -> DataFrame:
    """The rarest-zones report written in SQL: register the tables as views, then query them."""
    tables.register_views(spark, base, ["yellow_trips", "taxi_zones"])
    return spark.sql(RAREST_ZONES_SPARK_SQL)
