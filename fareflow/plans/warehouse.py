"""The trip warehouse: staging, intermediate and mart models.

Dependency graph (function calls are the graph; Catalyst plans the chain as one)::

    raw green  -> stage_green  \\
                                union_trips -> dedup_trips -> build_fct_trips -> build_dim_vendors
    raw yellow -> stage_yellow /        payment lookup ^          ^ dim_zones   -> monthly_zone_revenue
    raw fhv    -> stage_fhv

Every model is a pure ``DataFrame -> DataFrame`` function; the query functions at
the bottom read a data folder and return one model. Up to the revenue mart the
plan needs two shuffles (deduplication, monthly aggregate); the lookups are
broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import (
    duration_minutes,
    lenient_int,
    money,
    month_start,
    strict_int,
    strict_int_from_text,
    surrogate_key,
    vendor_name,
)
from fareflow.operators.dedup import keep_first
from fareflow.operators.layout import arrange
from fareflow.operators.quality import enforce_contract
from fareflow.plans.incremental import trips_by_month
from fareflow.schemas import FCT_TRIPS_CONTRACT
from fareflow.session import fresh_dir
from fareflow.sources import tables

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

#: Default development window: staging keeps January 2019 pickups only.
DEV_WINDOW = ("2019-01-01 00:00:00", "2019-02-01 00:00:00")


def _in_window(ts: str, window: tuple[str, str] | None):
    if window is None:
        return F.lit(True)
    lo, hi = window
    c = F.col(ts)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def stage_green(raw: DataFrame, window: tuple[str, str] | None = None) -> DataFrame:
    """Rename and cast raw green trips; drop rows without a vendor.

    Rate code, trip type and payment type are lenient (NULL unless a whole
    number); the other IDs are strict. Distances and money become decimal(18,3).
    """
    return raw.filter(F.col("vendorid").isNotNull() & _in_window("lpep_pickup_datetime", window)).select(
        strict_int("vendorid").alias("vendor_id"),
        lenient_int("ratecodeid").alias("rate_code_id"),
        strict_int("pulocationid").alias("pickup_location_id"),
        strict_int("dolocationid").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        strict_int("passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        lenient_int("trip_type").alias("trip_type"),
        *[money(c).alias(c) for c in MONEY_COLUMNS],
        lenient_int("payment_type").alias("payment_type"),
    )


def stage_yellow(raw: DataFrame, window: tuple[str, str] | None = None) -> DataFrame:
    """Rename and strictly cast raw yellow trips; IDs arrive as text.

    ``'2'`` and ``'2.0'`` both stage as 2; text that is not a number fails the job.
    """
    return raw.filter(F.col("vendorid").isNotNull() & _in_window("tpep_pickup_datetime", window)).select(
        strict_int_from_text("vendorid").alias("vendor_id"),
        strict_int_from_text("ratecodeid").alias("rate_code_id"),
        strict_int_from_text("pulocationid").alias("pickup_location_id"),
        strict_int_from_text("dolocationid").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        strict_int("passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        *[money(c).alias(c) for c in MONEY_COLUMNS if c != "ehail_fee"],
        strict_int("payment_type").alias("payment_type"),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Rename for-hire trips to snake_case; drop rows without a dispatching base."""
    return raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("pulocationid").cast("int").alias("pickup_location_id"),
        F.col("dolocationid").cast("int").alias("dropoff_location_id"),
        F.col("sr_flag"),
        F.col("affiliated_base_number"),
    )


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Stack staged green and yellow trips, tagged by service.

    Yellow trips get trip type 1 (street hail) and an e-hail fee of 0.000.
    """
    g = green.withColumn("service_type", F.lit("Green"))
    y = (yellow.withColumn("trip_type", F.lit(1).cast("int"))
         .withColumn("ehail_fee", F.lit(0).cast("decimal(18,3)"))
         .withColumn("service_type", F.lit("Yellow")))
    return g.unionByName(y.select(*g.columns))


def dedup_trips(unioned: DataFrame, payment_lookup: DataFrame, by_month: bool = False) -> DataFrame:
    """One row per vendor, pickup time, pickup zone and service, with an ID.

    Keeps the earliest dropoff (NULL last), ties broken by the other columns.
    ``trip_id`` is a surrogate key of the four key columns. A NULL payment code
    becomes 0; codes without a lookup row read ``Unknown``.

    With ``by_month`` the trips of a pickup day come out together, so a table partitioned by
    pickup month can be written without moving them again. The pickup time is part of the key,
    so this one move also brings the rows of a key together. They are at their narrowest
    then: IDs and names follow.
    """
    keys = TRIP_KEY
    if by_month:
        unioned, keys = arrange(unioned.withColumn("_day", F.to_date("pickup_datetime")), "_day"), ["_day", *TRIP_KEY]
    kept = keep_first(unioned, keys, ["dropoff_datetime"])
    pay = payment_lookup.select(F.col("payment_type").cast("int").alias("_pt"),
                                F.col("description").alias("_desc"))
    joined = kept.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0))).join(
        pay, F.col("payment_type") == F.col("_pt"), "left")
    return joined.select(
        surrogate_key(*TRIP_KEY).alias("trip_id"),
        "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
        "trip_type", *MONEY_COLUMNS, "payment_type",
        F.coalesce(F.col("_desc"), F.lit("Unknown")).alias("payment_type_description"),
    )


def build_dim_zones(zone_lookup: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with ``locationid`` renamed; text kept as is."""
    return zone_lookup.select(F.col("locationid").cast("int").alias("location_id"),
                              "borough", "zone", "service_zone")


def build_fct_trips(int_trips: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Trip fact: zone names at both ends and duration in minutes; no trip is lost.

    The zone dimension is joined twice (pickup and dropoff role). The result is checked against the 27-column contract.
    """
    z = dim_zones
    pu = z.select(F.col("location_id").alias("_pu_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("location_id").alias("_do_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    fct = (int_trips
           .join(pu, F.col("pickup_location_id") == F.col("_pu_id"), "left")
           .join(do, F.col("dropoff_location_id") == F.col("_do_id"), "left")
           .withColumn("trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")))
    out = fct.select(*[f.name for f in FCT_TRIPS_CONTRACT.fields])
    enforce_contract(out, FCT_TRIPS_CONTRACT)
    return out


def build_dim_vendors(fct: DataFrame) -> DataFrame:
    """Each vendor ID seen in the fact, with its name (NULL for unnamed codes)."""
    return fct.select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def monthly_zone_revenue(fct: DataFrame) -> DataFrame:
    """Revenue mart per pickup zone name, month and service.

    A missing zone name is ``Unknown Zone``; IDs sharing a name share a row.
    Money sums stay decimal so their order cannot change the result.
    """
    zone = F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone")
    grouped = fct.groupBy(zone, month_start("pickup_datetime").alias("revenue_month"), F.col("service_type"))
    sums = [F.sum(c).cast("decimal(28,3)").alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}")
            for c in MONEY_COLUMNS]
    return grouped.agg(
        *sums,
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_monthly_passenger_count"),
        (F.sum("trip_distance").cast("double") / F.count("trip_distance")).alias("avg_monthly_trip_distance"),
    )


# ----------------------------------------------------------------------------
# The chain over one data folder.


def staged(spark: SparkSession, base: str, window: tuple[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Staged green and yellow trips of a data folder, optionally limited to a pickup window."""
    return (stage_green(tables.raw_trips(spark, base, "green"), window),
            stage_yellow(tables.raw_trips(spark, base, "yellow"), window))


def int_trips(spark: SparkSession, base: str, window: tuple[str, str] | None = None,
              by_month: bool = False) -> DataFrame:
    """Deduplicated, identified trips of a data folder."""
    g, y = staged(spark, base, window)
    return dedup_trips(union_trips(g, y), tables.payment_types(spark, base), by_month)


def fct_trips(spark: SparkSession, base: str, window: tuple[str, str] | None = None,
              by_month: bool = False) -> DataFrame:
    """The trip fact of a data folder, as a lazy plan (not written)."""
    return build_fct_trips(int_trips(spark, base, window, by_month), build_dim_zones(tables.zones(spark, base)))


# ----------------------------------------------------------------------------
# Query functions: (spark, data folder) -> DataFrame.


def stg_green_trips(spark: SparkSession, base: str) -> DataFrame:
    """Staged green trips."""
    return stage_green(tables.raw_trips(spark, base, "green"))


def stg_yellow_trips(spark: SparkSession, base: str) -> DataFrame:
    """Staged yellow trips."""
    return stage_yellow(tables.raw_trips(spark, base, "yellow"))


def stg_fhv_trips(spark: SparkSession, base: str) -> DataFrame:
    """Staged for-hire trips."""
    return stage_fhv(tables.raw_trips(spark, base, "fhv"))


def int_trips_unioned(spark: SparkSession, base: str) -> DataFrame:
    """Green and yellow staged trips in one table."""
    return union_trips(*staged(spark, base))


def int_trips_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated trips with IDs and payment descriptions."""
    return int_trips(spark, base)


def dim_zones(spark: SparkSession, base: str) -> DataFrame:
    """The zone dimension."""
    return build_dim_zones(tables.zones(spark, base))


def dim_vendors(spark: SparkSession, base: str) -> DataFrame:
    """The vendor dimension.

    The vendor is part of the key that identifies a trip, so the staged trips hold the
    same vendors as the fact, and only that column is read.
    """
    return build_dim_vendors(union_trips(*staged(spark, base)))


def fct_trips_build(spark: SparkSession, base: str) -> DataFrame:
    """Build the trip fact in full, check its contract and write it partitioned by pickup month.

    The answer is read back from the written table, which later incremental
    refreshes update month by month.
    """
    fct = fct_trips(spark, base, by_month=True)
    return trips_by_month(spark, fresh_dir(spark, "fct_trips")).replace_all(fct, arranged=True)


def fct_monthly_zone_revenue(spark: SparkSession, base: str, window: tuple[str, str] | None = None) -> DataFrame:
    """The monthly zone revenue mart, or its months inside ``window`` (whole months)."""
    return monthly_zone_revenue(fct_trips(spark, base, window))


def warehouse_dev_build(spark: SparkSession, base: str, window: tuple[str, str] = DEV_WINDOW) -> DataFrame:
    """The revenue mart in the development target: staging keeps one month only."""
    mart = monthly_zone_revenue(fct_trips(spark, base, window))
    return mart.select("pickup_zone", "revenue_month", "service_type",
                       "revenue_monthly_total_amount", "total_monthly_trips")
