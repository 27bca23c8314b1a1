"""Where raw trips go on their way to the revenue mart, counted per service and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import money, month_start
from fareflow.plans import warehouse, warehouse_sql
from fareflow.schemas import PICKUP_COLUMN
from fareflow.sources import tables

#: Per service type: its raw trips and the column without which staging rejects a row.
SOURCES = {"Green": ("green", "vendorid"), "Yellow": ("yellow", "vendorid"), "FHV": ("fhv", "dispatching_base_num")}


def _raw_months(raw: DataFrame, service_type: str, pickup: str, required: str) -> DataFrame:
    amount = money("total_amount") if "total_amount" in raw.columns else F.lit(None).cast("decimal(18,3)")
    return raw.groupBy(F.lit(service_type).alias("service_type"), month_start(pickup).alias("month")).agg(
        F.count("*").alias("raw_rows"), F.count_if(F.col(required).isNull()).alias("rejected_rows"),
        F.sum(amount).cast("decimal(28,3)").alias("raw_total"))


def trip_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Raw, rejected, repeated and reported trips per service and month, with the totals at both ends.

    For green and yellow trips, raw_rows = rejected_rows + repeated_rows + mart_trips. Repeated
    rows are counted from the staged trip keys, not as what is missing, so a trip that gets lost
    breaks the sum. For-hire trips have no amounts and feed no mart: those columns are NULL.
    """
    raw = reduce(DataFrame.unionByName, [
        _raw_months(tables.raw_trips(spark, base, service), service_type, PICKUP_COLUMN[service], required)
        for service_type, (service, required) in SOURCES.items()])
    copies = warehouse.int_trips_unioned(spark, base).groupBy(*warehouse.TRIP_KEY).agg(F.count("*").alias("n"))
    repeated = (copies.groupBy("service_type", month_start("pickup_datetime").alias("month"))
                .agg(F.sum(F.col("n") - 1).alias("repeated_rows")))
    mart = (warehouse.fct_monthly_zone_revenue(spark, base).groupBy("service_type", F.col("revenue_month").alias("month"))
            .agg(F.sum("total_monthly_trips").alias("mart_trips"),
                 F.sum("revenue_monthly_total_amount").cast("decimal(28,3)").alias("mart_total")))
    reported = F.col("service_type") != "FHV"
    return (raw.join(repeated, ["service_type", "month"], "left").join(mart, ["service_type", "month"], "left")
            .select("service_type", "month", "raw_rows", "rejected_rows",
                    F.when(reported, F.coalesce("repeated_rows", F.lit(0))).alias("repeated_rows"),
                    F.when(reported, F.coalesce("mart_trips", F.lit(0))).alias("mart_trips"), "raw_total", "mart_total"))


TRIP_RECONCILIATION_SQL = f"""
with raw as (
  select 'Green' as service_type, lpep_pickup_datetime as t, vendorid is null as rejected, total_amount from green_trips
  union all select 'Yellow', tpep_pickup_datetime, vendorid is null, total_amount from yellow_trips
  union all select 'FHV', pickup_datetime, dispatching_base_num is null, null from fhv_trips),
months as (
  select service_type, cast(date_trunc('month', t) as date) as month, count(*) as raw_rows,
    count(*) filter (where rejected) as rejected_rows, sum(cast(round_even(total_amount, 3) as decimal(18,3))) as raw_total
  from raw group by 1, 2),
trips as (
  select service_type, cast(date_trunc('month', pickup_datetime) as date) as month, count(*) as n
  from ({warehouse_sql.INT_TRIPS_DEDUP_SQL}) group by 1, 2),
mart as (
  select service_type, revenue_month as month, sum(total_monthly_trips) as mart_trips,
    sum(revenue_monthly_total_amount) as mart_total
  from ({warehouse_sql.FCT_MONTHLY_ZONE_REVENUE_SQL}) group by 1, 2)
select service_type, month, raw_rows, rejected_rows,
  case when service_type <> 'FHV' then raw_rows - rejected_rows - coalesce(n, 0) end as repeated_rows,
  case when service_type <> 'FHV' then cast(coalesce(mart_trips, 0) as bigint) end as mart_trips,
  cast(raw_total as decimal(28,3)) as raw_total, cast(mart_total as decimal(28,3)) as mart_total
from months left join trips using (service_type, month) left join mart using (service_type, month)"""
