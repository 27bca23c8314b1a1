"""Reference SQL (DuckDB) for the reports, over the raw tables as views."""

from fareflow.plans.warehouse_sql import FCT_MONTHLY_ZONE_REVENUE_SQL

SHORT_TRIPS_SQL = """
select count(*) as trips from green_trips
where lpep_pickup_datetime >= timestamp '2019-11-01' and lpep_pickup_datetime < timestamp '2019-12-01'
  and trip_distance <= 1.0"""

LONGEST_TRIP_DAY_SQL = """
select cast(lpep_pickup_datetime as date) as pickup_date, trip_distance from green_trips
where trip_distance < 100 order by trip_distance desc, lpep_pickup_datetime asc limit 1"""

TOP_PICKUP_ZONE_SQL = """
select z.zone, sum(total_amount) as total_amount
from green_trips g join taxi_zones z on g.pulocationid = z.locationid
where lpep_pickup_datetime > timestamp '2019-11-17' and lpep_pickup_datetime < timestamp '2019-11-19'
group by z.zone order by total_amount desc nulls last, z.zone asc nulls last limit 1"""

TOP_TIP_DROPOFF_SQL = """
select dz.zone as dropoff_zone, g.tip_amount
from green_trips g join taxi_zones pz on g.pulocationid = pz.locationid
join taxi_zones dz on g.dolocationid = dz.locationid
where pz.zone = (select zone from taxi_zones where locationid = 82)
  and lpep_pickup_datetime >= timestamp '2019-11-01' and lpep_pickup_datetime < timestamp '2019-12-01'
order by g.tip_amount desc nulls last, lpep_pickup_datetime asc, dz.zone asc nulls last limit 1"""

DISTINCT_LOCATIONS_SQL = """
select count(distinct pulocationid) as pickup_zones,
  count(distinct case when pulocationid is not null and dolocationid is not null
        then (pulocationid, dolocationid) end) as zone_pairs
from yellow_trips"""

ZERO_FARES_SQL = "select count(*) as trips from yellow_trips where fare_amount = 0"

FHV_WITH_BASE_SQL = "select count(dispatching_base_num) as trips from fhv_trips"

TRIPS_ON_DAY_SQL = """
select count(*) as trips from yellow_trips
where tpep_pickup_datetime >= timestamp '2020-11-15' and tpep_pickup_datetime < timestamp '2020-11-16'"""

LONGEST_DURATIONS_SQL = """
select cast(row_number() over (order by trip_duration desc, tpep_pickup_datetime, tpep_dropoff_datetime) as integer)
  as rank, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration
from (
  select tpep_pickup_datetime, tpep_dropoff_datetime,
    round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0, 3) as trip_duration
  from yellow_trips where tpep_dropoff_datetime is not null
  order by trip_duration desc, tpep_pickup_datetime, tpep_dropoff_datetime limit 5)"""

RAREST_ZONES_SQL = """
select z.locationid, z.zone, c.location_count
from (select cast(cast(pulocationid as double) as integer) as locationid, count(*) as location_count
      from yellow_trips where pulocationid is not null group by 1) c
join taxi_zones z on c.locationid = z.locationid
order by c.location_count asc, z.locationid asc limit 5"""

MART_SIZE_SQL = f"select count(*) as rows from ({FCT_MONTHLY_ZONE_REVENUE_SQL})"

BEST_ZONE_YEAR_SQL = f"""
select pickup_zone, cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as revenue
from ({FCT_MONTHLY_ZONE_REVENUE_SQL})
where service_type = 'Green' and revenue_month >= date '2020-01-01' and revenue_month < date '2021-01-01'
group by pickup_zone order by revenue desc nulls last, pickup_zone asc limit 1"""

TRIPS_IN_MONTH_SQL = f"""
select cast(coalesce(sum(total_monthly_trips), 0) as bigint) as trips
from ({FCT_MONTHLY_ZONE_REVENUE_SQL})
where service_type = 'Green' and revenue_month = date '2019-10-01'"""
