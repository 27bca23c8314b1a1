"""Reference SQL for the warehouse models, in DuckDB's dialect.

Each constant states what one model returns, over the raw tables registered as
views under their own names. Tests compare the Spark models with these.
"""

_MONEY = "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount"


def _m(c: str) -> str:
    return f"cast(round_even({c}, 3) as decimal(18,3)) as {c}"


def _lenient(c: str, alias: str) -> str:
    return f"case when {c} = floor({c}) then try_cast({c} as integer) end as {alias}"


def _text_id(c: str, alias: str) -> str:
    return f"cast(round_even(cast({c} as double), 0) as integer) as {alias}"


def _staged_green(where: str) -> str:
    return f"""
select cast(vendorid as integer) as vendor_id, {_lenient('ratecodeid', 'rate_code_id')},
  cast(pulocationid as integer) as pickup_location_id, cast(dolocationid as integer) as dropoff_location_id,
  lpep_pickup_datetime as pickup_datetime, lpep_dropoff_datetime as dropoff_datetime, store_and_fwd_flag,
  cast(round_even(passenger_count, 0) as integer) as passenger_count, {_m('trip_distance')},
  {_lenient('trip_type', 'trip_type')}, {', '.join(_m(c) for c in _MONEY.split(', '))},
  {_lenient('payment_type', 'payment_type')}
from green_trips where vendorid is not null {where.format(ts='lpep_pickup_datetime')}"""


def _staged_yellow(where: str) -> str:
    money = [c for c in _MONEY.split(", ") if c != "ehail_fee"]
    return f"""
select {_text_id('vendorid', 'vendor_id')}, {_text_id('ratecodeid', 'rate_code_id')},
  {_text_id('pulocationid', 'pickup_location_id')}, {_text_id('dolocationid', 'dropoff_location_id')},
  tpep_pickup_datetime as pickup_datetime, tpep_dropoff_datetime as dropoff_datetime, store_and_fwd_flag,
  cast(passenger_count as integer) as passenger_count, {_m('trip_distance')},
  {', '.join(_m(c) for c in money)}, cast(payment_type as integer) as payment_type
from yellow_trips where vendorid is not null {where.format(ts='tpep_pickup_datetime')}"""


def _unioned(where: str) -> str:
    return f"""
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
  store_and_fwd_flag, passenger_count, trip_distance, trip_type, {_MONEY}, payment_type,
  'Green' as service_type from ({_staged_green(where)})
union all
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
  store_and_fwd_flag, passenger_count, trip_distance, 1 as trip_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, cast(0 as decimal(18,3)) as ehail_fee, improvement_surcharge, total_amount, payment_type,
  'Yellow' as service_type from ({_staged_yellow(where)})"""


_TIE_BREAK = ", ".join(f"{c} asc nulls last" for c in [
    "dropoff_datetime", "rate_code_id", "dropoff_location_id", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type"])

_TRIP_ID = ("md5(concat_ws('|', coalesce(cast(vendor_id as varchar), '_null_'), "
            "coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_'), "
            "coalesce(cast(pickup_location_id as varchar), '_null_'), coalesce(service_type, '_null_')))")


def _dedup(where: str) -> str:
    return f"""
select {_TRIP_ID} as trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, {_MONEY},
  coalesce(u.payment_type, 0) as payment_type, coalesce(p.description, 'Unknown') as payment_type_description
from (
  select *, row_number() over (partition by vendor_id, pickup_datetime, pickup_location_id, service_type
                               order by {_TIE_BREAK}) as rn
  from ({_unioned(where)})
) u left join payment_types p on coalesce(u.payment_type, 0) = p.payment_type
where rn = 1"""


def trip_fact_sql(where: str) -> str:
    """The trip fact over raw trips that also meet ``where``, in which {ts} stands for the pickup column."""
    return f"""
select trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, pu.borough as pickup_borough,
  pu.zone as pickup_zone, dropoff_location_id, dz.borough as dropoff_borough, dz.zone as dropoff_zone,
  pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
  cast(date_diff('minute', pickup_datetime, dropoff_datetime) as bigint) as trip_duration_minutes,
  {_MONEY}, payment_type, payment_type_description
from ({_dedup(where)}) t
left join taxi_zones pu on t.pickup_location_id = pu.locationid
left join taxi_zones dz on t.dropoff_location_id = dz.locationid"""


def _mart(where: str) -> str:
    sums = ", ".join(
        f"cast(sum({c}) as decimal(28,3)) as revenue_monthly_{'fare' if c == 'fare_amount' else c}"
        for c in _MONEY.split(", "))
    return f"""
select coalesce(pickup_zone, 'Unknown Zone') as pickup_zone,
  cast(date_trunc('month', pickup_datetime) as date) as revenue_month, service_type, {sums},
  count(*) as total_monthly_trips, avg(passenger_count)::double as avg_monthly_passenger_count,
  sum(trip_distance)::double / count(trip_distance) as avg_monthly_trip_distance
from ({trip_fact_sql(where)})
group by 1, 2, 3"""


STG_GREEN_TRIPS_SQL = _staged_green("")
STG_YELLOW_TRIPS_SQL = _staged_yellow("")
STG_FHV_TRIPS_SQL = """
select dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid as pickup_location_id,
  dolocationid as dropoff_location_id, sr_flag, affiliated_base_number
from fhv_trips where dispatching_base_num is not null"""
INT_TRIPS_UNIONED_SQL = _unioned("")
INT_TRIPS_DEDUP_SQL = _dedup("")
FCT_TRIPS_SQL = trip_fact_sql("")
DIM_ZONES_SQL = "select locationid as location_id, borough, zone, service_zone from taxi_zones"
DIM_VENDORS_SQL = f"""
select distinct vendor_id, case vendor_id when 1 then 'Creative Mobile Technologies' when 2 then 'VeriFone Inc.'
  when 4 then 'Unknown/Other' end as vendor_name
from ({FCT_TRIPS_SQL})"""
FCT_MONTHLY_ZONE_REVENUE_SQL = _mart("")
DEV_MONTHLY_ZONE_REVENUE_SQL = f"""
select pickup_zone, revenue_month, service_type, revenue_monthly_total_amount, total_monthly_trips
from ({_mart("and {ts} >= timestamp '2019-01-01 00:00:00' and {ts} < timestamp '2019-02-01 00:00:00'")})"""
