"""Reference SQL (DuckDB) for the data-quality checks, over the raw tables as views."""

from fareflow.plans import warehouse_sql as w

NOT_NULL_BASE_SQL = "select * from fhv_trips where dispatching_base_num is null"

UNIQUE_ZONE_NAME_SQL = """
select zone, count(*) as occurrences from taxi_zones where zone is not null group by zone having count(*) > 1"""

ACCEPTED_RATE_CODES_SQL = """
select ratecodeid, count(*) as rows from yellow_trips
where ratecodeid is not null and ratecodeid not in ('1', '2', '3', '4', '5', '6') group by ratecodeid"""

ORPHAN_PICKUP_ZONES_SQL = """
select pulocationid, count(*) as rows from green_trips
where pulocationid is not null and pulocationid not in (select locationid from taxi_zones where locationid is not null)
group by pulocationid"""

REPEATED_TRIP_KEYS_SQL = """
select vendorid, tpep_pickup_datetime, pulocationid, count(*) as rows from yellow_trips
group by vendorid, tpep_pickup_datetime, pulocationid having count(*) > 1"""

NEGATIVE_FARES_SQL = """
select source_file, tpep_pickup_datetime, fare_amount, total_amount from yellow_trips where fare_amount < 0"""

BAD_BASE_CODES_SQL = """
select dispatching_base_num, count(*) as rows from fhv_trips
where dispatching_base_num is not null and not regexp_full_match(dispatching_base_num, 'B[0-9]{5}')
group by dispatching_base_num"""

DISTANCE_OUT_OF_RANGE_SQL = """
select source_file, tpep_pickup_datetime, trip_distance from yellow_trips
where trip_distance < 0 or trip_distance > 100"""


def _fresh(table: str, ts: str) -> str:
    return f"""
select '{table}' as table_name, max_pickup, age_hours,
  case when age_hours > 48 then 'error' when age_hours > 24 then 'warn' else 'pass' end as status
from (select max({ts}) as max_pickup,
        date_diff('second', max({ts}), timestamp '2021-01-02 12:00:00') / 3600.0 as age_hours from {table})"""


SOURCE_FRESHNESS_SQL = " union all ".join([
    _fresh("green_trips", "lpep_pickup_datetime"), _fresh("yellow_trips", "tpep_pickup_datetime"),
    _fresh("fhv_trips", "pickup_datetime")])


def _nn(model: str, sql: str, col: str) -> str:
    return (f"select '{model}' as model, 'not_null' as test, '{col}' as column_name, "
            f"count(*) filter (where {col} is null) as failing_rows from ({sql})")


def _uq(model: str, sql: str, col: str) -> str:
    return (f"select '{model}' as model, 'unique' as test, '{col}' as column_name, count(*) as failing_rows "
            f"from (select {col} from ({sql}) where {col} is not null group by {col} having count(*) > 1)")


def _acc(model: str, sql: str) -> str:
    return (f"select '{model}' as model, 'accepted_values' as test, 'service_type' as column_name, "
            f"count(distinct service_type) filter (where service_type not in ('Green', 'Yellow')) as failing_rows "
            f"from ({sql})")


def _rel(col: str) -> str:
    return (f"select 'fct_trips_build' as model, 'relationships' as test, '{col}' as column_name, "
            f"count(*) as failing_rows from ({w.FCT_TRIPS_SQL}) f "
            f"where {col} is not null and {col} not in (select locationid from taxi_zones)")


def _warehouse_tests() -> str:
    parts = []
    for name, sql in (("stg_green_trips", w.STG_GREEN_TRIPS_SQL), ("stg_yellow_trips", w.STG_YELLOW_TRIPS_SQL)):
        parts += [_nn(name, sql, "vendor_id"), _nn(name, sql, "pickup_datetime")]
    for name, sql in (("int_trips_dedup", w.INT_TRIPS_DEDUP_SQL), ("fct_trips_build", w.FCT_TRIPS_SQL)):
        parts.append(_uq(name, sql, "trip_id"))
        parts += [_nn(name, sql, c) for c in
                  ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")]
        parts.append(_acc(name, sql))
    parts += [_rel("pickup_location_id"), _rel("dropoff_location_id")]
    for name, sql, key in (("dim_zones", w.DIM_ZONES_SQL, "location_id"), ("dim_vendors", w.DIM_VENDORS_SQL, "vendor_id"),
                           ("payment_types", "select * from payment_types", "payment_type")):
        parts += [_uq(name, sql, key), _nn(name, sql, key)]
    mart = w.FCT_MONTHLY_ZONE_REVENUE_SQL
    parts.append("select 'fct_monthly_zone_revenue' as model, 'unique_combination_of_columns' as test, "
                 "'pickup_zone, revenue_month, service_type' as column_name, count(*) as failing_rows "
                 f"from (select 1 from ({mart}) group by pickup_zone, revenue_month, service_type having count(*) > 1)")
    parts += [_nn("fct_monthly_zone_revenue", mart, c) for c in
              ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips")]
    parts.append(_acc("fct_monthly_zone_revenue", mart))
    body = "\nunion all\n".join(parts)
    return (f"select model, test, column_name, cast(failing_rows as bigint) as failing_rows, "
            f"case when failing_rows = 0 then 'pass' else 'fail' end as status from ({body})")


WAREHOUSE_DATA_TESTS_SQL = _warehouse_tests()


_MODEL_SQL = [("dim_zones", w.DIM_ZONES_SQL), ("stg_green_trips", w.STG_GREEN_TRIPS_SQL),
              ("stg_yellow_trips", w.STG_YELLOW_TRIPS_SQL), ("stg_fhv_trips", w.STG_FHV_TRIPS_SQL),
              ("int_trips_unioned", w.INT_TRIPS_UNIONED_SQL), ("int_trips_dedup", w.INT_TRIPS_DEDUP_SQL),
              ("fct_trips_build", w.FCT_TRIPS_SQL), ("dim_vendors", w.DIM_VENDORS_SQL),
              ("fct_monthly_zone_revenue", w.FCT_MONTHLY_ZONE_REVENUE_SQL)]

WAREHOUSE_BUILD_SUMMARY_SQL = "\nunion all\n".join(
    [f"select '{name}' as model, count(*) as rows from ({sql})" for name, sql in _MODEL_SQL]
    + [f"select 'tests', count(*) filter (where status = 'fail') from ({WAREHOUSE_DATA_TESTS_SQL})"])


def _rows(table: str, test: str, col: str, cond: str) -> str:
    return (f"select '{table}' as model, '{test}' as test, '{col}' as column_name, "
            f"count(*) filter (where {cond}) as failing_rows from {table}")


def _orphans(table: str, col: str, parent: str) -> str:
    return (f"select '{table}' as model, 'relationships' as test, '{col}' as column_name, count(*) as failing_rows "
            f"from {table} where {col} is not null and {col} not in (select {parent} from taxi_zones)")


def _dupes(table: str, col: str) -> str:
    return (f"select '{table}' as model, 'unique' as test, '{col}' as column_name, count(*) as failing_rows "
            f"from (select {col} from {table} where {col} is not null group by {col} having count(*) > 1)")


_RAW_CHECKS = [
    _rows("yellow_trips", "not_null", "tpep_pickup_datetime", "tpep_pickup_datetime is null"),
    _rows("yellow_trips", "not_null", "vendorid", "vendorid is null"),
    _rows("yellow_trips", "non_negative", "fare_amount", "fare_amount < 0"),
    _rows("yellow_trips", "non_negative", "total_amount", "total_amount < 0"),
    _rows("yellow_trips", "min_max", "trip_distance", "trip_distance < 0 or trip_distance > 100"),
    "select 'yellow_trips', 'accepted_values', 'ratecodeid', count(distinct ratecodeid) filter "
    "(where ratecodeid not in ('1', '2', '3', '4', '5', '6')) from yellow_trips",
    "select 'yellow_trips', 'relationships', 'pulocationid', count(*) from yellow_trips "
    "where try_cast(try_cast(pulocationid as double) as integer) is not null "
    "and try_cast(try_cast(pulocationid as double) as integer) not in (select locationid from taxi_zones)",
    _rows("green_trips", "not_null", "lpep_pickup_datetime", "lpep_pickup_datetime is null"),
    _rows("green_trips", "non_negative", "fare_amount", "fare_amount < 0"),
    _rows("green_trips", "min_max", "trip_distance", "trip_distance < 0 or trip_distance > 100"),
    _orphans("green_trips", "pulocationid", "locationid"),
    _orphans("green_trips", "dolocationid", "locationid"),
    _rows("fhv_trips", "not_null", "dispatching_base_num", "dispatching_base_num is null"),
    _rows("fhv_trips", "pattern", "dispatching_base_num",
          "dispatching_base_num is not null and not regexp_full_match(dispatching_base_num, 'B[0-9]{5}')"),
    _dupes("taxi_zones", "locationid"),
    _rows("taxi_zones", "not_null", "locationid", "locationid is null"),
    _dupes("taxi_zones", "zone"),
    _dupes("payment_types", "payment_type"),
]

RAW_DATA_CHECKS_SQL = (
    "select model, test, column_name, cast(failing_rows as bigint) as failing_rows, "
    "case when failing_rows = 0 then 'pass' else 'fail' end as status from ("
    + "\nunion all\n".join(_RAW_CHECKS) + ")")
