"""Reference SQL (DuckDB) for the message windows over the whole topic, none late.

A bare ``NaN`` number is read as NULL, as the jobs do.
"""

_MESSAGES = r"""
select "offset", v,
  json_extract_string(v, '$.lpep_pickup_datetime') as pickup_text,
  json_type(v, '$.PULocationID') as zone_type,
  try_cast(json_extract(v, '$.PULocationID') as integer) as zone,
  try_cast(json_extract(v, '$.total_amount') as double) as total_amount,
  try_cast(json_extract(v, '$.tip_amount') as double) as tip_amount,
  try_cast(json_extract(v, '$.trip_distance') as double) as trip_distance
from (select "offset", regexp_replace(value, ':\s*NaN', ': null', 'g') as v from trip_messages)
where json_valid(v) and json_type(v) = 'OBJECT'"""

_COUNTED = f"""
select *, cast(strptime(pickup_text, '%Y-%m-%d %H:%M:%S') as timestamp) as event_time from ({_MESSAGES})
where regexp_full_match(coalesce(pickup_text, ''), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"""

_VALID = f"select * from ({_COUNTED}) where zone_type in ('UBIGINT', 'BIGINT') and zone is not null"

ZONE_WINDOWS_SQL = f"""
select time_bucket(interval 1 hour, event_time) as window_start, zone as PULocationID,
  count(*) as num_trips, sum(total_amount) as total_revenue
from ({_VALID}) group by 1, 2"""

ZONE_WINDOWS_5MIN_SQL = ZONE_WINDOWS_SQL.replace("interval 1 hour", "interval 5 minute")

HOURLY_TIPS_SQL = f"""
select time_bucket(interval 1 hour, event_time) as window_start,
  time_bucket(interval 1 hour, event_time) + interval 1 hour as window_end, sum(tip_amount) as total_tip
from ({_COUNTED}) group by 1, 2"""

ZONE_SESSIONS_SQL = f"""
select min(event_time) as window_start, max(event_time) + interval 5 minute as window_end,
  zone as PULocationID, count(*) as num_trips, sum(total_amount) as total_revenue
from (
  select *, sum(new_session) over (partition by zone order by event_time rows unbounded preceding) as session_no
  from (
    select *, case when lag(event_time) over (partition by zone order by event_time) is null
                     or event_time - lag(event_time) over (partition by zone order by event_time) > interval 5 minute
                   then 1 else 0 end as new_session
    from ({_VALID})))
group by zone, session_no"""

LONG_TRIPS_SQL = f"""
select count(*) as total_trips, count(*) filter (where trip_distance > 5.0) as long_trips from ({_MESSAGES})"""

BUSIEST_WINDOWS_SQL = f"""
select cast(row_number() over (order by num_trips desc, window_start, PULocationID) as integer) as rank,
  window_start, PULocationID, num_trips, total_revenue
from ({ZONE_WINDOWS_SQL}) order by num_trips desc, window_start, PULocationID limit 3"""

LONGEST_SESSION_SQL = f"""
select * from ({ZONE_SESSIONS_SQL}) order by num_trips desc, window_start, PULocationID limit 1"""

TOP_TIP_HOUR_SQL = f"""
select * from ({HOURLY_TIPS_SQL}) order by total_tip desc nulls last, window_start limit 1"""

LATE_MESSAGES_SQL = f"""
select "offset", event_time, watermark, time_bucket(interval 1 hour, event_time) as window_start, zone as PULocationID, total_amount
from (select *, max(event_time) over (order by "offset" rows between unbounded preceding and 1 preceding)
        - interval 5 second as watermark from ({_VALID}))
where time_bucket(interval 1 hour, event_time) + interval 1 hour <= watermark"""
