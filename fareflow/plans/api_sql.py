"""Reference SQL (DuckDB) for the API load and its reports, over ``api_pages``."""

_RECORD = ('[{"vendor_name": "VARCHAR", "Trip_Pickup_DateTime": "VARCHAR", "Trip_Dropoff_DateTime": "VARCHAR", '
           '"Payment_Type": "VARCHAR", "Fare_Amt": "DOUBLE", "Tip_Amt": "DOUBLE", "Total_Amt": "DOUBLE"}]')

_PAGES_READ = """
with once as (
  select resource, page_number, body from (
    select *, row_number() over (partition by resource, page_number order by fetched_at, page_id) as n
    from api_pages where page_number <= 11) where n = 1
), stops as (
  select resource, min(page_number) filter (where regexp_full_match(body, '\\s*\\[\\s*\\]\\s*')) as stop
  from once group by resource
), read as (
  select o.* from once o join stops s using (resource) where s.stop is null or o.page_number < s.stop
)"""

API_ITEMS_SQL = f"""{_PAGES_READ}
select resource, page_number, unnest(from_json(body, '["JSON"]')) as r from read"""

API_RECORDS_SQL = f"""{_PAGES_READ}, recs as (
  select resource, page_number, unnest(from_json(body, '{_RECORD}')) as r from read
)
select resource, page_number, cast(r.Trip_Pickup_DateTime as timestamp) as trip_pickup_date_time,
  cast(r.Trip_Dropoff_DateTime as timestamp) as trip_dropoff_date_time, r.Payment_Type as payment_type,
  r.Tip_Amt as tip_amt, r.Fare_Amt as fare_amt, r.Total_Amt as total_amt, r.vendor_name as vendor_name
from recs"""

DATE_SPAN_SQL = f"""
select min(trip_pickup_date_time) as start_date, max(trip_dropoff_date_time) as end_date from ({API_RECORDS_SQL})"""


def _share(expr: str) -> str:
    return f"""
select payment_type, count, round(count * 100.0 / sum(count) over (), 2) as percentage
from (select {expr} as payment_type, count(*) as count from ({API_RECORDS_SQL}) group by 1)"""


PAYMENT_SHARE_SQL = _share("payment_type")
PAYMENT_SHARE_NORMALIZED_SQL = _share("upper(payment_type)")
TOTAL_TIPS_SQL = f"select round(sum(tip_amt), 2) as total_tips from ({API_RECORDS_SQL})"
APPENDED_TWICE_SQL = f"select resource, 2 * count(*) as rows from ({API_RECORDS_SQL}) group by resource"
