"""Trip records from a paginated JSON API.

The API serves numbered pages of up to 1,000 records per collection
(``resource``) and signals the end with an empty page; no total is known in
advance. The raw responses land one row per fetched page (``api_pages``). This
module turns them into a flat, typed record table:

* per resource, pages are read from 1 upward and reading stops at the first
  empty page or after the page cap (inclusive); anything after is ignored,
  even when non-empty;
* a page fetched twice counts once;
* each page body is parsed with a declared schema and exploded into records,
  so the work spreads over pages, never over one task;
* field names become snake_case and times UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from fareflow.functions.columns import snake_case

#: Page cap per resource, inclusive.
MAX_PAGES = 11

#: Record fields as the API sends them.
API_RECORD = StructType([
    StructField("vendor_name", StringType()),
    StructField("Trip_Pickup_DateTime", StringType()),
    StructField("Trip_Dropoff_DateTime", StringType()),
    StructField("Passenger_Count", LongType()),
    StructField("Trip_Distance", DoubleType()),
    StructField("Start_Lon", DoubleType()),
    StructField("Start_Lat", DoubleType()),
    StructField("Rate_Code", StringType()),
    StructField("store_and_forward", StringType()),
    StructField("End_Lon", DoubleType()),
    StructField("End_Lat", DoubleType()),
    StructField("Payment_Type", StringType()),
    StructField("Fare_Amt", DoubleType()),
    StructField("surcharge", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("Tip_Amt", DoubleType()),
    StructField("Tolls_Amt", DoubleType()),
    StructField("Total_Amt", DoubleType()),
])

_TIME_FIELDS = {"Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"}
_EMPTY_PAGE = r"^\s*\[\s*\]\s*$"


def pages_to_read(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """(page_id, resource, page_number) of the pages a reader consumes: 1.. up to the first empty page or the cap.

    A page fetched more than once keeps its first fetch. Of the bodies only an "is empty"
    flag is kept, so choosing pages moves a few numbers per page, however large pages are.
    """
    first_fetch = Window.partitionBy("resource", "page_number").orderBy(F.col("fetched_at").asc(),
                                                                         F.col("page_id").asc())
    once = (pages.filter(F.col("page_number") <= max_pages)
            .select("page_id", "resource", "page_number", "fetched_at", F.col("body").rlike(_EMPTY_PAGE).alias("_empty"))
            .withColumn("_n", F.row_number().over(first_fetch)).filter(F.col("_n") == 1))
    so_far = Window.partitionBy("resource").orderBy("page_number")
    return (once.withColumn("_ended", F.max(F.coalesce("_empty", F.lit(False))).over(so_far))
            .filter(~F.col("_ended")).select("page_id", "resource", "page_number"))


def _page_items(pages: DataFrame, max_pages: int, item: str | StructType) -> DataFrame:
    """(resource, page_number, r): every item of the pages read, each parsed as ``item``.

    Bodies are parsed where they are scanned; only the fields in use meet the chosen pages.
    """
    kind = "array<string>" if item == "string" else ArrayType(item)
    items = pages.select("page_id", F.explode(F.from_json("body", kind)).alias("r"))
    return items.join(pages_to_read(pages, max_pages), "page_id").select("resource", "page_number", "r")


def records(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Flatten the pages read into one row per record, snake_case, typed.

    Columns: ``resource``, ``page_number`` and every record field; a field a
    record lacks is NULL.
    """
    cols = []
    for f in API_RECORD.fields:
        c = F.col(f"r.{f.name}")
        if f.name in _TIME_FIELDS:
            c = F.try_to_timestamp(c)
        cols.append(c.alias(snake_case(f.name)))
    return _page_items(pages, max_pages, API_RECORD).select("resource", "page_number", *cols)


LOADED_COLUMNS = ["resource", "page_number", "trip_pickup_date_time", "trip_dropoff_date_time", "payment_type",
                  "tip_amt", "fare_amt", "total_amt", "vendor_name"]


_ISO_TIME = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?"


def json_records(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """(resource, page_number, record): the records of the pages read as ``variant`` values, nothing declared."""
    return _page_items(pages, max_pages, "string").select("resource", "page_number", F.parse_json("r").alias("record"))


def inferred_types(records: DataFrame) -> dict[str, str]:
    """Type per field that holds a value in any of ``records`` (see :func:`json_records`), in one pass.

    ``bigint`` where all numbers are written without point and exponent, ``double`` for other numbers,
    ``timestamp`` where all texts are ISO date-times, else ``string``. One row per field name
    reaches the driver.
    """
    field = records.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("record").outer()))
    kind = F.schema_of_variant("value")
    text = F.variant_get("value", "$", "string")
    found = (field.select("key", kind.alias("kind"), text.alias("text")).filter("kind <> 'VOID'").groupBy("key").agg(
        F.bool_and(F.col("kind") == "BIGINT").alias("whole"),
        F.bool_and(F.col("kind").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")).alias("number"),
        F.bool_and((F.col("kind") == "STRING") & F.col("text").rlike(f"^{_ISO_TIME}$")).alias("time")))
    return {r["key"]: "bigint" if r["whole"] else "double" if r["number"] else "timestamp" if r["time"] else "string"
            for r in found.orderBy("key").collect()}


def typed_records(records: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """``records`` with one typed, snake_case column per field; the types are inferred unless given."""
    types = inferred_types(records) if types is None else types
    path = lambda name: "$['" + name.replace("'", "\\'") + "']"
    return records.select("resource", "page_number", *[
        F.variant_get("record", path(name), kind).alias(snake_case(name)) for name, kind in types.items()])
