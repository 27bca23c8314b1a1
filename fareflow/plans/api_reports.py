"""Loading the trip API into a table, and the questions asked of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators.layout import append_rows
from fareflow.session import fresh_dir
from fareflow.sources import api, paged_api, tables


def load_api(spark: SparkSession, base: str) -> DataFrame:
    """Records of the paginated API, as loaded (read lazily from the raw pages)."""
    return api.records(tables.read_table(spark, base, "api_pages"))


def date_span(recs: DataFrame) -> DataFrame:
    """First pickup and last dropoff of the records."""
    return recs.agg(F.min("trip_pickup_date_time").alias("start_date"),
                    F.max("trip_dropoff_date_time").alias("end_date"))


def payment_share(recs: DataFrame, normalize_case: bool = False) -> DataFrame:
    """Count and percentage (half up, 2 places) per payment type.

    With ``normalize_case`` types that differ only by case merge (upper case).
    The share divides by the grand total, a window over the aggregated rows:
    one row per payment type, so nothing but those few rows meets in one task,
    and the records are computed once (a scalar subquery would compute them
    a second time).
    """
    pt = F.upper("payment_type") if normalize_case else F.col("payment_type")
    counts = recs.groupBy(pt.alias("payment_type")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("percentage", F.round(F.col("count") * 100.0 / total, 2))
            .orderBy(F.col("count").desc(), F.col("payment_type").asc_nulls_last()))


def total_tips(recs: DataFrame) -> DataFrame:
    """Sum of tips over all records (missing tips skipped), half up to 2 places."""
    return recs.agg(F.round(F.sum("tip_amt"), 2).alias("total_tips"))


def api_paged_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the API's records into a fresh table (append mode) and return the table."""
    target = fresh_dir(spark, "api_trips")
    append_rows(load_api(spark, base), target)
    return spark.read.parquet(target).select(*api.LOADED_COLUMNS)


def api_date_span(spark: SparkSession, base: str) -> DataFrame:
    """First pickup and last dropoff of the API trips."""
    return date_span(load_api(spark, base))


def api_payment_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of API trips per payment type, case-sensitive."""
    return payment_share(load_api(spark, base))


def api_payment_share_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Share of API trips per payment type, ignoring case."""
    return payment_share(load_api(spark, base), normalize_case=True)


def api_total_tips(spark: SparkSession, base: str) -> DataFrame:
    """Total tips of the API trips, to two places."""
    return total_tips(load_api(spark, base))


def compare_with_fetched(spark: SparkSession, base: str, url_template: str) -> DataFrame:
    """Request the API's pages one by one and compare their records with the load from the raw pages.

    ``url_template`` holds ``{resource}`` and ``{page}``. One row per resource of the raw pages:
    what was fetched, and how many rows only one of the two loads has, repeats counted.
    """
    raw = tables.read_table(spark, base, "api_pages").select("resource").distinct()
    fetched_pages = fresh_dir(spark, "fetched_api_pages")  # written first, so no page is requested twice
    append_rows(paged_api.fetch_pages(raw, url_template, api.MAX_PAGES), fetched_pages)
    target = fresh_dir(spark, "fetched_api_trips")
    append_rows(api.records(spark.read.schema(paged_api.PAGE_SCHEMA).parquet(fetched_pages)), target)
    fetched = spark.read.parquet(target).select(*api.LOADED_COLUMNS)
    sums = fetched.groupBy("resource").agg(F.count_distinct("page_number").cast("int").alias("pages_read"),
                                           F.count("*").alias("records"), F.sum("total_amt").alias("total_amt"))
    loaded = load_api(spark, base).select(*api.LOADED_COLUMNS)
    surplus = (fetched.withColumn("one", F.lit(1)).unionByName(loaded.withColumn("one", F.lit(-1)))
               .groupBy(*api.LOADED_COLUMNS).agg(F.sum("one").alias("n")).groupBy("resource")
               .agg(F.sum(F.greatest("n", F.lit(0))).alias("only_fetched"),
                    F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("only_in_table")))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return raw.join(sums, "resource", "left").join(surplus, "resource", "left").select(
        "resource", zero("pages_read"), zero("records"), "total_amt", zero("only_fetched"), zero("only_in_table"))


def append_write(spark: SparkSession, base: str) -> DataFrame:
    """Run the API load twice into one empty table; every record appears twice."""
    target = fresh_dir(spark, "api_trips_appended")
    recs = load_api(spark, base)
    for _ in range(2):
        append_rows(recs, target)
    return spark.read.parquet(target).groupBy("resource").agg(F.count(F.lit(1)).alias("rows"))
