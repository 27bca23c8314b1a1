"""Data-quality checks over the raw tables, and the warehouse's declared tests.

The single-check queries apply one operator of :mod:`fareflow.operators.quality`
to one raw table. :func:`warehouse_tests` declares the warehouse's 33 tests;
:func:`build_and_test` writes every model in dependency order, reads each back
for the next (which also cuts the lineage), runs the tests on the written tables
and fails when any test finds rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import quality
from fareflow.operators.quality import DataTest, DataTestsFailed
from fareflow.plans import warehouse
from fareflow.schemas import PICKUP_COLUMN
from fareflow.session import fresh_dir
from fareflow.sources import tables

#: Rate codes a yellow trip may carry, as text.
ACCEPTED_RATE_CODES = ("1", "2", "3", "4", "5", "6")
#: Shape of a dispatching base code: upper-case B and exactly five digits.
BASE_CODE_PATTERN = "B[0-9]{5}"
#: Service tags a trip may carry in the warehouse.
SERVICE_TYPES = ("Green", "Yellow")


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """For-hire trips without a dispatching base, all columns."""
    return quality.check_not_null(tables.raw_trips(spark, base, "fhv"), "dispatching_base_num")


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Zone names used by more than one zone ID."""
    return quality.check_unique(tables.zones(spark, base), "zone")


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Yellow rate codes outside 1-6, compared as exact text."""
    return quality.check_accepted_values(tables.raw_trips(spark, base, "yellow"), "ratecodeid", ACCEPTED_RATE_CODES)


def check_relationships(spark: SparkSession, base: str) -> DataFrame:
    """Green pickup zone IDs missing from the zone lookup."""
    return quality.check_relationships(tables.raw_trips(spark, base, "green"), "pulocationid",
                                       tables.zones(spark, base), "locationid")


def check_unique_combination(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips sharing vendor, pickup time and pickup zone."""
    return quality.check_unique_combination(tables.raw_trips(spark, base, "yellow"),
                                            ["vendorid", "tpep_pickup_datetime", "pulocationid"])


def check_sign(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips with a negative fare."""
    return quality.check_sign(tables.raw_trips(spark, base, "yellow"), "fare_amount", "non_negative").select(
        "source_file", "tpep_pickup_datetime", "fare_amount", "total_amount")


def check_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Dispatching base codes not shaped like B and five digits."""
    return quality.check_pattern(tables.raw_trips(spark, base, "fhv"), "dispatching_base_num", BASE_CODE_PATTERN)


def check_min_max(spark: SparkSession, base: str) -> DataFrame:
    """Yellow distances outside 0 to 100 miles."""
    return quality.check_min_max(tables.raw_trips(spark, base, "yellow"), "trip_distance", 0, 100).select(
        "source_file", "tpep_pickup_datetime", "trip_distance")


def check_source_freshness(spark: SparkSession, base: str, as_of: str = "2021-01-02 12:00:00") -> DataFrame:
    """Age of the newest pickup of each trip table at ``as_of``: pass, warn or error."""
    parts = [quality.freshness(tables.raw_trips(spark, base, s), name, PICKUP_COLUMN[s], as_of)
             for s, name in (("green", "green_trips"), ("yellow", "yellow_trips"), ("fhv", "fhv_trips"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_table_tests() -> list[DataTest]:
    """Checks declared on the raw tables, run before anything is loaded from them."""
    return [
        DataTest("yellow_trips", "not_null", ("tpep_pickup_datetime",)),
        DataTest("yellow_trips", "not_null", ("vendorid",)),
        DataTest("yellow_trips", "non_negative", ("fare_amount",)),
        DataTest("yellow_trips", "non_negative", ("total_amount",)),
        DataTest("yellow_trips", "min_max", ("trip_distance",), (0, 100)),
        DataTest("yellow_trips", "accepted_values", ("ratecodeid",), ACCEPTED_RATE_CODES),
        DataTest("yellow_trips", "relationships", ("pulocationid",), parent="taxi_zones", parent_column="locationid"),
        DataTest("green_trips", "not_null", ("lpep_pickup_datetime",)),
        DataTest("green_trips", "non_negative", ("fare_amount",)),
        DataTest("green_trips", "min_max", ("trip_distance",), (0, 100)),
        DataTest("green_trips", "relationships", ("pulocationid",), parent="taxi_zones", parent_column="locationid"),
        DataTest("green_trips", "relationships", ("dolocationid",), parent="taxi_zones", parent_column="locationid"),
        DataTest("fhv_trips", "not_null", ("dispatching_base_num",)),
        DataTest("fhv_trips", "pattern", ("dispatching_base_num",), (BASE_CODE_PATTERN,)),
        DataTest("taxi_zones", "unique", ("locationid",)),
        DataTest("taxi_zones", "not_null", ("locationid",)),
        DataTest("taxi_zones", "unique", ("zone",)),
        DataTest("payment_types", "unique", ("payment_type",)),
    ]


def raw_data_checks(spark: SparkSession, base: str) -> DataFrame:
    """Run the raw tables' declared checks in one job: failing rows (or values) per check."""
    raw = {name: tables.read_table(spark, base, name)
           for name in ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types")}
    # Yellow zone IDs arrive as text ('2' or '2.0'); relate them to the lookup by their number.
    raw["yellow_trips"] = raw["yellow_trips"].withColumn(
        "pulocationid", F.col("pulocationid").try_cast("double").try_cast("int"))
    return quality.run_suite(raw_table_tests(), raw)


# ----------------------------------------------------------------------------
# The warehouse's declared tests.


def warehouse_tests() -> list[DataTest]:
    """The 33 tests declared on the warehouse models and the payment lookup."""
    t: list[DataTest] = []
    for stg in ("stg_green_trips", "stg_yellow_trips"):
        t += [DataTest(stg, "not_null", ("vendor_id",)), DataTest(stg, "not_null", ("pickup_datetime",))]
    for model in ("int_trips_dedup", "fct_trips_build"):
        t.append(DataTest(model, "unique", ("trip_id",)))
        t += [DataTest(model, "not_null", (c,)) for c in
              ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")]
        t.append(DataTest(model, "accepted_values", ("service_type",), SERVICE_TYPES))
    t += [DataTest("fct_trips_build", "relationships", (c,), parent="dim_zones", parent_column="location_id")
          for c in ("pickup_location_id", "dropoff_location_id")]
    for model, key in (("dim_zones", "location_id"), ("dim_vendors", "vendor_id"), ("payment_types", "payment_type")):
        t += [DataTest(model, "unique", (key,)), DataTest(model, "not_null", (key,))]
    mart = "fct_monthly_zone_revenue"
    t.append(DataTest(mart, "unique_combination_of_columns", ("pickup_zone", "revenue_month", "service_type")))
    t += [DataTest(mart, "not_null", (c,)) for c in
          ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips")]
    t.append(DataTest(mart, "accepted_values", ("service_type",), SERVICE_TYPES))
    return t


MODEL_ORDER = ("dim_zones", "stg_green_trips", "stg_yellow_trips", "stg_fhv_trips", "int_trips_unioned",
               "int_trips_dedup", "fct_trips_build", "dim_vendors", "fct_monthly_zone_revenue")


def build_models(spark: SparkSession, base: str, out_dir: str,
                 window: tuple[str, str] | None = None, all_models: bool = True) -> dict[str, DataFrame]:
    """Write every model under ``out_dir`` in dependency order; return them read back.

    Each model is built from its inputs' written tables, so a rebuild from the
    same input gives the same tables and no plan grows past one layer. Models
    of one layer do not depend on each other, so their jobs are submitted
    together and Spark runs their tasks side by side. Without ``all_models``
    only the models the declared tests read are written.
    """
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> None:
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)

    def layer(**models) -> None:
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            for f in [pool.submit(save, name, df) for name, df in models.items()]:
                f.result()

    first = dict(dim_zones=warehouse.build_dim_zones(tables.zones(spark, base)),
                 stg_green_trips=warehouse.stage_green(tables.raw_trips(spark, base, "green"), window),
                 stg_yellow_trips=warehouse.stage_yellow(tables.raw_trips(spark, base, "yellow"), window))
    if all_models:
        first["stg_fhv_trips"] = warehouse.stage_fhv(tables.raw_trips(spark, base, "fhv"))
    layer(**first)
    unioned = warehouse.union_trips(written["stg_green_trips"], written["stg_yellow_trips"])
    if all_models:
        layer(int_trips_unioned=unioned)
        unioned = written["int_trips_unioned"]
    layer(int_trips_dedup=warehouse.dedup_trips(unioned, tables.payment_types(spark, base)))
    fct = warehouse.build_fct_trips(written["int_trips_dedup"], written["dim_zones"])
    quality.enforce_contract(fct, warehouse.FCT_TRIPS_CONTRACT)
    layer(fct_trips_build=fct)
    layer(dim_vendors=warehouse.build_dim_vendors(written["fct_trips_build"]),
          fct_monthly_zone_revenue=warehouse.monthly_zone_revenue(written["fct_trips_build"]))
    return written


def run_model_tests(spark: SparkSession, base: str, models: dict[str, DataFrame]) -> DataFrame:
    """Run the declared tests over built models (plus the payment lookup)."""
    inputs = dict(models)
    inputs["payment_types"] = tables.payment_types(spark, base)
    return quality.run_suite(warehouse_tests(), inputs)


def build_and_test(spark: SparkSession, base: str, out_dir: str | None = None,
                   fail_on_test_failure: bool = True) -> DataFrame:
    """Build all models, test them and return (model, rows) plus a ``tests`` row.

    The ``tests`` row counts failing tests. With ``fail_on_test_failure`` a
    failing test raises :class:`DataTestsFailed` after the summary is computed.
    """
    out_dir = out_dir or fresh_dir(spark, "warehouse")
    models = build_models(spark, base, out_dir)
    results = run_model_tests(spark, base, models)
    results.write.mode("overwrite").parquet(f"{out_dir}/_tests")
    results = spark.read.parquet(f"{out_dir}/_tests")
    parts = [models[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
             for name in MODEL_ORDER]
    parts.append(results.agg(F.count_if(F.col("status") == "fail").alias("rows"))
                 .select(F.lit("tests").alias("model"), "rows"))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    summary.write.mode("overwrite").parquet(f"{out_dir}/_summary")
    summary = spark.read.parquet(f"{out_dir}/_summary")
    failing = summary.filter(F.col("model") == "tests").first()["rows"]
    if failing and fail_on_test_failure:
        raise DataTestsFailed(summary, failing)
    return summary


def warehouse_data_tests(spark: SparkSession, base: str, fail_on_test_failure: bool = False) -> DataFrame:
    """The 33 declared tests with failing row counts, over freshly built models.

    With ``fail_on_test_failure`` the run fails with :class:`DataTestsFailed` when any
    test finds rows; the exception carries the report.
    """
    folder = fresh_dir(spark, "warehouse")
    results = run_model_tests(spark, base, build_models(spark, base, folder, all_models=False))
    if not fail_on_test_failure:
        return results
    results.write.parquet(f"{folder}/_tests")
    results = spark.read.parquet(f"{folder}/_tests")
    failing = results.filter(F.col("status") == "fail").count()
    if failing:
        raise DataTestsFailed(results, failing)
    return results


def warehouse_build_and_test(spark: SparkSession, base: str) -> DataFrame:
    """Build and test the warehouse; return the per-model summary even when tests fail.

    The failure is still raised by :func:`build_and_test` for callers that run it
    as a pipeline step; here its summary is the result.
    """
    try:
        return build_and_test(spark, base)
    except DataTestsFailed as failed:
        return failed.summary
