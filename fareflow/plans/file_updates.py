"""Bring the trip fact and the revenue mart up to date when monthly files arrive or are corrected.

A change travels along the keys it touches. The keys of the files' trips are judged again,
among all rows that compete for them; the fact replaces only trips whose row differs, and
the mart only groups that such a key belongs to. Months without such a key are not read.

The mart's groups follow from the files, not from what the fact has just changed. So a run
that died between the two tables is made good by repeating it, and a repeated run that
finds nothing to change writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import month_start, surrogate_key
from fareflow.operators.merge import PartitionedTable, one_of
from fareflow.plans import warehouse
from fareflow.session import fresh_dir

MART_KEY = ["pickup_zone", "revenue_month", "service_type"]


def mart_by_month(spark: SparkSession, path: str) -> PartitionedTable:
    """A revenue mart partitioned by its month."""
    return PartitionedTable(spark, path, "mart_month", F.col("revenue_month"))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once: what it reads is about to be replaced."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _differs(a: str, b: str, columns: list[str]) -> Column:
    """Whether the structs ``a`` and ``b`` differ in any column; NULL equals NULL."""
    same = F.lit(True)
    for name in columns:
        same = same & F.col(f"{a}.{name}").eqNullSafe(F.col(f"{b}.{name}"))
    return ~same


def _changes(before: DataFrame, after: DataFrame, keys: list[str], removals: bool = True) -> DataFrame:
    """(before, after): rows of either table whose key the other lacks, or holds with other values.

    Without ``removals``, ``after`` is known to hold every key of ``before``. Its rows then stay
    where they are if ``before`` is small enough to be sent to them.
    """
    keyed = lambda df, name: df.select(F.struct(*df.columns).alias(name), *[F.col(key).alias(f"{name}_{key}") for key in keys])
    match = F.lit(True)
    for key in keys:
        match = match & (F.col(f"before_{key}") == F.col(f"after_{key}"))
    pairs = (keyed(before, "before").join(keyed(after, "after"), match, "full_outer" if removals else "right_outer")
             .select("before", "after"))
    return pairs.filter(F.col("before").isNull() | F.col("after").isNull() | _differs("before", "after", after.columns))


def _apply(table: PartitionedTable, changes: DataFrame, keys: list[str], arranged: bool = False) -> None:
    """Write ``changes``, a written table of (before, after), to ``table``; without any, nothing is written.

    ``arranged`` says that the rows of a partition already lie together in ``changes``.
    """
    gone = changes.filter(F.col("after").isNull()).select("before.*")
    if changes.isEmpty():
        return
    fresh = changes.filter(F.col("after").isNotNull()).select("after.*")
    table.upsert(fresh, keys, None if gone.isEmpty() else gone, arranged)


def update_trips(fact: PartitionedTable, mart: PartitionedTable, trips: DataFrame, rivals: DataFrame | None,
                 payment_types: DataFrame, dim_zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge the keys of ``trips`` again and carry the outcome into fact and mart.

    ``trips`` are staged trips of the files that arrived or were replaced (see
    :func:`fareflow.plans.warehouse.union_trips`). ``rivals`` are all staged trips that may
    hold these keys now. Files that only add trips need none: the fact's own rows stand for
    the older trips, because the row kept among old and new ones is the best of the new
    and the one kept before.

    Returns the changed trips and the changed mart rows, each as (before, after) with NULL for
    a row that was not there or is gone.
    """
    keys = _kept(trips.select(*warehouse.TRIP_KEY).distinct(), "touched_trips").withColumn(
        "trip_id", surrogate_key(*warehouse.TRIP_KEY))
    current = fact.rows_near(keys).join(keys.select("trip_id"), "trip_id", "left_semi")
    only_added = rivals is None
    if only_added:
        current = _kept(current, "held_trips")  # few rows, needed twice: here and to find the changes
        rivals = trips.unionByName(current.select(*trips.columns))
    else:
        months = [r[0] for r in keys.select(month_start("pickup_datetime").alias("month")).distinct().collect()]
        rivals = (rivals.withColumn("rival_month", month_start("pickup_datetime")).filter(one_of("rival_month", months))
                  .drop("rival_month").withColumn("rival_id", surrogate_key(*warehouse.TRIP_KEY))
                  .join(keys.select("trip_id"), F.col("rival_id") == F.col("trip_id"), "left_semi").drop("rival_id"))
    fresh = warehouse.build_fct_trips(warehouse.dedup_trips(rivals, payment_types, by_month=only_added), dim_zones)
    trip_changes = _kept(_changes(current.select(*fresh.columns), fresh, ["trip_id"], removals=not only_added),
                         "changed_trips")
    _apply(fact, trip_changes, ["trip_id"], arranged=only_added)

    zone = dim_zones.select(F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"))
    groups = (keys.join(zone, "pickup_location_id", "left")
              .select(F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("pickup_zone"),
                      month_start("pickup_datetime").alias("revenue_month"), "service_type").distinct())
    groups = _kept(groups, "touched_groups")
    members = fact.rows_near(keys)
    grouped = groups.select(F.col("pickup_zone").alias("group_zone"), "revenue_month", F.col("service_type").alias("group_service"))
    members = members.join(grouped, (F.coalesce(members["pickup_zone"], F.lit("Unknown Zone")) == F.col("group_zone"))
                           & (month_start("pickup_datetime") == F.col("revenue_month"))
                           & (members["service_type"] == F.col("group_service")), "left_semi")
    recomputed = warehouse.monthly_zone_revenue(members)
    held = mart.rows_near(groups).join(groups, MART_KEY, "left_semi")
    mart_changes = _kept(_changes(held.select(*recomputed.columns), recomputed, MART_KEY), "changed_revenue")
    _apply(mart, mart_changes, MART_KEY)
    return trip_changes, mart_changes


def revenue_changes(changes: DataFrame) -> DataFrame:
    """Mart rows whose trip count or total changed, with both values before and after."""
    count, total = "total_monthly_trips", "revenue_monthly_total_amount"
    return (changes.filter(_differs("before", "after", [count, total]))
            .select(*[F.coalesce(f"after.{key}", f"before.{key}").alias(key) for key in MART_KEY],
                    F.coalesce(f"before.{count}", F.lit(0)).alias("trips_before"),
                    F.coalesce(f"after.{count}", F.lit(0)).alias("trips_after"),
                    F.col(f"before.{total}").alias("total_before"), F.col(f"after.{total}").alias("total_after")))


def trip_changes_report(changes: DataFrame) -> DataFrame:
    """Trips that an update removed or replaced, with dropoff and total before and after."""
    return (changes.filter(F.col("before").isNotNull())
            .select(*[F.col(f"before.{key}").alias(key) for key in warehouse.TRIP_KEY],
                    F.when(F.col("after").isNull(), "removed").otherwise("replaced").alias("change"),
                    F.col("before.dropoff_datetime").alias("dropoff_before"), F.col("after.dropoff_datetime").alias("dropoff_after"),
                    F.col("before.total_amount").alias("total_before"), F.col("after.total_amount").alias("total_after")))
