"""Incremental jobs on warehouse tables.

Large tables (the trip fact, raw trips) are
:class:`~fareflow.operators.merge.PartitionedTable` objects: a merge rewrites only
the partitions its batch touches. Small tables replaced as a whole (a truncated
table, the zone history) are :class:`~fareflow.operators.merge.VersionedTable`
objects: each change commits a new version folder. Reruns with the same input
give the same contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import month_start
from fareflow.operators import merge
from fareflow.operators.merge import PartitionedTable, VersionedTable
from fareflow.operators.quality import enforce_contract
from fareflow.schemas import FCT_TRIPS_CONTRACT


def trips_by_month(spark: SparkSession, path: str) -> PartitionedTable:
    """A trip table partitioned by pickup month; the trip key fixes the month, so
    merges on ``trip_id`` rewrite only the months a batch touches."""
    return PartitionedTable(spark, path, "pickup_month", month_start("pickup_datetime"))


def refresh_fact(table: PartitionedTable, fresh_fact: DataFrame, full_refresh: bool = False,
                 protected: bool = False, lookback: str | None = None, arranged: bool = False) -> DataFrame:
    """Refresh the trip fact from a freshly built fact frame.

    * incremental (default): keep fresh rows with a pickup strictly after the
      table's latest pickup (one mark for both services, read from the newest
      month only), replace rows with the same ``trip_id``, add new columns; an
      absent or empty table loads all;
    * ``full_refresh``: rebuild from scratch, unless the table is ``protected``,
      in which case it is returned unchanged.

    All declared columns must be there with their types; further ones are added to the table.
    ``arranged`` says that the trips of a pickup month already lie together in ``fresh_fact``.
    """
    declared = {f.name for f in FCT_TRIPS_CONTRACT.fields}
    enforce_contract(fresh_fact.select(*[c for c in fresh_fact.columns if c in declared]), FCT_TRIPS_CONTRACT)
    if full_refresh:
        if protected and table.exists():
            return table.read()
        return table.replace_all(fresh_fact, arranged)
    mark = table.newest("pickup_datetime") if table.exists() else None
    if mark is None:
        return table.replace_all(fresh_fact, arranged)
    cut = F.lit(mark).cast("timestamp_ntz")
    if lookback:
        cut = cut - F.expr(f"INTERVAL {lookback}")
    return table.upsert(fresh_fact.filter(F.col("pickup_datetime") > cut), ["trip_id"], arranged=arranged)


def upsert_rows(table: PartitionedTable, batch: DataFrame, keys: Sequence[str], arranged: bool = False) -> DataFrame:
    """Replace rows whose keys occur in ``batch`` and insert the rest (touched partitions only)."""
    return table.upsert(batch, keys, arranged=arranged)


def delete_insert_rows(table: PartitionedTable, batch: DataFrame, key: str) -> DataFrame:
    """Remove every row whose ``key`` value occurs in ``batch``, then insert ``batch``.

    Partition the table by ``key`` itself so the batch's keys name the partitions to rewrite.
    """
    return table.delete_insert(batch, key)


def truncate_insert_rows(table: VersionedTable, rows: DataFrame) -> DataFrame:
    """Replace all rows, keeping the table's column names, order and types."""
    current = table.current()
    if current is None:
        return table.commit(rows)
    return table.commit(merge.conform(rows, current.schema))


def replace_interval_rows(table: PartitionedTable, fresh: DataFrame, ts: str, lo: str, hi: str) -> DataFrame:
    """Swap the rows of ``[lo, hi)`` on ``ts`` for freshly computed ones; only the
    partitions overlapping the interval are rewritten, by one writer at a time."""
    with table.only_writer():
        return table.replace_interval(fresh, ts, lo, hi)


def apply_snapshot(table: VersionedTable, snapshot: DataFrame, key: str, tracked: Sequence[str],
                   as_of: date) -> DataFrame:
    """Fold a snapshot taken at ``as_of`` into a type-2 history table."""
    return table.commit(merge.scd2(table.current(), snapshot, key, tracked, as_of))


def totals_by(df: DataFrame, group: str | F.Column, amount: str = "total_amount") -> DataFrame:
    """Row count and decimal total per group, for reconciling a table after a write."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                 F.sum(amount).cast("decimal(28,3)").alias("total"))
