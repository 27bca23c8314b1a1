"""Written layouts and the physical plans behind them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fareflow.operators import layout
from fareflow.plans import layouts, reports, warehouse
from fareflow.session import fresh_dir
from fareflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_even_files(spark, data_root):
    out = layouts.repartitioned_parquet_write(spark, f"{data_root}/sf0.01").collect()
    rows = [r["rows"] for r in out]
    assert len(rows) == 4 and max(rows) - min(rows) <= 0.01 * sum(rows) / 4 + 8


def test_even_shares_reach_their_task_without_a_shuffle(spark):
    rows = spark.range(0, 1003, 1, 5).withColumn("text", F.col("id").cast("string"))
    shares = layout.even_shares(rows, fresh_dir(spark, "test_shares"), 3)
    assert "Exchange" not in _plan(shares)
    sizes = [r["count"] for r in shares.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 5
    assert sorted(shares.collect()) == sorted(rows.collect())


def test_coalesced_files_do_not_shuffle(spark, data_root):
    fhv = tables.raw_trips(spark, f"{data_root}/sf0.01", "fhv")
    assert "Exchange" not in _plan(fhv.coalesce(2))
    out = layouts.coalesced_parquet_write(spark, f"{data_root}/sf0.01").collect()
    assert len(out) <= 2 and sum(r["rows"] for r in out) == fhv.count()


def test_partitioned_copy_prunes_day_folders(spark, data_root):
    path = fresh_dir(spark, "test_copy")
    copy = layouts.partitioned_copy(spark, tables.raw_trips(spark, f"{data_root}/sf0.01", "yellow"), path)
    q = layouts.vendors_in_dropoff_range(copy)
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    files = q._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert files is not None
    inside = [d for d in os.listdir(path.replace("file:", "")) if d.startswith("dropoff_date=")]
    assert len(inside) > 20


def test_each_partition_file_is_sorted_by_vendor(spark, data_root):
    path = fresh_dir(spark, "test_sorted")
    layouts.partitioned_copy(spark, tables.raw_trips(spark, f"{data_root}/sf0.01", "yellow"), path)
    df = spark.read.parquet(path).withColumn("f", F.col("_metadata.file_path")).select("f", "vendorid").collect()
    by_file: dict[str, list] = {}
    for r in df:
        by_file.setdefault(r["f"], []).append(r["vendorid"])
    for values in by_file.values():
        non_null = [v for v in values if v is not None]
        assert non_null == sorted(non_null)


def test_expire_twice_removes_nothing_more(spark, data_root):
    table = layout.DayPartitionedTable(spark, fresh_dir(spark, "test_expire"), "pickup_date")
    green = tables.raw_trips(spark, f"{data_root}/sf0.001", "green")
    table.write(green.withColumn("pickup_date", F.to_date("lpep_pickup_datetime")))
    first = table.expire("2021-01-01", 365)
    assert first and max(first).isoformat() < "2020-01-02"
    assert table.expire("2021-01-01", 365) == []


def test_ingestion_partitions_accumulate(spark, data_root):
    path = fresh_dir(spark, "test_ingest_date")
    fhv = tables.raw_trips(spark, f"{data_root}/sf0.001", "fhv")
    layouts.load_with_ingestion_date(fhv, path, "2026-01-05 08:00:00")
    layouts.load_with_ingestion_date(fhv, path, "2026-01-06 08:00:00")
    layouts.load_with_ingestion_date(fhv, path, "2026-01-06 09:00:00")
    counts = {str(r[0]): r[1] for r in layout.partition_counts(spark, path, "ingestion_date", "date").collect()}
    assert counts == {"2026-01-05": fhv.count(), "2026-01-06": fhv.count()}


def test_filters_and_columns_reach_the_scan(spark, data_root):
    q = reports.report_trips_on_day(spark, f"{data_root}/sf0.01")
    plan = _plan(q)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_dedup_limits_groups_before_the_shuffle(spark, data_root):
    plan = _plan(warehouse.int_trips_dedup(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "BroadcastHashJoin" in plan


def test_fact_joins_zones_by_broadcast(spark, data_root):
    plan = _plan(warehouse.fct_trips(spark, f"{data_root}/sf0.01"))
    assert plan.count("BroadcastHashJoin") >= 3


def test_trips_move_to_their_month_before_keys_and_names_are_added(spark, data_root):
    plan = _plan(warehouse.fct_trips(spark, f"{data_root}/sf0.001", by_month=True))
    above, below = plan.split("REBALANCE_PARTITIONS_BY_COL")
    assert "md5(" in above and "BroadcastHashJoin" in above
    assert "md5(" not in below.split("Scan parquet")[0]


def test_trips_are_deduplicated_and_laid_out_by_month_in_one_shuffle(spark, data_root):
    plan = _plan(warehouse.fct_trips(spark, f"{data_root}/sf0.001", by_month=True))
    assert plan.count("Exchange hashpartitioning") == 1
