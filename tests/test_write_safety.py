"""Writes that must leave a trace or keep others out: table locks, the status of a backfill, protected tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fareflow.operators.merge import PartitionedTable
from fareflow.plans import incremental


def test_an_interval_is_replaced_by_one_writer_at_a_time(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/trips", "day", F.to_date("at"))
    rows = spark.sql("select timestamp_ntz'2020-01-01 10:00:00' as at, 1 as n")
    table.replace_all(rows)
    interval = ("at", "2020-01-01 00:00:00", "2020-01-02 00:00:00")
    newer = rows.withColumn("n", F.lit(2))
    with table.only_writer(), pytest.raises(RuntimeError, match="another job"):
        incremental.replace_interval_rows(table, newer, *interval)
    assert [r["n"] for r in table.read().collect()] == [1]
    assert [r["n"] for r in incremental.replace_interval_rows(table, newer, *interval).collect()] == [2]
    assert not os.path.exists(f"{tmp_path}/trips.lock")
