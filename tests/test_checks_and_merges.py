"""Quality checks and incremental strategies on small frames built here."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fareflow.operators import merge, quality
from fareflow.operators.merge import PartitionedTable, VersionedTable
from fareflow.plans import checks, incremental
from fareflow.session import fresh_dir

T = datetime.fromisoformat


def test_checks_pass_clean_data_and_catch_planted_faults(spark):
    clean = spark.createDataFrame([("B00001", 1, 1.0), ("B00002", 2, 2.5)], "base string, id int, fare double")
    faulty = clean.unionByName(spark.createDataFrame(
        [(None, 1, -1.0), ("b00003", None, 120.0), ("B00004 ", 9, None)], clean.schema))
    assert quality.check_not_null(clean, "base").count() == 0
    assert quality.check_not_null(faulty, "base").count() == 1
    assert quality.check_unique(clean, "id").count() == 0
    assert quality.check_unique(faulty, "id").collect()[0]["occurrences"] == 2
    assert quality.check_accepted_values(faulty, "id", [1, 2]).count() == 1
    assert {r[0] for r in quality.check_pattern(faulty, "base", checks.BASE_CODE_PATTERN).collect()} == \
        {"b00003", "B00004 "}
    assert quality.check_sign(faulty, "fare", "non_negative").count() == 1
    assert quality.check_sign(clean, "fare", "positive").count() == 0
    assert quality.check_min_max(faulty, "fare", 0, 100).count() == 2
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert [tuple(r) for r in quality.check_relationships(faulty, "id", parent, "id").collect()] == [(9, 1)]
    assert quality.check_unique_combination(faulty, ["base", "id"]).count() == 0


def test_unique_combination_treats_null_as_a_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", None)], "a string, b int")
    assert [tuple(r) for r in quality.check_unique_combination(df, ["a", "b"]).collect()] == [(None, 1, 2)]


@pytest.mark.parametrize("hours,status", [(23, "pass"), (24, "pass"), (25, "warn"), (49, "error"), (-5, "pass")])
def test_freshness_levels(spark, hours, status):
    as_of = datetime(2021, 1, 2, 12)
    newest = datetime.fromtimestamp(as_of.timestamp() - hours * 3600)
    df = spark.createDataFrame([(newest,)], "ts timestamp_ntz")
    row = quality.freshness(df, "t", "ts", as_of).first()
    assert row["status"] == status and row["age_hours"] == pytest.approx(hours)


def test_insert_only_keeps_copies_inside_the_batch(spark):
    target = spark.createDataFrame([("a",)], "k string")
    batch = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    assert sorted(r[0] for r in merge.insert_only(target, batch, "k").collect()) == ["b", "b"]


def test_upsert_is_idempotent_and_adds_new_columns(spark):
    table = PartitionedTable(spark, fresh_dir(spark, "test_upsert"), "part", F.col("k") % 2)
    table.replace_all(spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "k int, v int"))
    batch = spark.createDataFrame([(2, 21, "x"), (6, 60, "y")], "k int, v int, extra string")
    first = sorted(map(tuple, incremental.upsert_rows(table, batch, ["k"]).select("k", "v", "extra").collect()))
    second = sorted(map(tuple, incremental.upsert_rows(table, batch, ["k"]).select("k", "v", "extra").collect()))
    assert first == second == [(1, 10, None), (2, 21, "x"), (4, 40, None), (6, 60, "y")]


def test_upsert_of_an_arranged_batch_gives_the_same_table(spark):
    rows = lambda days, n: spark.createDataFrame([(f"k{d}", f"2020-01-{d:02d}", n) for d in days], "k string, d string, n int")
    tables_ = [PartitionedTable(spark, fresh_dir(spark, "test_arranged"), "day", F.col("d")) for _ in range(2)]
    for table, arranged in zip(tables_, (False, True)):
        table.replace_all(rows(range(1, 6), 1).unionByName(spark.sql("select 'other', '2020-01-04', 1").toDF("k", "d", "n")), arranged)
        table.upsert(rows(range(4, 8), 2), ["k"], arranged=arranged)
    plain, arranged = (sorted(map(tuple, table.read().select("k", "d", "n").collect())) for table in tables_)
    assert plain == arranged and ("other", "2020-01-04", 1) in arranged and len(arranged) == 8


def test_partitioned_replace_clears_emptied_partitions(spark):
    table = PartitionedTable(spark, fresh_dir(spark, "test_replace"), "month", F.trunc(F.to_date("ts"), "month"))
    table.replace_all(spark.createDataFrame(
        [(T("2020-02-10 00:00:00"), 1), (T("2020-03-05 00:00:00"), 2), (T("2020-03-20 00:00:00"), 3),
         (T("2020-04-02 00:00:00"), 4)], "ts timestamp_ntz, v int"))
    out = incremental.replace_interval_rows(table, table.read().limit(0), "ts", "2020-03-01 00:00:00",
                                            "2020-04-01 00:00:00")
    assert sorted(r["v"] for r in out.collect()) == [1, 4]
    assert table.newest("ts") == T("2020-04-02 00:00:00")


def test_delete_insert_replaces_whole_key_groups(spark):
    target = spark.createDataFrame([("f1", 1), ("f2", 2), ("f2", 3)], "f string, v int")
    batch = spark.createDataFrame([("f2", 9), ("f3", 8)], "f string, v int")
    assert sorted(map(tuple, merge.delete_insert(target, batch, "f").collect())) == [("f1", 1), ("f2", 9), ("f3", 8)]


def test_truncate_insert_keeps_the_schema(spark):
    table = VersionedTable(spark, fresh_dir(spark, "test_truncate"))
    table.commit(spark.createDataFrame([(1, "a")], "id int, name string"))
    out = incremental.truncate_insert_rows(table, spark.createDataFrame([("b", 2)], "NAME string, ID bigint"))
    assert out.schema.simpleString() == "struct<id:int,name:string>"
    assert [tuple(r) for r in out.collect()] == [(2, "b")]


def test_replace_interval_without_fresh_rows_removes_the_old(spark):
    target = spark.createDataFrame([(T("2020-02-29 23:00:00"), 1), (T("2020-03-05 00:00:00"), 2),
                                    (None, 3), (T("2020-04-01 00:00:00"), 4)], "ts timestamp_ntz, v int")
    fresh = target.limit(0)
    out = merge.replace_interval(target, fresh, "ts", "2020-03-01 00:00:00", "2020-04-01 00:00:00")
    assert sorted(r["v"] for r in out.collect()) == [1, 3, 4]


def test_high_water_is_strict_and_empty_target_is_first_run(spark):
    src = spark.createDataFrame([(T("2020-01-01 00:00:00"),), (T("2020-01-02 00:00:00"),)], "ts timestamp_ntz")
    tgt = src.limit(1)
    assert merge.high_water_increment(tgt, src, "ts").count() == 1
    assert merge.high_water_increment(src.limit(0), src, "ts").count() == 2
    assert merge.high_water_increment(None, src, "ts").count() == 2
    assert merge.high_water_increment(tgt, src, "ts", lookback="1 second").count() == 2


def test_scd2_history(spark):
    schema = "id int, a string, b string"
    table = VersionedTable(spark, fresh_dir(spark, "test_scd2"))
    incremental.apply_snapshot(table, spark.createDataFrame([(1, "x", None), (2, "y", "p"), (3, "z", "q")], schema),
                               "id", ["a", "b"], date(2024, 1, 1))
    hist = incremental.apply_snapshot(table, spark.createDataFrame([(1, "x", None), (2, "y", "P"), (4, "w", "r")],
                                                                   schema), "id", ["a", "b"], date(2024, 2, 1))
    got = sorted((r["id"], r["b"], r["valid_from"], r["valid_to"], r["is_current"]) for r in hist.collect())
    assert got == sorted([
        (1, None, date(2024, 1, 1), None, True),
        (2, "p", date(2024, 1, 1), date(2024, 2, 1), False),
        (2, "P", date(2024, 2, 1), None, True),
        (3, "q", date(2024, 1, 1), date(2024, 2, 1), False),
        (4, "r", date(2024, 2, 1), None, True),
    ])


def test_refresh_fact_respects_protection(spark, data_root):
    from fareflow.plans import warehouse

    fct = warehouse.fct_trips(spark, f"{data_root}/sf0.001")
    table = incremental.trips_by_month(spark, fresh_dir(spark, "test_fact"))
    cut = fct.filter(F.col("pickup_datetime") < F.lit("2020-01-01").cast("timestamp_ntz"))
    incremental.refresh_fact(table, cut)
    kept = incremental.refresh_fact(table, fct, full_refresh=True, protected=True).count()
    assert kept == cut.count()
    assert incremental.refresh_fact(table, fct, full_refresh=True).count() == fct.count()


def test_only_scratch_folders_made_here_are_deleted(spark, data_root):
    from fareflow.session import discard

    made = fresh_dir(spark, "test_scratch")
    spark.range(3).write.parquet(made)
    discard(spark, made)
    with pytest.raises(ValueError):
        discard(spark, f"{data_root}/sf0.001")


def test_append_new_columns(spark):
    facts = spark.createDataFrame([(1, 10.0)], "zone int, amount double")
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "zone int, name string")
    widened = merge.append_new_columns(zones, facts)
    assert widened.columns == ["zone", "name", "amount"]
    assert [r["amount"] for r in widened.collect()] == [None, None]


def test_merges_keep_rows_of_the_partition_without_a_value(spark):
    kind = "id int, day string, v int"
    start = spark.createDataFrame([(1, None, 0), (2, None, 0), (3, "a", 0)], kind)
    for change in ("upsert", "delete_insert"):
        table = merge.PartitionedTable(spark, fresh_dir(spark, "test_null_partition"), "part", F.col("day"))
        table.replace_all(start)
        getattr(table, change)(spark.createDataFrame([(9, None, 1)], kind), ["id"] if change == "upsert" else "id")
        assert sorted(r["id"] for r in table.read().collect()) == [1, 2, 3, 9]


def test_fact_gains_columns_but_keeps_its_contract(spark, data_root):
    from fareflow.operators.quality import ContractViolation
    from fareflow.plans import incremental, warehouse

    fact = warehouse.fct_trips(spark, f"{data_root}/sf0.001")
    table = incremental.trips_by_month(spark, fresh_dir(spark, "test_fact"))
    incremental.refresh_fact(table, fact.where("pickup_datetime < '2020-06-01'"))
    after = incremental.refresh_fact(table, fact.withColumn("source", F.lit("new")))
    assert {r["source"] for r in after.select("source").distinct().collect()} == {None, "new"}
    with pytest.raises(ContractViolation):
        incremental.refresh_fact(table, fact.drop("vendor_id"))


def test_a_line_break_at_the_end_breaks_a_pattern(spark):
    from fareflow.operators.quality import DataTest, check_pattern, run_suite

    table = spark.createDataFrame([("B12345",), ("B12345\n",), ("xB12345",), (None,)], "code string")
    assert {r["code"] for r in check_pattern(table, "code", "B[0-9]{5}").collect()} == {"B12345\n", "xB12345"}
    (found,) = run_suite([DataTest("t", "pattern", ("code",), ("B[0-9]{5}",))], {"t": table}).collect()
    assert found["failing_rows"] == 2


def test_failing_data_tests_can_fail_the_run(spark, data_root):
    from fareflow.operators.quality import DataTestsFailed
    from fareflow.plans import checks

    with pytest.raises(DataTestsFailed) as failed:
        checks.warehouse_data_tests(spark, f"{data_root}/sf0.001", fail_on_test_failure=True)
    assert failed.value.summary.count() == 33 and failed.value.failing > 0
