"""Fact and mart after arriving and replaced files equal a build from the files then valid."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fareflow.plans import file_updates, incremental, warehouse
from fareflow.session import fresh_dir
from fareflow.sources import tables
from tests.conftest import rows_of


def test_updates_equal_full_builds(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    payments, zones = tables.payment_types(spark, base), warehouse.dim_zones(spark, base)
    trips = warehouse.union_trips(*warehouse.staged(spark, base))
    share = F.pmod(F.xxhash64("total_amount", "dropoff_datetime"), F.lit(3))
    build = lambda rows: warehouse.build_fct_trips(warehouse.dedup_trips(rows, payments), zones)

    fact = incremental.trips_by_month(spark, fresh_dir(spark, "test_updated_fact"))
    mart = file_updates.mart_by_month(spark, fresh_dir(spark, "test_updated_mart"))
    mart.replace_all(warehouse.monthly_zone_revenue(fact.replace_all(build(trips.filter(share == 0)))))

    def check(valid):
        want = build(valid)
        assert rows_of(fact.read().select(*want.columns)) == rows_of(want)
        revenue = warehouse.monthly_zone_revenue(want)
        assert rows_of(mart.read().select(*revenue.columns)) == rows_of(revenue)

    file_updates.update_trips(fact, mart, trips.filter(share == 1), None, payments, zones)
    check(trips.filter(share <= 1))
    left = trips.filter(share == 1)  # the first delivery is withdrawn, trips without any other row go
    changed, _ = file_updates.update_trips(fact, mart, trips.filter(share == 0), left, payments, zones)
    check(left)
    report = file_updates.trip_changes_report(changed).groupBy("change").count().collect()
    assert "removed" in {r["change"] for r in report}


def test_added_rows_stay_in_place_while_their_changes_are_found(spark):
    before = spark.sql("select * from values ('a', 1), ('b', 1) as t(id, n)")
    after = spark.sql("select * from values ('a', 1), ('b', 2), ('c', 1) as t(id, n)")
    changes = file_updates._changes(before, after, ["id"], removals=False)
    assert "Exchange hashpartitioning" not in changes._jdf.queryExecution().executedPlan().toString()
    found = {(r["before"] and tuple(r["before"]), tuple(r["after"])) for r in changes.collect()}
    assert found == {(("b", 1), ("b", 2)), (None, ("c", 1))}
