"""Paged API reads, stream windows, file loads and sketches on inputs built here."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from fareflow.plans import api_reports, sketches
from fareflow.session import fresh_dir
from fareflow.sources import api, files

T = datetime.fromisoformat


# Made-up API pages: a resource with a duplicate fetch, an empty page and a stray page after it.
def _record(pay, tip=1.0):
    r = {"vendor_name": "VTS", "Trip_Pickup_DateTime": "2009-06-01T00:28:00Z",
         "Trip_Dropoff_DateTime": "2009-06-01T00:44:00Z", "Payment_Type": pay, "Fare_Amt": 5.0, "Total_Amt": 6.0}
    if tip is not None:
        r["Tip_Amt"] = tip
    return r


def _pages(spark):
    rows = [
        (1, "r1", 1, T("2026-01-01 00:00:01"), json.dumps([_record("CASH"), _record("Cash", None)])),
        (2, "r1", 1, T("2026-01-01 00:00:09"), json.dumps([_record("CASH"), _record("Cash", None)])),
        (3, "r1", 2, T("2026-01-01 00:00:02"), json.dumps([_record("Credit", 2.5)])),
        (4, "r1", 3, T("2026-01-01 00:00:03"), " [ ] "),
        (5, "r1", 4, T("2026-01-01 00:00:04"), json.dumps([_record("Dispute")])),
        *[(10 + p, "r2", p, T("2026-01-01 00:00:05"), json.dumps([_record("No Charge")])) for p in range(1, 14)],
    ]
    return spark.createDataFrame(rows, "page_id bigint, resource string, page_number int, fetched_at timestamp_ntz, "
                                       "body string")


def test_pages_stop_at_first_empty_page_or_cap(spark):
    recs = api.records(_pages(spark))
    counts = {r["resource"]: r["count"] for r in recs.groupBy("resource").count().collect()}
    assert counts == {"r1": 3, "r2": 11}
    assert recs.filter(F.col("payment_type") == "Dispute").count() == 0
    assert recs.filter(F.col("tip_amt").isNull()).count() == 1
    assert recs.first()["trip_pickup_date_time"] == T("2009-06-01 00:28:00")


def test_page_bodies_are_not_shuffled(spark):
    path = fresh_dir(spark, "test_pages")
    _pages(spark).write.parquet(path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tips = api.records(spark.read.parquet(path)).agg(F.sum("tip_amt"))
        plan = tips._jdf.queryExecution().optimizedPlan().toString()
        assert tips.first()[0] is not None
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above_the_join = plan[:plan.index("Join Inner") + 1]
    assert "body" not in above_the_join
    join_sides = plan[plan.index("Join Inner"):].splitlines()[1]
    assert "body" not in join_sides


def test_payment_share_by_case(spark):
    recs = api.records(_pages(spark))
    exact = {r["payment_type"]: (r["count"], r["percentage"]) for r in api_reports.payment_share(recs).collect()}
    assert exact == {"CASH": (1, 7.14), "Cash": (1, 7.14), "Credit": (1, 7.14), "No Charge": (11, 78.57)}
    merged = {r["payment_type"]: r["count"] for r in api_reports.payment_share(recs, True).collect()}
    assert merged == {"CASH": 2, "CREDIT": 1, "NO CHARGE": 11}
    assert api_reports.total_tips(recs).first()["total_tips"] == 14.5


# Made-up topic messages for window tests.
def _topic(spark, events):
    rows = []
    for i, (ts, zone, extra) in enumerate(events):
        body = f'{{"lpep_pickup_datetime": "{ts}", "PULocationID": {zone}, "total_amount": 10.0{extra}}}'
        rows.append((i, "t", T("2025-10-01 00:00:00"), body))
    return spark.createDataFrame(rows, "offset bigint, topic string, broker_time timestamp_ntz, value string")


def _topic_folder(spark, values, parts=3):
    """A data folder whose topic table is a folder of files; the messages are made up for the test."""
    base = fresh_dir(spark, "test_topic")
    rows = [(i, "t", T("2025-10-01 00:00:00"), v) for i, v in enumerate(values)]
    topic = spark.createDataFrame(rows, "offset bigint, topic string, broker_time timestamp_ntz, value string")
    topic.repartition(parts).write.parquet(f"{base}/trip_messages.parquet")
    return base


def _write_month(folder, name, rows, header):
    os.makedirs(folder, exist_ok=True)
    pd.DataFrame(rows, columns=header).to_csv(os.path.join(folder, name), index=False, compression="gzip")


def test_drifting_parquet_widens_and_fills(spark):
    root = fresh_dir(spark, "test_drift")
    spark.createDataFrame([(1, 2)], "Passenger_Count int, a int").write.parquet(f"{root}/m1")
    spark.createDataFrame([(1.5,)], "passenger_count double").write.parquet(f"{root}/m2")
    df = files.read_parquet_drifting(spark, [f"{root}/m1", f"{root}/m2"])
    assert df.schema["passenger_count"].dataType.simpleString() == "double"
    assert sorted(map(tuple, df.select("passenger_count", "a").collect()), key=str) == [(1.0, 2), (1.5, None)]


def test_sketches_are_within_their_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = {(r["service"], r["source_file"]): r["zone_pairs"] for r in sketches.approx_distinct_zone_pairs(spark, base).collect()}
    yellow = spark.read.parquet(f"{base}/yellow_trips.parquet").select(
        "source_file", F.col("pulocationid").cast("double").cast("int").alias("pu"),
        F.col("dolocationid").cast("double").cast("int").alias("do")).dropna()
    exact = {("yellow", r[0]): r[1] for r in yellow.distinct().groupBy("source_file").count().collect()}
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    q = {r["service"]: r for r in sketches.trip_duration_quantiles(spark, base).collect()}
    d = sorted(r["seconds"] for r in sketches.trip_durations(spark, base).filter("service = 'fhv'").collect())
    n = len(d)
    for p, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
        lo, hi = d.index(q["fhv"][name]), n - 1 - d[::-1].index(q["fhv"][name])
        assert min(abs(lo - p * n), abs(hi - p * n)) <= 0.01 * n or lo <= p * n <= hi


def _brute_force_sessions(events, gap_s=300):
    out = []
    for zone in sorted({z for _, z, _ in events}):
        times = sorted((t, a) for t, z, a in events if z == zone)
        start, last, n, total = None, None, 0, None
        for t, a in times:
            if last is not None and (t - last).total_seconds() <= gap_s:
                last, n = t, n + 1
            else:
                if start is not None:
                    out.append((start, last, zone, n, total))
                start, last, n, total = t, t, 1, None
            if a is not None:
                total = (total or 0.0) + a
        out.append((start, last, zone, n, total))
    return sorted((s, e, z, n, None if v is None else round(v, 6)) for s, e, z, n, v in out)


def test_pages_fetched_by_the_data_source(spark):
    from fareflow.sources import paged_api

    # Made-up API pages served as files: r1 ends at page 3 (a stray page 4 follows), r2 runs past the cap.
    root = fresh_dir(spark, "test_api_files").replace("file:", "")
    pages = {("r1", 1): [_record("CASH"), _record("Cash")], ("r1", 2): [_record("Credit")], ("r1", 3): [],
             ("r1", 4): [_record("Dispute")], **{("r2", p): [_record("No Charge")] for p in range(1, 14)}}
    for (resource, page), records in pages.items():
        os.makedirs(f"{root}/{resource}", exist_ok=True)
        with open(f"{root}/{resource}/{page}.json", "w") as out:
            json.dump(records, out)
    paged_api.register(spark)
    fetched = (spark.read.format("paged_api").option("url_template", f"file://{root}/{{resource}}/{{page}}.json")
               .option("resources", json.dumps(["r1", "r2", "r3", " a, b/c "])).option("max_pages", 11).load())
    # one row per page up to the first empty one
    assert {r["resource"]: r["count"] for r in fetched.groupBy("resource").count().collect()} == {"r1": 3, "r2": 11, "r3": 1, " a, b/c ": 1}
    recs = api.records(fetched)
    counts = {r["resource"]: r["count"] for r in recs.groupBy("resource").count().collect()}
    assert counts == {"r1": 3, "r2": 11}


def test_no_page_is_requested_beyond_the_block_of_the_first_empty_one():
    from fareflow.sources import paged_api

    asked = []  # made-up API: two pages with records, then empty ones
    request = lambda url: asked.append(url) or ("[{}]" if int(url.rsplit("=")[-1]) < 3 else "[]")
    got = [number for number, *_ in paged_api.pages_of("a, b", "api/{resource}?page={page}", 11, block=2, request=request)]
    assert got == [1, 2, 3] and sorted(asked) == [f"api/a%2C%20b?page={i}" for i in range(1, 5)]


def test_loads_take_columns_and_types_from_the_records(spark):
    from fareflow.plans import api_loads

    table = fresh_dir(spark, "test_loads")
    rows = lambda *texts: spark.createDataFrame([("r", 1, x) for x in texts], "resource string, page_number int, r string").select(
        "resource", "page_number", F.parse_json("r").alias("record"))
    first = rows('{"At": "2024-01-01T00:00:00Z", "n": 1, "x": "5", "none": null}', '{"At": "2024-01-02T00:00:00Z", "n": 2}')
    second = rows('{"At": "2024-01-02T00:00:00Z", "n": 9.5}', '{"At": "2024-01-03T00:00:00Z", "n": 2.0, "x": 7, "newField": true}')
    api_loads.load_newer_records(spark, table, first, "At")
    for _ in range(2):
        loaded = api_loads.load_newer_records(spark, table, second, "At")
        assert loaded.count() == 3
    assert sorted(map(tuple, api_loads.column_report(loaded).collect())) == [
        ("at", "timestamp", 3, 1), ("n", "double", 3, 1), ("new_field", "string", 1, 2), ("x", "string", 2, 1)]


def test_inferred_records_equal_declared_records(spark, data_root):
    for folder in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data_root}/{folder}/api_pages.parquet")
        inferred = api.typed_records(api.json_records(pages)).select(*api.LOADED_COLUMNS)
        declared = api.records(pages).select(*api.LOADED_COLUMNS)
        assert sorted(map(tuple, inferred.collect()), key=str) == sorted(map(tuple, declared.collect()), key=str)
