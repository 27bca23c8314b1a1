"""Edge cases of the warehouse models on small frames built here."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareflow.operators.quality import ContractViolation, enforce_contract
from fareflow.plans import warehouse
from fareflow.schemas import FCT_TRIPS_CONTRACT, GREEN_RAW, YELLOW_RAW

T = datetime.fromisoformat


def _yellow(spark, rows):
    full = []
    for r in rows:
        base = dict(vendorid="1", tpep_pickup_datetime=T("2020-01-01 10:00:00"),
                    tpep_dropoff_datetime=T("2020-01-01 10:10:00"), passenger_count=1, trip_distance=1.0,
                    ratecodeid="1", store_and_fwd_flag="N", pulocationid="1", dolocationid="2", payment_type=1,
                    fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
                    improvement_surcharge=0.3, total_amount=11.8, congestion_surcharge=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in YELLOW_RAW.fields))
    return spark.createDataFrame(full, YELLOW_RAW)


def _green(spark, rows):
    full = []
    for r in rows:
        base = dict(vendorid=2, lpep_pickup_datetime=T("2020-01-01 10:00:00"),
                    lpep_dropoff_datetime=T("2020-01-01 10:10:00"), store_and_fwd_flag="N", ratecodeid=1.0,
                    pulocationid=1, dolocationid=2, passenger_count=1.0, trip_distance=1.0, fare_amount=10.0,
                    extra=0.0, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, ehail_fee=None,
                    improvement_surcharge=0.3, total_amount=11.8, payment_type=1.0, trip_type=1.0,
                    congestion_surcharge=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in GREEN_RAW.fields))
    return spark.createDataFrame(full, GREEN_RAW)


def _no_green(spark):
    return warehouse.stage_green(_green(spark, [dict()]).limit(0))


def _payments(spark):
    return spark.createDataFrame([(0, "Unknown"), (1, "Credit card"), (2, "Cash"), (3, "No charge"),
                                  (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")],
                                 "payment_type int, description string")


def _zones(spark):
    return spark.createDataFrame([(1, "Queens", "Twin", "Boro Zone"), (2, "Queens", "Twin", "Boro Zone"),
                                  (265, "Unknown", "NA", "N/A")],
                                 "locationid int, borough string, zone string, service_zone string")


def test_money_is_three_place_decimal(spark):
    staged = warehouse.stage_yellow(_yellow(spark, [dict(fare_amount=12.34)]))
    assert staged.schema["fare_amount"].dataType.simpleString() == "decimal(18,3)"
    assert staged.first()["fare_amount"] == Decimal("12.340")


def test_text_ids_go_through_their_number(spark):
    staged = warehouse.stage_yellow(_yellow(spark, [dict(vendorid="2.0", pulocationid="7.0", ratecodeid=None)]))
    row = staged.first()
    assert (row["vendor_id"], row["pickup_location_id"], row["rate_code_id"]) == (2, 7, None)


def test_text_that_is_not_a_number_fails_the_job(spark):
    staged = warehouse.stage_yellow(_yellow(spark, [dict(pulocationid="abc")]))
    with pytest.raises(Exception):
        staged.collect()


def test_lenient_codes_become_null_unless_whole(spark):
    staged = warehouse.stage_green(_green(spark, [dict(ratecodeid=1.5, trip_type=2.0, payment_type=None)]))
    row = staged.first()
    assert (row["rate_code_id"], row["trip_type"], row["payment_type"]) == (None, 2, None)


def test_rows_without_vendor_are_dropped(spark):
    assert warehouse.stage_yellow(_yellow(spark, [dict(vendorid=None), dict()])).count() == 1


def test_dedup_keeps_the_trip_with_a_dropoff(spark):
    y = _yellow(spark, [dict(tpep_dropoff_datetime=None, fare_amount=1.0),
                        dict(tpep_dropoff_datetime=T("2020-01-01 10:20:00"), fare_amount=2.0),
                        dict(tpep_dropoff_datetime=T("2020-01-01 10:30:00"), fare_amount=3.0)])
    unioned = warehouse.union_trips(_no_green(spark), warehouse.stage_yellow(y))
    kept = warehouse.dedup_trips(unioned, _payments(spark)).collect()
    assert len(kept) == 1
    assert kept[0]["dropoff_datetime"] == T("2020-01-01 10:20:00")


def test_dedup_ties_broken_by_other_columns(spark):
    y = _yellow(spark, [dict(fare_amount=5.0), dict(fare_amount=4.0), dict(fare_amount=None)])
    unioned = warehouse.union_trips(_no_green(spark), warehouse.stage_yellow(y))
    kept = warehouse.dedup_trips(unioned, _payments(spark)).collect()
    assert [r["fare_amount"] for r in kept] == [Decimal("4.000")]


def test_payment_codes_null_and_unknown(spark):
    y = _yellow(spark, [dict(payment_type=None, pulocationid="1"), dict(payment_type=7, pulocationid="2")])
    unioned = warehouse.union_trips(_no_green(spark), warehouse.stage_yellow(y))
    got = {(r["pickup_location_id"], r["payment_type"], r["payment_type_description"])
           for r in warehouse.dedup_trips(unioned, _payments(spark)).collect()}
    assert got == {(1, 0, "Unknown"), (2, 7, "Unknown")}


def test_trip_id_equal_exactly_when_keys_equal(spark):
    y = _yellow(spark, [dict(pulocationid="1"), dict(pulocationid="2"), dict(vendorid="4", pulocationid="1")])
    g = _green(spark, [dict(vendorid=1, pulocationid=1)])
    trips = warehouse.dedup_trips(warehouse.union_trips(warehouse.stage_green(g), warehouse.stage_yellow(y)),
                                  _payments(spark)).collect()
    assert len({r["trip_id"] for r in trips}) == 4


def test_duration_counts_minute_boundaries(spark):
    y = _yellow(spark, [dict(tpep_pickup_datetime=T("2020-01-01 00:00:59"),
                             tpep_dropoff_datetime=T("2020-01-01 00:01:01")),
                        dict(pulocationid="2", tpep_pickup_datetime=T("2020-01-01 00:10:00"),
                             tpep_dropoff_datetime=T("2020-01-01 00:05:30")),
                        dict(pulocationid="265", tpep_dropoff_datetime=None)])
    unioned = warehouse.union_trips(_no_green(spark), warehouse.stage_yellow(y))
    fct = warehouse.build_fct_trips(warehouse.dedup_trips(unioned, _payments(spark)),
                                    warehouse.build_dim_zones(_zones(spark)))
    got = {r["pickup_location_id"]: (r["trip_duration_minutes"], r["pickup_zone"]) for r in fct.collect()}
    assert got == {1: (1, "Twin"), 2: (-5, "Twin"), 265: (None, "NA")}


def test_ids_sharing_a_zone_name_share_a_mart_row(spark):
    y = _yellow(spark, [dict(pulocationid="1"), dict(pulocationid="2"), dict(pulocationid="99")])
    unioned = warehouse.union_trips(_no_green(spark), warehouse.stage_yellow(y))
    fct = warehouse.build_fct_trips(warehouse.dedup_trips(unioned, _payments(spark)),
                                    warehouse.build_dim_zones(_zones(spark)))
    mart = {r["pickup_zone"]: r["total_monthly_trips"] for r in warehouse.monthly_zone_revenue(fct).collect()}
    assert mart == {"Twin": 2, "Unknown Zone": 1}


def test_fact_contract_is_enforced(spark, data_root):
    fct = warehouse.fct_trips(spark, f"{data_root}/sf0.001")
    assert enforce_contract(fct, FCT_TRIPS_CONTRACT) is fct
    with pytest.raises(ContractViolation) as err:
        enforce_contract(fct.withColumn("trip_duration_minutes", F.col("trip_duration_minutes").cast("int"))
                         .drop("ehail_fee"), FCT_TRIPS_CONTRACT)
    assert {m[0] for m in err.value.mismatches} == {"trip_duration_minutes", "ehail_fee"}


def test_trips_laid_out_by_month_are_the_same_trips(spark):
    times = [T("2020-01-31 23:59:59"), T("2020-02-01 00:00:00")]
    y = _yellow(spark, [dict(tpep_pickup_datetime=at, pulocationid=zone, fare_amount=fare)
                        for at in times for zone in ("1", "2", None) for fare in (3.0, 2.0, 2.0, None)])
    unioned = warehouse.union_trips(_no_green(spark), warehouse.stage_yellow(y)).repartition(5)
    plain, by_month = (sorted(map(str, warehouse.dedup_trips(unioned, _payments(spark), by_month=laid_out).collect()))
                       for laid_out in (False, True))
    assert by_month == plain and len(plain) == 6
