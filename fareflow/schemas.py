"""Declared schemas: raw trip files, the trip fact contract and stream messages."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    DecimalType,
)

MONEY = DecimalType(18, 3)

#: Raw yellow trips as they arrive in the monthly CSV files, in file order.
YELLOW_RAW = StructType(
    [
        StructField("vendorid", StringType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", StringType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", StringType()),
        StructField("dolocationid", StringType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
    ]
)

#: Raw green trips from the provider's typed monthly files, in file order.
GREEN_RAW = StructType(
    [
        StructField("vendorid", IntegerType()),
        StructField("lpep_pickup_datetime", TimestampNTZType()),
        StructField("lpep_dropoff_datetime", TimestampNTZType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("ratecodeid", DoubleType()),
        StructField("pulocationid", IntegerType()),
        StructField("dolocationid", IntegerType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("ehail_fee", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_type", DoubleType()),
        StructField("trip_type", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
    ]
)

#: Raw for-hire-vehicle trips.
FHV_RAW = StructType(
    [
        StructField("dispatching_base_num", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("pulocationid", IntegerType()),
        StructField("dolocationid", IntegerType()),
        StructField("sr_flag", StringType()),
        StructField("affiliated_base_number", StringType()),
    ]
)

RAW_BY_SERVICE = {"yellow": YELLOW_RAW, "green": GREEN_RAW, "fhv": FHV_RAW}

#: Pickup and dropoff column names per service.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime", "fhv": "dropoff_datetime"}

#: The enforced 27-column contract of the trip fact, in order.
FCT_TRIPS_CONTRACT = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("vendor_id", IntegerType()),
        StructField("service_type", StringType()),
        StructField("rate_code_id", IntegerType()),
        StructField("pickup_location_id", IntegerType()),
        StructField("pickup_borough", StringType()),
        StructField("pickup_zone", StringType()),
        StructField("dropoff_location_id", IntegerType()),
        StructField("dropoff_borough", StringType()),
        StructField("dropoff_zone", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", MONEY),
        StructField("trip_type", IntegerType()),
        StructField("trip_duration_minutes", LongType()),
        StructField("fare_amount", MONEY),
        StructField("extra", MONEY),
        StructField("mta_tax", MONEY),
        StructField("tip_amount", MONEY),
        StructField("tolls_amount", MONEY),
        StructField("ehail_fee", MONEY),
        StructField("improvement_surcharge", MONEY),
        StructField("total_amount", MONEY),
        StructField("payment_type", IntegerType()),
        StructField("payment_type_description", StringType()),
    ]
)

#: Fields of one trip message on the topic; undeclared fields are ignored.
TRIP_MESSAGE = StructType(
    [
        StructField("lpep_pickup_datetime", StringType()),
        StructField("lpep_dropoff_datetime", StringType()),
        StructField("PULocationID", StringType()),
        StructField("DOLocationID", StringType()),
        StructField("passenger_count", StringType()),
        StructField("trip_distance", StringType()),
        StructField("tip_amount", StringType()),
        StructField("total_amount", StringType()),
    ]
)

#: A topic record: offset, topic name, broker append time and the JSON payload.
TOPIC_RECORD = StructType(
    [
        StructField("offset", LongType()),
        StructField("topic", StringType()),
        StructField("broker_time", TimestampNTZType()),
        StructField("value", StringType()),
    ]
)
