"""Named Parquet tables inside a data folder.

A data folder holds one ``<name>.parquet`` per table: the raw trip tables
(``yellow_trips``, ``green_trips``, ``fhv_trips``), the lookups (``taxi_zones``,
``payment_types``), the message topic (``trip_messages``) and the raw API pages
(``api_pages``). Reads are lazy, so column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareflow.session import configure, table_path

RAW_TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan table ``name`` of folder ``base``, optionally only some columns."""
    configure(spark)
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def raw_trips(spark: SparkSession, base: str, service: str) -> DataFrame:
    """Raw trips of one service: ``yellow``, ``green`` or ``fhv``."""
    try:
        name = RAW_TRIP_TABLES[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; expected one of {sorted(RAW_TRIP_TABLES)}") from None
    return read_table(spark, base, name)


def zones(spark: SparkSession, base: str) -> DataFrame:
    """The zone lookup of a data folder."""
    return read_table(spark, base, "taxi_zones")


def payment_types(spark: SparkSession, base: str) -> DataFrame:
    """The payment-code lookup of a data folder."""
    return read_table(spark, base, "payment_types")


def register_views(spark: SparkSession, base: str, names: Sequence[str]) -> None:
    """Register each table of ``base`` as a temporary view under its own name."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
