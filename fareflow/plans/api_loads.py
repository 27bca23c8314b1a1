"""Incremental loads of API records into a table that takes its columns and types from them.

Each load adds a folder of its own with the types its records have. The table is the loads
read together: a field that comes later is NULL in older rows, and a column whose types
differ between loads takes the wider one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import snake_case
from fareflow.sources import api, files

LOAD = "load_id"


def _wider(one: str, other: str) -> str:
    return one if one == other else "double" if {one, other} == {"bigint", "double"} else "string"


def read_loads(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of the finished loads, each with its ``load_id``; None before the first."""
    loads = [spark.read.parquet(path) for path in files.finished_folders(spark, table)]
    if not loads:
        return None
    types: dict[str, str] = {}
    for load in loads:
        for name, kind in load.dtypes:
            types[name] = _wider(types.get(name, kind), kind)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [load.select(*[F.col(f"`{name}`").cast(types[name]).alias(name) for name in load.columns]) for load in loads])


def load_newer_records(spark: SparkSession, table: str, records: DataFrame,
                       newest_by: str = "Trip_Pickup_DateTime") -> DataFrame | None:
    """Append those of ``records`` whose time is later than any in the table, and return the table.

    ``records`` come from :func:`fareflow.sources.api.json_records`, ``newest_by`` is a time
    field of theirs. An empty table takes all records. Records without a new one write nothing,
    so a load can be repeated.
    """
    held, column = read_loads(spark, table), snake_case(newest_by)
    number = 1
    if held is not None:
        number = held.agg(F.max(LOAD)).first()[0] + 1
        latest = held.agg(F.max(column)).first()[0] if column in held.columns else None
        if latest is not None:
            time = F.try_to_timestamp(F.variant_get("record", f"$.{newest_by}", "string"))
            records = records.filter(time > F.lit(latest).cast("timestamp"))
    types = api.inferred_types(records)
    if not types:
        return held
    api.typed_records(records, types).withColumn(LOAD, F.lit(number)).write.parquet(f"{table}/load-{number:06d}")
    return read_loads(spark, table)


def column_report(table: DataFrame) -> DataFrame:
    """Per record field with a value: its column, type, filled rows and the load that first brought a value."""
    columns = [(name, kind) for name, kind in table.dtypes if name not in ("resource", "page_number", LOAD)]
    counted = table.agg(*[f(name).alias(f"{label}{i}") for i, (name, _) in enumerate(columns) for label, f in (
        ("filled", F.count), ("first", lambda name: F.min(F.when(F.col(name).isNotNull(), F.col(LOAD)))))])
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"filled{i}").alias("filled_rows"),
                              F.col(f"first{i}").alias("added_by_run")) for i, (name, kind) in enumerate(columns)])
    return counted.select(F.inline(rows)).filter("filled_rows > 0")
