"""Relational database tables through Spark's JDBC source and sink.

``replace_table`` overwrites a database table with a frame (column names in
snake_case lower case); ``read_partitioned`` reads it back in parallel, split
into ranges of a numeric column so every executor fetches a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import snake_case


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  batch_size: int = 10_000) -> None:
    """Replace ``table`` with ``df``; names become snake_case, rows are inserted in batches."""
    renamed = df.toDF(*[snake_case(c).lower() for c in df.columns])
    (renamed.write.mode("overwrite").option("truncate", "false").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries over ``column``.

    The bounds come from one ``min``/``max`` query pushed to the database.
    """
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_read) for frames read back from the database."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table_name"), "rows_read")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
