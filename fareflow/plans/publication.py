"""Published copies of monthly files: compare every value with the source, and publish only damaged ones again.

Files are compared by a digest of their rows that ignores order but not repetition. It takes one
pass over source and copy and moves a few numbers per file. Only where digests differ are the rows
themselves compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareflow.operators.layout import write_partitioned
from fareflow.operators.merge import one_of
from fareflow.session import fresh_dir
from fareflow.sources import files

COPY = "published_file"
DIGEST = ["rows", "low", "high", "low_again", "high_again"]


def digest(columns: list[str]) -> list[Column]:
    """Aggregates that together stand for a set of rows: their number, and sums of the halves of two row hashes.

    NULLs are part of the hash, or a value could change places with one. Rows that repeat count each time.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    return [F.count("*").alias(DIGEST[0]), *[F.sum(half).alias(name) for half, name in zip(halves, DIGEST[1:])]]


def publish_files(df: DataFrame, destination: str, key: str = "source_file") -> None:
    """Write one copy per value of ``key``, replacing those that exist and leaving all others as they are."""
    write_partitioned(df.withColumn(COPY, F.col(key)), destination, [COPY], dynamic=True)


def published(spark: SparkSession, source: DataFrame, destination: str) -> DataFrame:
    """All copies, with the columns of ``source``; none if nothing is published."""
    if not files.is_folder(spark, destination):
        return source.limit(0)
    return spark.read.schema(StructType([*source.schema, StructField(COPY, StringType())])).parquet(destination).select(*source.columns)


def damaged_files(source: DataFrame, copies: DataFrame, key: str = "source_file") -> list:
    """Values of ``key`` in ``source`` whose copy holds other rows or is missing; a few names, however large the files."""
    columns = source.columns
    one, other = (df.groupBy(F.col(key).alias(name)).agg(*digest(columns)) for df, name in ((source, key), (copies, "copied")))
    other = other.toDF("copied", *[f"copied_{name}" for name in DIGEST])
    same = F.lit(True)
    for name in DIGEST:
        same = same & F.col(name).eqNullSafe(F.col(f"copied_{name}"))
    return [r[0] for r in one.join(other, one[key].eqNullSafe(F.col("copied")), "left").filter(~same).select(key).collect()]


def row_differences(source: DataFrame, copies: DataFrame, key: str = "source_file") -> DataFrame:
    """(key, missing_rows, wrong_rows): rows that only the source holds, and rows that only the copies hold."""
    surplus = (source.withColumn("_one", F.lit(1)).unionByName(copies.withColumn("_one", F.lit(-1)))
               .groupBy(*source.columns).agg(F.sum("_one").alias("_n")))
    return surplus.groupBy(key).agg(F.sum(F.greatest("_n", F.lit(0))).alias("missing_rows"),
                                    F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("wrong_rows"))


def repair_publication(spark: SparkSession, source: DataFrame, destination: str, key: str = "source_file",
                       max_attempts: int = 3) -> DataFrame:
    """Publish damaged and missing copies again; one row per file of ``source`` says what was wrong.

    ok tells whether copy and source hold the same rows afterwards. A copy that is still
    wrong is written again, up to ``max_attempts`` times in all.
    """
    damaged = damaged_files(source, published(spark, source, destination), key)
    wrong = lambda df: df.filter(one_of(key, damaged)) if damaged else df.limit(0)
    found = fresh_dir(spark, "publication_differences")
    row_differences(wrong(source), wrong(published(spark, source, destination)), key).write.parquet(found)
    left = damaged
    for _ in range(max_attempts):
        if not left:
            break
        publish_files(source.filter(one_of(key, left)), destination, key)
        left = damaged_files(source.filter(one_of(key, left)), published(spark, source, destination).filter(one_of(key, left)), key)
    differences = spark.read.parquet(found).withColumnRenamed(key, "_file")
    every = source.select(key).distinct()
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    still_wrong = one_of(key, left) if left else F.lit(False)
    return (every.join(differences, F.col(key).eqNullSafe(F.col("_file")), "left")
            .select(key, count("missing_rows"), count("wrong_rows"), F.col("_file").isNotNull().alias("republished"),
                    (~F.coalesce(still_wrong, F.lit(False))).alias("ok")))
