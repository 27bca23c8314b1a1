"""Writing tables: file counts, partition layouts and partition expiry.

Partitioned writes rebalance rows on the partition columns, so adaptive
execution splits a partition value that holds a third of all rows over many
tasks instead of one; each task sorts its rows by the partition and clustering
columns, which gives every file tight min/max statistics for the clustering
columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fareflow.session import discard, fresh_dir


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a Parquet table; running it twice adds them twice."""
    df.write.mode("append").parquet(path)


def even_shares(df: DataFrame, folder: str, files: int) -> DataFrame:
    """The rows of ``df`` in ``files`` partitions of equal size, read back from the new ``folder``.

    Every input partition deals its rows out in turn, so the shares are equal within
    one row per input partition. They go through compressed columns, not a shuffle,
    because one task has to read a whole share.
    """
    spark = df.sparkSession
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row's number in its partition
    share = ((row + F.spark_partition_id()) % files).cast("int")
    df.withColumn("_share", share).write.partitionBy("_share").option("compression", "zstd").parquet(folder)
    dealt = spark.read.schema(StructType([*df.schema.fields, StructField("_share", IntegerType())])).parquet(folder)
    # Spark lays frames of one partition each over one another in a union; the empty one in front keeps them apart.
    parts = [dealt.filter(F.col("_share") < 0), *[dealt.filter(F.col("_share") == n).coalesce(1) for n in range(files)]]
    return reduce(DataFrame.unionAll, parts).drop("_share")


def write_even_files(df: DataFrame, path: str, files: int) -> None:
    """Overwrite ``path`` with exactly ``files`` evenly sized files, each written by one task."""
    dealt = fresh_dir(df.sparkSession, "dealt_rows")
    even_shares(df, dealt, files).write.mode("overwrite").parquet(path)
    discard(df.sparkSession, dealt)


def write_coalesced(df: DataFrame, path: str, max_files: int) -> None:
    """Overwrite ``path`` with at most ``max_files`` files, merging partitions without a shuffle."""
    df.coalesce(max_files).write.mode("overwrite").parquet(path)


def data_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, rows) for every data file of a Parquet table, from a metadata column."""
    return (spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows")))


def arrange(df: DataFrame, *partition: str) -> DataFrame:
    """``df`` with the rows of one partition value together in a few tasks, ready to be written by that value.

    Rows move in a rebalance: no sampling pass over the input, and adaptive execution
    splits a value that holds a large share of the rows into several tasks and merges
    small ones, so files come out evenly sized.
    """
    return df.hint("rebalance", *partition)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], cluster_cols: Sequence[str] = (),
                      mode: str = "overwrite", dynamic: bool = False, arranged: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``, each file sorted by ``cluster_cols``.

    Rows are first brought together by partition (:func:`arrange`). A caller that did so
    before it added wide columns, such as keys or names, says ``arranged``, and they do not
    move again. Each task sorts its rows by the partition and clustering columns. Files are
    compressed with zstd, because text of hash digits stays as long as it is with Parquet's
    default. With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    keys = [*partition_cols, *cluster_cols]
    laid = (df if arranged else arrange(df, *partition_cols)).sortWithinPartitions(*keys)
    writer = laid.write.mode(mode).partitionBy(*partition_cols).option("compression", "zstd")
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a finished write (its ``_SUCCESS`` marker) exists at ``path``."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def source_stamp(spark: SparkSession, path: str) -> str:
    """A short name for the current version of a file or folder: its path, total size and newest change."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    newest = max((st.getModificationTime() for st in fs.listStatus(p)), default=0)
    key = f"{p.toString()}|{summary.getLength()}|{summary.getFileCount()}|{newest}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def partition_counts(spark: SparkSession, path: str, partition_col: str, as_type: str | None = None) -> DataFrame:
    """Rows per partition value of a partitioned table."""
    df = spark.read.parquet(path)
    c = F.col(partition_col).cast(as_type) if as_type else F.col(partition_col)
    return df.groupBy(c.alias(partition_col)).agg(F.count(F.lit(1)).alias("rows"))


def int_range_bucket(c: str | Column, lo: int, hi: int, step: int) -> Column:
    """Equal-width bucket of an integer: ``(c - lo) div step`` for ``lo <= c < hi``.

    Values outside ``[lo, hi)`` go to bucket -1 and NULL to a NULL bucket.
    """
    x = F.col(c) if isinstance(c, str) else c
    inside = (x >= lo) & (x < hi)
    return F.when(x.isNull(), F.lit(None).cast("int")).when(inside, F.floor((x - lo) / step).cast("int")) \
        .otherwise(F.lit(-1))


class DayPartitionedTable:
    """A table partitioned by a date column, created by this object in this run.

    Expiry deletes whole partition folders, so it is only offered for a table
    this object wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str, date_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.date_col = date_col
        self._created = False

    def write(self, df: DataFrame, cluster_cols: Sequence[str] = ()) -> "DayPartitionedTable":
        write_partitioned(df, self.path, [self.date_col], cluster_cols)
        self._created = True
        return self

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def partitions(self) -> dict[date | None, str]:
        """Partition value -> folder, from a listing of the table folder (no data read)."""
        fs, jvm = self._fs()
        out: dict[date | None, str] = {}
        prefix = f"{self.date_col}="
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.path)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                raw = name[len(prefix):]
                value = None if raw == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(raw)
                out[value] = status.getPath().toString()
        return out

    def expire(self, as_of: date | str, retention_days: int) -> list[date]:
        """Delete partitions dated before ``as_of - retention_days``; return their dates.

        Partitions after ``as_of`` and the NULL partition stay. Running again
        removes nothing more.
        """
        if not self._created:
            raise RuntimeError("expire() only deletes partitions of a table this object wrote")
        as_of = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        cutoff = as_of - timedelta(days=retention_days)
        fs, jvm = self._fs()
        folders = self.partitions()
        expired = sorted(d for d in folders if d is not None and d < cutoff)
        for d in expired:
            fs.delete(jvm.org.apache.hadoop.fs.Path(folders[d]), True)
        return expired
