"""A keyed result table for streaming jobs: idempotent upserts per micro-batch.

Window results are written under a primary key. Each micro-batch replaces the
rows of its keys and inserts the rest; a row flagged ``_deleted`` removes its
key (it stays as a tombstone, so a day partition never has to be emptied).
The table is Parquet partitioned by the day of ``window_start``; a batch
rewrites only the day partitions it touches (dynamic partition overwrite,
about one file per day), so its cost follows the batch, not the table. Replaying a batch after a failure
rewrites the same keys with the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow.operators.layout import write_partitioned
from fareflow.operators.merge import one_of
from fareflow.session import discard, fresh_dir

DELETED = "_deleted"
_DAY = "_window_day"


class KeyedTable:
    """Parquet table at ``path`` keyed by ``keys``; ``window_start`` drives partitioning."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], time_col: str = "window_start"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.time_col = time_col
        self.columns: StructType | None = None

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def upsert(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Apply one micro-batch: replace or insert its keys, drop ``_deleted`` keys."""
        if DELETED not in batch.columns:
            batch = batch.withColumn(DELETED, F.lit(False))
        self.columns = batch.drop(DELETED).schema
        batch = batch.withColumn(_DAY, F.to_date(self.time_col)).persist()
        try:
            days = [r[0] for r in batch.select(_DAY).distinct().collect()]
            if not days:
                return
            incoming = batch
            if self._exists():
                current = self.spark.read.parquet(self.path).filter(one_of(_DAY, days))
                kept = current.join(batch.select(*self.keys), self.keys, "left_anti")
                result = kept.unionByName(incoming.select(*kept.columns))
            else:
                result = incoming
            staging = fresh_dir(self.spark, "merged_windows")  # complete before any day is replaced
            result.write.parquet(staging)
            result = self.spark.read.schema(result.schema).parquet(staging)
            write_partitioned(result, self.path, [_DAY], self.keys, mode="overwrite", dynamic=True)
            discard(self.spark, staging)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """The table's live rows, without the partition and tombstone columns; none before the first result."""
        if not self._exists() and self.columns is not None:
            return self.spark.createDataFrame([], self.columns)
        return self.spark.read.parquet(self.path).filter(~F.col(DELETED)).drop(_DAY, DELETED)
