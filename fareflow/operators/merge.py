"""Incremental write strategies as pure ``(target, source) -> new contents`` functions.

Parquet files cannot be changed in place, so every strategy computes the
table's next contents as a lazy DataFrame; :class:`VersionedTable` commits it
as a new version folder. Each strategy needs at most one shuffle: an anti join
on the key columns (only the key columns of the target are shuffled).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow.operators.layout import arrange, write_partitioned
from fareflow.session import discard, fresh_dir


def insert_only(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose ``key`` the target lacks; never updates.

    Copies inside the source are all kept: the comparison is with the target only.
    The target's keys are made distinct first (partial aggregation before the
    shuffle), so a key held by many target rows reaches the join once.
    """
    return source.join(target.select(key).distinct(), key, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the rest.

    Batch columns the target lacks are added (NULL on old rows).
    """
    return unmatched(target, batch, keys).unionByName(batch, allowMissingColumns=True)


def unmatched(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch."""
    keys = list(keys)
    return target.join(batch.select(*keys).distinct(), keys, "left_anti")


def delete_insert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete every target row whose ``key`` value occurs in the batch, then insert the batch."""
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types, matched by name (case-insensitive)."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns missing from the new rows: {missing}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def _inside(ts: str, lo: str, hi: str) -> Column:
    c = F.col(ts)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def replace_interval(target: DataFrame, fresh: DataFrame, ts: str, lo: str, hi: str) -> DataFrame:
    """Target rows outside ``[lo, hi)`` (NULL times included) plus fresh rows inside it."""
    inside = _inside(ts, lo, hi)
    keep = target.filter(F.coalesce(~inside, F.lit(True)))
    return keep.unionByName(fresh.filter(inside).select(*target.columns))


def high_water_increment(target: DataFrame | None, source: DataFrame, ts: str,
                         lookback: str | None = None) -> DataFrame:
    """Source rows strictly newer than the target's greatest ``ts``.

    No target, or an empty one, is a first run and keeps everything. An optional
    ``lookback`` interval (``"2 hours"``) moves the mark back to catch late rows.
    The mark is one aggregate over one column of the target.
    """
    if target is None:
        return source
    mark = target.agg(F.max(ts).alias("m")).first()["m"]
    if mark is None:
        return source
    cut = F.lit(mark).cast(source.schema[ts].dataType)
    if lookback:
        cut = cut - F.expr(f"INTERVAL {lookback}")
    return source.filter(F.col(ts) > cut)


def append_new_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target widened with the source's new columns (NULL on old rows)."""
    extra = [f for f in source.schema.fields if f.name.lower() not in {c.lower() for c in target.columns}]
    for f in extra:
        target = target.withColumn(f.name, F.lit(None).cast(f.dataType))
    return target


def scd2(history: DataFrame | None, snapshot: DataFrame, key: str, tracked: Sequence[str],
         as_of: date) -> DataFrame:
    """Type-2 history after applying ``snapshot`` taken at ``as_of``.

    Versions carry ``valid_from``, an exclusive ``valid_to`` (NULL while open)
    and ``is_current``. A key whose tracked columns changed (NULL equals NULL)
    gets its open version closed and a new one opened at ``as_of``; a key
    missing from the snapshot is closed; a new key opens a version.
    """
    as_of_col = F.lit(as_of).cast("date")
    columns = [key, *tracked]
    fresh = snapshot.select(*columns)
    if history is None:
        return fresh.select(*columns, as_of_col.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                            F.lit(True).alias("is_current"))
    closed = history.filter(~F.col("is_current"))
    cur = history.filter(F.col("is_current")).alias("c")
    new = fresh.alias("s")
    joined = cur.join(new, F.col(f"c.{key}") == F.col(f"s.{key}"), "full_outer")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}"))
    in_cur, in_new = F.col(f"c.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    unchanged = joined.filter(in_cur & in_new & same).select("c.*")
    to_close = joined.filter(in_cur & (~in_new | ~same)).select(
        *[F.col(f"c.{c}") for c in columns], F.col("c.valid_from"), as_of_col.alias("valid_to"),
        F.lit(False).alias("is_current"))
    to_open = joined.filter(in_new & (~in_cur | ~same)).select(
        *[F.col(f"s.{c}") for c in columns], as_of_col.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return closed.unionByName(unchanged).unionByName(to_close).unionByName(to_open)


def one_of(column: str, values: Sequence) -> Column:
    """Whether ``column`` holds one of ``values``; a None among them matches NULL."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


class VersionedTable:
    """A Parquet table kept as numbered version folders under ``root``.

    ``commit`` writes the next version and returns it read back, so a merge
    that reads the current version never overwrites what it reads, and a
    long chain of merges never grows one plan. A rerun that computes the same
    contents commits an identical version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[1:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self._versions()
        return self.spark.read.parquet(f"{self.root}/v{v[-1]:06d}") if v else None

    def commit(self, df: DataFrame) -> DataFrame:
        v = self._versions()
        path = f"{self.root}/v{(v[-1] + 1 if v else 1):06d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


class PartitionedTable:
    """A Parquet table partitioned by a value derived from each row.

    Merges rewrite only the partitions a batch touches (dynamic partition
    overwrite), so their cost follows the batch, not the table. For keyed
    merges the partition value must be a function of the key (for trips: the
    pickup month, derived from the pickup time that is part of the trip key),
    so every version of a key lives in one partition.
    """

    SCHEMA_FILE = "_table_schema.json"

    def __init__(self, spark: SparkSession, path: str, partition_col: str, derive: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.derive = derive

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self) -> bool:
        fs, p = self._fs(self.path)
        return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0

    def _tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_col, self.derive)

    def _stored_schema(self) -> StructType | None:
        fs, p = self._fs(f"{self.path}/{self.SCHEMA_FILE}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return StructType.fromJson(json.loads(text))

    def _store_schema(self, written: StructType, keep_old: bool) -> None:
        """Record the table's columns: the old ones plus any the last write added."""
        old = self._stored_schema() if keep_old else None
        fields = list(old.fields) if old else []
        known = {f.name.lower() for f in fields}
        fields += [f for f in written.fields if f.name.lower() not in known]
        fs, p = self._fs(f"{self.path}/{self.SCHEMA_FILE}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps(StructType(fields).jsonValue()).encode("utf-8")))
        finally:
            out.close()

    def _raw(self) -> DataFrame:
        # The recorded schema covers columns added by later writes, so no file footers are read;
        # a table without one falls back to merging the footers' schemas.
        schema = self._stored_schema()
        if schema is not None:
            return self.spark.read.schema(schema).parquet(self.path)
        return self.spark.read.option("mergeSchema", "true").parquet(self.path)

    def read(self) -> DataFrame | None:
        """The table's rows (without the partition column), or None when it does not exist."""
        return self._raw().drop(self.partition_col) if self.exists() else None

    def replace_all(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Overwrite the whole table with ``df`` (partitions absent from ``df`` are removed).

        ``arranged`` says that the rows of a partition already lie together in ``df``.
        """
        tagged = self._tagged(df)
        write_partitioned(tagged, self.path, [self.partition_col], mode="overwrite", arranged=arranged)
        self._store_schema(tagged.schema, keep_old=False)
        return self.read()

    @contextmanager
    def only_writer(self) -> Iterator[None]:
        """Hold the table's lock file; a second writer that asks for it meanwhile fails at once.

        The lock of a job that was killed stays, so that someone looks at the table before deleting it.
        """
        name = f"{self.path}.lock"
        fs, lock = self._fs(name)
        try:
            fs.create(lock, False).close()
        except Py4JJavaError as err:
            if fs.exists(lock):
                raise RuntimeError(f"another job is writing {self.path}: {name} exists") from err
            raise
        try:
            yield
        finally:
            fs.delete(lock, False)

    def _touched(self, df: DataFrame) -> list:
        # One value per partition the batch touches: bounded by the partition count, not the rows.
        return [r[0] for r in self._tagged(df).select(self.partition_col).distinct().collect()]

    def rows_near(self, batch: DataFrame) -> DataFrame:
        """The table's rows in the partitions that ``batch`` touches, the one without a value included."""
        return self._raw().filter(one_of(self.partition_col, self._touched(batch))).drop(self.partition_col)

    def _rewrite(self, contents: DataFrame, cleared: Sequence = (), arranged: bool = False) -> DataFrame:
        """Replace the partitions present in ``contents`` (tagged rows); empty the ``cleared`` ones.

        The new contents are complete in a staging folder before any partition is
        replaced, so a job that dies meanwhile has lost no row.
        """
        staging = fresh_dir(self.spark, "merged_rows")
        contents.write.option("compression", "zstd").parquet(staging)
        contents = self.spark.read.schema(contents.schema).parquet(staging)
        write_partitioned(contents, self.path, [self.partition_col], mode="overwrite", dynamic=True, arranged=arranged)
        discard(self.spark, staging)
        self._store_schema(contents.schema, keep_old=True)
        schema = self._raw().drop(self.partition_col).schema
        for value in cleared:
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(
                f"{self.path}/{self.partition_col}={value}")
        return self.read()

    def upsert(self, batch: DataFrame, keys: Sequence[str], removed: DataFrame | None = None,
               arranged: bool = False) -> DataFrame:
        """Replace rows whose keys occur in ``batch`` and insert the rest; rows with the keys of ``removed`` go.

        ``removed`` has the columns of ``batch``. A partition that loses all its rows stays as an empty one.
        ``arranged`` says that the rows of a partition already lie together in ``batch``; then only
        the table's remaining rows are moved.
        """
        if not self.exists():
            return self.replace_all(batch, arranged)
        if removed is not None:
            touched = batch.unionByName(removed)
            contents = self._tagged(upsert(self.rows_near(touched), touched, keys).join(removed.select(*keys), list(keys), "left_anti"))
            present = {r[0] for r in contents.select(self.partition_col).distinct().collect()}
            return self._rewrite(contents, [value for value in self._touched(removed) if value not in present])
        if arranged:
            kept = arrange(self._tagged(unmatched(self.rows_near(batch), batch, keys)), self.partition_col)
            return self._rewrite(kept.unionByName(self._tagged(batch), allowMissingColumns=True), arranged=True)
        return self._rewrite(self._tagged(upsert(self.rows_near(batch), batch, keys)))

    def delete_insert(self, batch: DataFrame, key: str) -> DataFrame:
        """Remove every row whose ``key`` value occurs in ``batch``, then insert ``batch``."""
        if not self.exists():
            return self.replace_all(batch)
        return self._rewrite(self._tagged(delete_insert(self.rows_near(batch), batch, key)))

    def replace_interval(self, fresh: DataFrame, ts: str, lo: str, hi: str) -> DataFrame:
        """Swap the rows of ``[lo, hi)`` on ``ts`` for ``fresh`` rows, touching only those partitions."""
        if not self.exists():
            return self.replace_all(fresh.filter(_inside(ts, lo, hi)))
        bounds = self.spark.createDataFrame([(lo,), (hi,)], "t string").select(F.col("t").cast("timestamp_ntz").alias(ts))
        span = self._tagged(bounds).agg(F.min(self.partition_col), F.max(self.partition_col)).first()
        raw = self._raw()
        in_span = (F.col(self.partition_col) >= F.lit(span[0])) & (F.col(self.partition_col) <= F.lit(span[1]))
        parts = [r[0] for r in raw.filter(in_span).select(self.partition_col).distinct().collect()]
        current = raw.filter(in_span).drop(self.partition_col)
        contents = self._tagged(replace_interval(current, fresh, ts, lo, hi))
        present = {r[0] for r in contents.select(self.partition_col).distinct().collect()}
        return self._rewrite(contents, [p for p in parts if p not in present])

    def partition_values(self) -> list[str]:
        """Partition values from a listing of the table folder (no data read), as text."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        prefix = f"{self.partition_col}="
        return sorted(st.getPath().getName()[len(prefix):] for st in fs.listStatus(p)
                      if st.isDirectory() and st.getPath().getName().startswith(prefix)
                      and st.getPath().getName() != f"{prefix}__HIVE_DEFAULT_PARTITION__")

    def newest(self, column: str):
        """Greatest ``column`` value, read from the newest partition only.

        Valid when the partition value grows with ``column`` (a month of a
        timestamp): the greatest value must then sit in the greatest partition.
        Partitions emptied by a replace are skipped.
        """
        raw = self._raw()
        kind = raw.schema[self.partition_col].dataType
        for value in reversed(self.partition_values()):
            top = raw.filter(F.col(self.partition_col) == F.lit(value).cast(kind)).agg(F.max(column)).first()[0]
            if top is not None:
                return top
        return None
