"""Monthly trip files: naming, listing and reading.

Providers publish one file per service and month named
``<service>_tripdata_<YYYY>-<MM>.csv.gz`` (a single file, or a folder of part
files with that name). Files are listed before anything is read, because one
missing path fails a whole multi-path scan. CSV is read with a declared schema
(the header line is skipped, a malformed row fails the job); Parquet files whose
schemas drift are read one schema group at a time and aligned by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow.schemas import RAW_BY_SERVICE

SERVICES = ("yellow", "green", "fhv")


def month_file_name(service: str, month: str, extension: str = "csv.gz") -> str:
    """``('yellow', '2020-03')`` -> ``yellow_tripdata_2020-03.csv.gz``; unknown services are rejected."""
    if service not in SERVICES:
        raise ValueError(f"unknown service {service!r}; expected one of {SERVICES}")
    if not re.fullmatch(r"\d{4}-\d{2}", month):
        raise ValueError(f"month must be YYYY-MM, not {month!r}")
    return f"{service}_tripdata_{month}.{extension}"


def months_between(start: str, end: str) -> list[str]:
    """Inclusive list of ``YYYY-MM`` months from ``start`` to ``end``."""
    y, m = (int(p) for p in start.split("-"))
    ey, em = (int(p) for p in end.split("-"))
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder: a table written as many files, not a single one."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_month_files(spark: SparkSession, root: str, service: str, extension: str = "csv.gz") -> dict[str, str]:
    """``{month: path}`` of the service's monthly files directly under ``root``."""
    pattern = re.compile(rf"{re.escape(service)}_tripdata_(\d{{4}}-\d{{2}})\.{re.escape(extension)}")
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        m = pattern.fullmatch(st.getPath().getName())
        if m:
            out[m.group(1)] = st.getPath().toString()
    return dict(sorted(out.items()))


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders directly under ``root`` whose write has ended, by name."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())
    return [name for name in names if fs.exists(_fs(spark, f"{name}/_SUCCESS")[1])]


def file_name_column(service: str) -> F.Column:
    """``<service>_tripdata_YYYY-MM.csv`` taken from each row's source path (``.gz`` dropped)."""
    return F.regexp_extract(F.col("_metadata.file_path"), rf"({service}_tripdata_\d{{4}}-\d{{2}}\.csv)", 1)


def read_typed_csv(spark: SparkSession, paths: Sequence[str] | str, schema: StructType) -> DataFrame:
    """Gzip or plain CSV with a header, read by position into declared types; bad rows fail."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", True).csv(paths))


def read_service_csv(spark: SparkSession, paths: Sequence[str] | str, service: str) -> DataFrame:
    """Monthly CSV files of ``service`` read with that service's declared schema."""
    return read_typed_csv(spark, paths, RAW_BY_SERVICE[service])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types; empty fields are NULL, text such as ``NA`` stays text."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def lower_names(df: DataFrame) -> DataFrame:
    """The frame with every column name in lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name (case-insensitive); missing columns are NULL, types widen."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [lower_names(f) for f in frames])


def read_parquet_drifting(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files whose schemas drift as one frame.

    Files are grouped by their footer schema and each group is one scan; the
    groups are unioned by name, so a column that is int in one group and double
    in another comes out double, and a column missing from a group is NULL.
    Only footers are read to group the files, many side by side.
    """
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for p, schema in zip(paths, pool.map(lambda path: spark.read.parquet(path).schema.json(), paths)):
            groups.setdefault(schema, []).append(p)
    return union_by_name([spark.read.parquet(*ps) for ps in groups.values()])
