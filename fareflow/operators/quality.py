"""Data-quality checks.

A check is a query for offending rows; it passes when it finds none. Each
function returns the offending rows (or values with their counts) as a lazy
DataFrame. Only ``not_null`` flags NULL; ``unique_combination`` treats NULL as a
value; every other check skips NULL.

Keyed checks (unique, accepted values, relationships) aggregate with a partial
(map-side) aggregation before their shuffle, so a hot value costs one row per
map task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType



class ContractViolation(ValueError):
    """A frame's names or types differ from the declared contract."""

    def __init__(self, mismatches: list[tuple[str, str | None, str | None]]):
        self.mismatches = mismatches
        super().__init__("contract mismatch: " + "; ".join(
            f"{n}: expected {e}, got {a}" for n, e, a in mismatches))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns, repeats kept."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Tuples of ``columns`` held by two or more rows; NULL equals NULL."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence, count_name: str = "rows") -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact comparison), with row counts."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(list(accepted))).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                        count_name: str = "rows") -> DataFrame:
    """Distinct non-NULL child keys with no equal parent key, with child row counts.

    The child is aggregated per key first (partial aggregation before the
    shuffle), so the anti join sees one row per distinct key.
    """
    keys = parent.select(F.col(parent_column).alias("_parent")).filter(F.col("_parent").isNotNull()).distinct()
    counted = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counted.join(keys, F.col(column) == F.col("_parent"), "left_anti")


SIGN_RULES = {
    "positive": lambda c: c <= 0,
    "non_negative": lambda c: c < 0,
    "negative": lambda c: c >= 0,
}


def check_sign(df: DataFrame, column: str, rule: str = "non_negative") -> DataFrame:
    """Rows whose ``column`` has the wrong sign under ``rule``; NULL skipped."""
    try:
        bad = SIGN_RULES[rule]
    except KeyError:
        raise ValueError(f"rule must be one of {sorted(SIGN_RULES)}") from None
    c = F.col(column)
    return df.filter(c.isNotNull() & bad(c))


def _matches(c: Column, pattern: str) -> Column:
    """Whether the whole text matches; a line break at its end counts as text."""
    return c.rlike(rf"\A(?:{pattern})\z")


def check_pattern(df: DataFrame, column: str, pattern: str, count_name: str = "rows") -> DataFrame:
    """Distinct non-NULL values that do not match ``pattern`` in full, with counts."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~_matches(c, pattern)).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)))


def check_min_max(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``column`` is below ``lo`` or above ``hi`` (bounds inclusive); NULL skipped."""
    c = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return df.filter(c.isNotNull() & bad)


def contract_mismatches(df: DataFrame, contract: StructType) -> list[tuple[str, str | None, str | None]]:
    """(column, expected type, actual type) per mismatch; names compare case-insensitively.

    Expected is None for an extra column and actual is None for a missing one.
    This reads only the schema, so it runs before any data is touched.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    expected = {f.name.lower(): f for f in contract.fields}
    out: list[tuple[str, str | None, str | None]] = []
    for key, f in expected.items():
        a = actual.get(key)
        if a is None:
            out.append((f.name, f.dataType.simpleString(), None))
        elif a.dataType != f.dataType:
            out.append((f.name, f.dataType.simpleString(), a.dataType.simpleString()))
    for key, a in actual.items():
        if key not in expected:
            out.append((a.name, None, a.dataType.simpleString()))
    return out


def contract_report(spark: SparkSession, df: DataFrame, contract: StructType) -> DataFrame:
    """The mismatches of :func:`contract_mismatches` as a DataFrame."""
    schema = StructType([StructField("column_name", StringType()), StructField("expected_type", StringType()),
                         StructField("actual_type", StringType())])
    return spark.createDataFrame(contract_mismatches(df, contract), schema)


def enforce_contract(df: DataFrame, contract: StructType) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`ContractViolation` before any write."""
    mismatches = contract_mismatches(df, contract)
    if mismatches:
        raise ContractViolation(mismatches)
    return df


def freshness(df: DataFrame, table_name: str, loaded_at: str, as_of: datetime | str,
              warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Newest ``loaded_at`` value of a table, its age at ``as_of`` and a status.

    ``error`` when older than ``error_hours``, ``warn`` when older than
    ``warn_hours``, else ``pass``; a future newest value has a negative age.
    """
    as_of_col = F.lit(str(as_of)).cast("timestamp_ntz")
    newest = df.agg(F.max(loaded_at).alias("max_pickup"))
    age = F.timestamp_diff("SECOND", F.col("max_pickup"), as_of_col).cast("double") / 3600.0
    return newest.select(
        F.lit(table_name).alias("table_name"), "max_pickup", age.alias("age_hours"),
    ).withColumn("status", F.when(F.col("age_hours") > error_hours, "error")
                 .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))


# ----------------------------------------------------------------------------
# Suites: many declared tests over a set of tables, as one report.


@dataclass(frozen=True)
class DataTest:
    """One declared test: ``kind`` is not_null, unique, accepted_values,
    relationships or unique_combination_of_columns."""

    model: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column_name(self) -> str:
        return ", ".join(self.columns)


#: Checks decided row by row; all of them on one table share one aggregate pass.
ROW_CHECKS = ("not_null", "positive", "non_negative", "negative", "min_max", "pattern")


def _offending(test: DataTest):
    """Predicate of an offending row for a row-level check (NULL never offends, except for not_null)."""
    c = F.col(test.columns[0])
    if test.kind == "not_null":
        return c.isNull()
    if test.kind in SIGN_RULES:
        return c.isNotNull() & SIGN_RULES[test.kind](c)
    if test.kind == "min_max":
        lo, hi = test.values
        return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))
    if test.kind == "pattern":
        return c.isNotNull() & ~_matches(c, test.values[0])
    raise ValueError(f"{test.kind!r} is not a row-level check")


def _failing_rows(test: DataTest, models: dict[str, DataFrame]) -> DataFrame:
    """A one-row frame with the failure count of a keyed ``test``."""
    df = models[test.model]
    col = test.columns[0]
    if test.kind == "unique":
        return check_unique(df, col, "n").agg(F.count(F.lit(1)).alias("failing_rows"))
    if test.kind == "unique_combination_of_columns":
        return check_unique_combination(df, list(test.columns), "n").agg(F.count(F.lit(1)).alias("failing_rows"))
    if test.kind == "accepted_values":
        return check_accepted_values(df, col, test.values, "n").agg(F.count(F.lit(1)).alias("failing_rows"))
    if test.kind == "relationships":
        bad = check_relationships(df, col, models[test.parent], test.parent_column, "n")
        return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows"))
    raise ValueError(f"unknown test kind {test.kind!r}")


class DataTestsFailed(Exception):
    """Data tests found offending rows; ``summary`` is the caller's report."""

    def __init__(self, summary: DataFrame, failing: int):
        self.summary = summary
        self.failing = failing
        super().__init__(f"{failing} data test(s) failed")


def run_suite(tests: Sequence[DataTest], models: dict[str, DataFrame]) -> DataFrame:
    """Run every test and return (model, test, column_name, failing_rows, status).

    Row-level checks (not_null, signs, bounds, patterns) count offending rows,
    and all of them on one table share a single aggregate pass. Keyed checks
    (unique, accepted values, relationships, unique combinations) count
    offending values, one small aggregate each. All branches form one job.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.kind in ROW_CHECKS:
            by_model.setdefault(t.model, []).append(t)
        else:
            parts.append(_failing_rows(t, models).select(
                F.lit(t.model).alias("model"), F.lit(t.kind).alias("test"),
                F.lit(t.column_name).alias("column_name"), F.col("failing_rows").cast(LongType())))
    for model, row_tests in by_model.items():
        counts = models[model].agg(*[F.count_if(_offending(t)).alias(f"c{i}") for i, t in enumerate(row_tests)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(t.kind).alias("test"), F.lit(t.column_name).alias("column_name"),
                     F.col(f"c{i}").cast(LongType()).alias("failing_rows"))
            for i, t in enumerate(row_tests)]))
        parts.append(counts.select(stacked.alias("s")).select(
            F.lit(model).alias("model"), "s.test", "s.column_name", "s.failing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))

