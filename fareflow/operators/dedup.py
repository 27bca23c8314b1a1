"""Keep the first row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               nulls_last: bool = True) -> DataFrame:
    """One row per distinct ``keys`` (NULL counts as a value).

    The kept row is the least by ``order`` ascending, then by every remaining
    column ascending, NULLs last, so the choice is deterministic even when rows
    tie on ``order``. Filtering ``row_number() == 1`` lets Spark insert a partial
    group limit before the shuffle, so a key with many copies is cut down on the
    map side and never reaches one task whole.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort = [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first()
            for c in list(order) + rest]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
