"""Column -> Column helpers shared by the models, loads and reports.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.schemas import MONEY

#: Vendor codes of the trip records and their names; other codes have no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

_NULL_TOKEN = "_null_"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A double amount as ``decimal(18,3)``, rounded half to even (12.34 -> 12.340)."""
    return F.bround(col_of(c).cast("double"), 3).cast(MONEY)


def lenient_int(c: str | Column) -> Column:
    """Integer value of a numeric column, NULL when it is not a whole number.

    Whole doubles convert exactly; out-of-range values also give NULL.
    """
    x = col_of(c).cast("double")
    return F.when(x == F.floor(x), x.try_cast("int"))


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), value.cast("string"))).cast("int")


def strict_int(c: str | Column) -> Column:
    """Integer value of a numeric column (half to even); the job fails on values out of range."""
    x = col_of(c)
    whole = F.bround(x.cast("double"), 0).try_cast("int")
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(whole.isNull(), _fail("value out of integer range: ", x))
            .otherwise(whole))


def strict_int_from_text(c: str | Column) -> Column:
    """Integer from an ID that arrives as text, through its numeric value.

    ``'2'`` and ``'2.0'`` both give 2. NULL stays NULL. Text that is not a number
    fails the job whatever the session's ANSI setting.
    """
    x = col_of(c)
    number = x.try_cast("double")
    whole = F.bround(number, 0).try_cast("int")
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(number.isNull(), _fail("not a number: ", x))
            .when(whole.isNull(), _fail("value out of integer range: ", x))
            .otherwise(whole))


def vendor_name(c: str | Column) -> Column:
    """Name of a vendor code; codes without a name give NULL (no default)."""
    code = col_of(c)
    expr = None
    for key, name in VENDOR_NAMES.items():
        expr = (F.when(code == key, F.lit(name)) if expr is None
                else expr.when(code == key, F.lit(name)))
    return expr


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic string key over columns; equal exactly when the inputs are.

    Each value is rendered as text with a NULL token, joined by ``|`` and hashed
    with MD5. The separator and token cannot occur in numbers or timestamps.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(_NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def row_fingerprint(cols: Iterable[str | Column], separator: str = "") -> Column:
    """MD5 over the text of each column, NULL as empty text, no separator by default.

    Without a separator, zone pairs (1, 23) and (12, 3) give the same print; pass
    ``separator`` to tell them apart.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 of a wall-clock (``timestamp_ntz``) value, zone-free."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, col_of(c).cast("timestamp_ntz"))


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minute boundaries crossed from pickup to dropoff, as bigint.

    Both times are cut to the minute and then subtracted, so 00:00:59 to 00:01:01
    is 1. Negative when the dropoff is earlier; NULL when either is NULL.
    """
    return (F.floor(epoch_seconds(dropoff) / 60) - F.floor(epoch_seconds(pickup) / 60)).cast("bigint")


def duration_hours(pickup: str | Column, dropoff: str | Column, places: int = 3) -> Column:
    """Whole-second difference in hours, rounded half up to ``places``."""
    seconds = epoch_seconds(dropoff) - epoch_seconds(pickup)
    return F.round(seconds.cast("double") / 3600.0, places)


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def time_unit_start(c: str | Column, unit: str) -> Column:
    """Wall-clock time cut to the start of its hour, day, month or year."""
    unit = unit.lower()
    if unit not in ("hour", "day", "month", "year"):
        raise ValueError(f"unit must be hour, day, month or year, not {unit!r}")
    return F.date_trunc(unit, col_of(c)).cast("timestamp_ntz")


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``; ``PULocationID`` -> ``pu_location_id``."""
    out: list[str] = []
    for i, ch in enumerate(name):
        if ch.isupper():
            prev = name[i - 1] if i else ""
            nxt = name[i + 1] if i + 1 < len(name) else ""
            if prev and prev != "_" and (prev.islower() or prev.isdigit() or (nxt and nxt.islower())):
                out.append("_")
            out.append(ch.lower())
        else:
            out.append(ch)
    return "".join(out)
