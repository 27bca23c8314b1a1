"""Property tests of the column functions: many generated rows, one Spark job per property."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.functions import columns

T0 = datetime(2019, 1, 1)
seconds = st.integers(min_value=-10 * 86400, max_value=400 * 86400)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(seconds, seconds), min_size=50, max_size=200))
def test_duration_minutes_counts_minute_boundaries(spark, pairs):
    rows = [(T0 + timedelta(seconds=a), T0 + timedelta(seconds=b)) for a, b in pairs]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")
    got = [r[0] for r in df.select(columns.duration_minutes("p", "d")).collect()]
    want = [math.floor(b / 60) - math.floor(a / 60) for a, b in pairs]
    assert got == want


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=-100_000, max_value=100_000), min_size=20, max_size=100),
       st.sampled_from(["{}", "{}.0", " {} ", "{}.00"]))
def test_ids_as_text_become_their_integer(spark, values, form):
    df = spark.createDataFrame([(form.format(v),) for v in values], "t string")
    assert [r[0] for r in df.select(columns.strict_int_from_text("t")).collect()] == values


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 9)),
                          st.one_of(st.none(), st.integers(0, 3 * 86400)),
                          st.one_of(st.none(), st.integers(0, 300)),
                          st.sampled_from(["Green", "Yellow"])), min_size=30, max_size=150))
def test_surrogate_key_is_equal_exactly_when_the_keys_are(spark, keys):
    rows = [(v, None if s is None else T0 + timedelta(seconds=s), z, svc) for v, s, z, svc in keys]
    df = spark.createDataFrame(rows, "v int, p timestamp_ntz, z int, s string")
    got = [(tuple(r[:4]), r[4]) for r in df.select("v", "p", "z", "s",
                                                    columns.surrogate_key("v", "p", "z", "s")).collect()]
    by_key: dict = {}
    for k, h in got:
        by_key.setdefault(k, set()).add(h)
    assert all(len(h) == 1 for h in by_key.values())
    assert len({next(iter(h)) for h in by_key.values()}) == len(by_key)
