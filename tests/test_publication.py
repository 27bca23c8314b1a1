"""Published copies are compared value by value, and only damaged ones are written again."""

from __future__ import annotations

import os

from fareflow.plans import publication
from fareflow.session import fresh_dir


def written(folder):
    return {os.path.join(place, name): os.stat(os.path.join(place, name)).st_mtime_ns
            for place, _, names in os.walk(folder.removeprefix("file:")) for name in names if name.endswith(".parquet")}


def test_only_damaged_copies_are_published_again(spark):
    rows = [(f"f{i % 4}", i % 3 or None, float(i % 5)) for i in range(40)] + [("f0", None, 1.0)] * 2
    source = spark.createDataFrame(rows, "source_file string, a int, b double")
    folder = fresh_dir(spark, "test_publication")
    swapped = source.selectExpr("source_file", "case when source_file = 'f1' then 3 - a else a end as a", "b")
    publication.publish_files(swapped.filter("source_file <> 'f3'"), folder)
    sound = {x: t for x, t in written(folder).items() if "file=f0" in x or "file=f2" in x}
    report = {r["source_file"]: tuple(r)[1:] for r in publication.repair_publication(spark, source, folder).collect()}
    assert report["f0"] == report["f2"] == (0, 0, False, True) and report["f3"] == (10, 0, True, True)
    assert report["f1"][2:] == (True, True) and report["f1"][0] == report["f1"][1] > 0
    after = written(folder)
    assert sound.items() <= after.items()
    assert not any(r["republished"] for r in publication.repair_publication(spark, source, folder).collect())
    assert written(folder) == after
