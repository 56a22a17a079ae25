"""Connected components, and the daily batch in another time zone and for emptied days."""

import datetime as dt

from pyspark.sql import functions as F

from reelflow.operators.components import connected_components
from reelflow.plans import batch


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select((F.col("id") * 7 % 307).alias("a"), ((F.col("id") + 1) * 7 % 307).alias("b"))
    other = spark.createDataFrame([(1000, 1001), (1002, 1001), (2000, 2000), (None, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(chain.unionByName(other)).collect()}
    assert {found[i] for i in found if i < 1000} == {0} and sum(i < 1000 for i in found) == 301
    assert {i: c for i, c in found.items() if i >= 1000} == {1000: 1000, 1001: 1000, 1002: 1000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_day_bounds_are_instants():
    start, end = batch.day_bounds_utc(dt.date(2025, 6, 1), "Asia/Shanghai")
    assert start == dt.datetime(2025, 5, 31, 16, tzinfo=dt.timezone.utc) and end - start == dt.timedelta(days=1)


def test_emptied_day_leaves_no_rows(spark, sf0001, tmp_path, monkeypatch):
    day, out = dt.date(2025, 6, 1), str(tmp_path / "out")
    batch.run_day(spark, sf0001, out, day)
    full = batch.daily_outputs
    monkeypatch.setattr(batch, "daily_outputs", lambda *args: {n: df.filter("false") for n, df in full(*args).items()})
    assert {r.rows for r in batch.run_day(spark, sf0001, out, day).collect()} == {0}
    assert all(spark.read.parquet(f"{out}/{name}").count() == 0 for name in batch.OUTPUTS)
