"""The daily batch run replaces only its own day and is safe to rerun."""

import datetime as dt
import os

from pyspark.sql import functions as F

from reelflow.plans import actions, batch


def _rows(spark, path, day=None):
    df = spark.read.parquet(path)
    if day is not None:
        df = df.filter(F.col("event_date") == F.lit(day))
    return sorted(tuple(r) for r in df.select(sorted(df.columns)).collect())


def test_run_day_partitions_and_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    batch.run_day(spark, sf0001, out, d1)
    batch.run_day(spark, sf0001, out, d2)
    first = {n: _rows(spark, os.path.join(out, n)) for n in batch.OUTPUTS}
    counts = batch.run_day(spark, sf0001, out, d1).collect()
    again = {n: _rows(spark, os.path.join(out, n)) for n in batch.OUTPUTS}
    assert first == again
    whole = actions.daily_activity(spark, sf0001).filter(F.col("event_date").isin(d1, d2))
    stored = spark.read.parquet(os.path.join(out, "daily_activity"))
    assert sorted(tuple(r) for r in stored.select(sorted(whole.columns)).collect()) == \
        sorted(tuple(r) for r in whole.select(sorted(whole.columns)).collect())
    by_name = {r.table_name: r.rows for r in counts}
    assert by_name["daily_activity"] == len(_rows(spark, os.path.join(out, "daily_activity"), d1))


def test_command_line_fails_with_status(tmp_path):
    assert batch.main(["--root", str(tmp_path / "missing"), "--out", str(tmp_path / "o"), "--run-date", "2025-06-01"]) == 1


def test_incremental_metrics_equal_whole_input(spark, sf0001, tmp_path):
    from reelflow.plans import incremental
    from reelflow.sources.tables import read_table

    cuts = [dt.datetime(2025, 5, 20), dt.datetime(2025, 6, 10), dt.datetime(2025, 6, 11)]
    state = str(tmp_path / "state")
    # Stop after the first two batches, then run everything: the rerun resumes after the last commit.
    raw = read_table(spark, sf0001, "actions")
    incremental.apply_batch(spark, state, 0, raw.filter(F.col("received_at") <= F.lit(cuts[0])))
    incremental.apply_batch(spark, state, 0, raw.filter(F.col("received_at") <= F.lit(cuts[0])))
    got = incremental.incremental_from_table(spark, sf0001, state, cuts)
    want = actions.daily_video_metrics(spark, sf0001)
    cols = sorted(want.columns)
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(tuple(r) for r in want.select(cols).collect())
