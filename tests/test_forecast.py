"""Play forecasts: as good as the mean on real logs, better where there is a weekly rhythm, and blind to later days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelflow.plans.forecast import creator_play_forecast, forecast_week
from reelflow.sources.schemas import SCHEMAS
from tests.conftest import data_root

END = dt.date(2025, 6, 15)


def test_error_beside_that_of_the_mean(spark, tmp_path):
    found = creator_play_forecast(spark, os.path.join(data_root(), "sf0.1"), str(tmp_path)).toPandas()
    report = spark.read.parquet(str(tmp_path / "metrics")).first()
    assert report.creators >= 100 and report.rmse <= 1.1 * report.mean_rmse
    assert (found.groupby("author_uid").size() == 7).all() and found.plays.ge(0).all() and found.check_plays.dropna().ge(0).all()


def test_weekly_rhythm_is_followed(spark):
    dates = [END - dt.timedelta(days=i) for i in range(-7, 50)]
    rows = [(c, d, (c + 1) * (30 if d.weekday() >= 5 else 10)) for c in range(5) for d in dates] + [(9, END + dt.timedelta(days=1), 5)]
    days = spark.createDataFrame(rows, "author_uid long, event_date date, plays long")
    actual = {(c, d): p for c, d, p in rows}
    found = {(r.author_uid, r.forecast_date): r.plays for r in forecast_week(days, END).collect()}
    assert found == pytest.approx({k: p for k, p in actual.items() if k[1] > END and k[0] != 9})
    known = days.filter(F.col("event_date") <= F.lit(END))
    assert {(r.author_uid, r.forecast_date): r.plays for r in forecast_week(known, END).collect()} == found


def test_empty_log(spark, tmp_path):
    for name in ("actions", "video_snapshots"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert creator_play_forecast(spark, str(tmp_path)).count() == 0
