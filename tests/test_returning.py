"""The model of returning users: better than counting active days, and blind to the week that it predicts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelflow.plans.returning import activity_as_of, user_return_model
from reelflow.sources.schemas import SCHEMAS
from tests.conftest import data_root


def test_held_out_users(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = user_return_model(spark, os.path.join(data_root(), "sf0.1"), model_path=path).toPandas()
    metrics = spark.read.parquet(os.path.join(path, "metrics")).first()
    assert metrics.held_out == rows.held_out.sum() >= 500
    assert metrics.auc >= metrics.active_days_auc - 0.01 and metrics.auc > 0.55
    assert rows.uid.is_unique and rows.return_prob.between(0, 1).all()
    assert rows.check_prob.dropna().between(0, 1).all() and not rows.held_out[rows.check_prob.isna()].any()


def test_later_days_are_not_seen(spark):
    day = dt.date(2025, 6, 10)
    rows = [(u, day + dt.timedelta(days=d), 1 + u) for u in range(5) for d in range(-20 + u, 9, u + 2)]
    days = spark.createDataFrame(rows, "uid long, event_date date, events long")
    view = lambda table: sorted(map(tuple, activity_as_of(table, dt.date(2025, 5, 1), day).collect()))
    assert view(days) == view(days.filter(F.col("event_date") <= F.lit(day))) and len(view(days)) == 5


@pytest.mark.parametrize("n", [0, 3])
def test_a_log_too_short_to_learn_from(spark, tmp_path, n):
    at = dt.datetime(2025, 5, 1)
    rows = [(i, i, 7, "play", at, at, 1, None, None, None) for i in range(n)]
    spark.createDataFrame(rows, SCHEMAS["actions"]).write.parquet(str(tmp_path / "actions.parquet"))
    assert sorted(tuple(r) for r in user_return_model(spark, str(tmp_path)).collect()) == [(i, None, None, False) for i in range(n)]
