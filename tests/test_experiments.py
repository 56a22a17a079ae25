"""Experiment effects against numpy, and groups too small for them."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from reelflow.plans.experiments import METRICS, adjusted_effects, user_metrics


def users_table(spark, rows):
    columns = [*METRICS, *[f"before_{m}" for m in METRICS]]
    return spark.createDataFrame([(i, i % 2 == 1, *map(float, r)) for i, r in enumerate(rows)], "uid long, treated boolean, " + ", ".join(f"{c} double" for c in columns))


def test_adjustment_narrows_the_error(spark):
    draw = np.random.default_rng(4)
    before = draw.normal(50, 20, size=(400, 3))
    after = before * [1, 0.5, 0] + draw.normal(0, 5, size=(400, 3))
    after[1::2] += 3
    found = {r.metric: r for r in adjusted_effects(users_table(spark, np.hstack([after, before]))).collect()}
    assert set(found) == set(METRICS)
    for k, metric in enumerate(METRICS):
        x, y = before[:, k], after[:, k]
        adjusted = y - np.cov(y, x, bias=True)[0, 1] / x.var() * x
        control, treated = adjusted[::2], adjusted[1::2]
        row = found[metric]
        assert (row.control_users, row.treatment_users) == (200, 200)
        assert np.isclose(row.effect, treated.mean() - control.mean()) and np.isclose(row.treatment_mean, y[1::2].mean())
        assert np.isclose(row.std_error, (treated.var(ddof=1) / 200 + control.var(ddof=1) / 200) ** 0.5)
        assert abs(row.effect - 3) < 4 * row.std_error and row.std_error < 0.6


def test_small_groups(spark):
    none = adjusted_effects(users_table(spark, np.ones((2, 6))).filter("false")).collect()
    assert {tuple(r) for r in none} == {(m, 0, 0, None, None, None, None) for m in METRICS}
    two = adjusted_effects(users_table(spark, np.ones((2, 6)))).collect()
    assert {tuple(r) for r in two} == {(m, 1, 1, 1.0, 1.0, 0.0, None) for m in METRICS}


def test_metrics_before_and_during(spark):
    day = dt.date(2025, 6, 10)
    rows = [(1, "play", -3, 500), (1, "like", -3, None), (1, "play", 0, None), (1, "finish", 1, 70), (1, "play", 1, 30), (2, "play", -1, 9), (3, "like", 2, None), (3, "play", 5, 8)]
    log = spark.createDataFrame(rows, "uid long, action string, day int, watch_ms int").withColumn("event_date", F.date_add(F.lit(day), F.col("day")))
    found = {tuple(r) for r in user_metrics(log, day, day + dt.timedelta(days=2)).select("uid", *METRICS, *[f"before_{m}" for m in METRICS]).collect()}
    assert found == {(1, 100, 2, 2, 500, 1, 1), (3, 0, 0, 1, 0, 0, 0)}
