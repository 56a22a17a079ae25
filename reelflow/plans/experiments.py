"""Effects of app experiments on what users do, adjusted for what they did before.

Most of the spread between users was there before the experiment. Taking away the
part of a metric that the same user's earlier behaviour predicts leaves the effect
as it is and narrows its error, so smaller effects show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.actions import load_clean_actions
from reelflow.session import stored

METRICS = ("watch_ms", "plays", "active_days")


def user_metrics(log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per user active from ``first`` to ``last``: each metric on these days, and before them as ``before_<metric>``."""
    days = log.filter(F.col("event_date") <= F.lit(last)).groupBy("uid", "event_date").agg(
        F.coalesce(F.sum("watch_ms"), F.lit(0)).alias("watch_ms"), F.count_if(F.col("action") == "play").alias("plays"), F.lit(1).alias("active_days")
    )
    inside = F.col("event_date") >= F.lit(first)
    total = lambda when, metric: F.sum(F.when(when, F.col(metric)).otherwise(0)).cast("double")
    found = days.groupBy("uid").agg(*[total(inside, m).alias(m) for m in METRICS], *[total(~inside, m).alias(f"before_{m}") for m in METRICS])
    return found.filter(F.col("active_days") > 0)


def adjusted_effects(users: DataFrame) -> DataFrame:
    """Per metric: users and mean of each group, the adjusted effect of the treatment and its standard error.

    ``users`` has one row per user with the columns of :func:`user_metrics` and the
    boolean ``treated``. Values that a group is too small for are null.
    """
    slopes = users.agg(*[(F.covar_pop(m, f"before_{m}") / F.nullif(F.var_pop(f"before_{m}"), F.lit(0.0))).alias(m) for m in METRICS]).first()
    by_metric = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), (F.col(m) - F.lit(slopes[m] or 0.0) * F.col(f"before_{m}")).alias("adjusted")) for m in METRICS
    ]))
    group = lambda column, treated: F.when(F.col("treated") == F.lit(treated), F.col(column))
    sides = {"control": False, "treatment": True}
    stats = users.select("treated", by_metric.alias("m")).select("treated", "m.*").groupBy("metric").agg(
        *[F.count(group("value", t)).alias(f"{name}_users") for name, t in sides.items()],
        *[F.avg(group("value", t)).alias(f"{name}_mean") for name, t in sides.items()],
        (F.avg(group("adjusted", True)) - F.avg(group("adjusted", False))).alias("effect"),
        F.sqrt(sum(F.var_samp(group("adjusted", t)) / F.nullif(F.count(group("adjusted", t)), F.lit(0)) for t in sides.values())).alias("std_error"),
    )
    named = users.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    columns = ["metric", "control_users", "treatment_users", "control_mean", "treatment_mean", "effect", "std_error"]
    return named.join(F.broadcast(stats), "metric", "left").fillna(0, ["control_users", "treatment_users"]).select(*columns)


def experiment_report(spark: SparkSession, root: str, assignment: DataFrame, days: int = 28) -> DataFrame:
    """The effect of an experiment over the last ``days`` days of the log on watch time, plays and active days.

    ``assignment`` has one row per ``uid`` with the boolean ``treated``. Users without an
    action on these days, or without an assignment, take no part.
    """
    log = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    last = log.agg(F.max("event_date")).first()[0] or dt.date.today()
    users = user_metrics(log, last - dt.timedelta(days=days - 1), last).join(assignment.select("uid", "treated"), "uid")
    return adjusted_effects(stored(users, "experiment-users"))
