"""Forecast of creators' plays for the coming week.

A creator's level is their mean of daily plays over some trailing days, with or without
the weekly rhythm of all plays together. Which of these fits best changes with the
season, so the one with the smallest error in the week before is taken.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.videos import creator_of_actions
from reelflow.session import scratch_path, stored

WEEK = 7
#: Trailing days over which the level is taken, the last also for the weekly rhythm.
SPANS = (7, 14, 28)


def _candidates(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per creator with plays up to ``cutoff`` and each date of the week after: the forecasts of all methods."""
    ago = F.datediff(F.lit(cutoff), "event_date")
    known = days.filter(F.col("event_date") <= F.lit(cutoff))
    rhythm = dict(known.filter(ago < SPANS[-1]).groupBy(F.weekday("event_date")).agg(F.sum("plays")).collect())
    total = sum(rhythm.values())
    dates = [cutoff + dt.timedelta(days=i + 1) for i in range(WEEK)]
    week = F.explode(F.array(*[
        F.struct(F.lit(d).alias("date"), F.lit(WEEK * rhythm.get(d.weekday(), 0) / total if total else 1.0).alias("factor")) for d in dates
    ]))
    levels = known.groupBy("author_uid").agg(*[(F.coalesce(F.sum(F.when(ago < n, F.col("plays"))), F.lit(0)) / n).alias(f"level_{n}") for n in SPANS])
    methods = [F.col(f"level_{n}") * factor for factor in (F.lit(1.0), F.col("week.factor")) for n in reversed(SPANS)]
    return levels.withColumn("week", week).select("author_uid", F.col("week.date").alias("forecast_date"), F.array(*methods).alias("methods"))


def _with_actual(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """``forecasts`` with the ``actual`` plays of their dates, 0 on dates without any."""
    actual = days.select("author_uid", F.col("event_date").alias("forecast_date"), F.col("plays").alias("actual"))
    return forecasts.join(actual, ["author_uid", "forecast_date"], "left").fillna(0, ["actual"])


def _squared_error(forecast: Column) -> Column:
    return F.avg((forecast - F.col("actual")) ** 2)


def forecast_week(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per creator and date of the week after ``cutoff``: the forecast ``plays``, made from the dates up to ``cutoff`` only.

    ``days`` has the plays per ``author_uid`` and ``event_date``; dates without a row have none.
    """
    tried = _with_actual(_candidates(days, cutoff - dt.timedelta(days=WEEK)), days)
    errors = tried.agg(*[_squared_error(F.col("methods")[i]) for i in range(2 * len(SPANS))]).first()
    best = min(range(len(errors)), key=lambda i: errors[i] or 0.0)
    return _candidates(days, cutoff).select("author_uid", "forecast_date", F.col("methods")[best].alias("plays"))


def creator_play_forecast(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Each creator's expected plays on the seven dates after the last full day of the log, and a check one week earlier.

    ``check_plays`` is what the same method says about the date a week before from what
    was known then. Its root mean squared error is written to ``report_path`` beside that
    of the creator's mean over four weeks (default: a new folder under the shared
    checkpoint folder).
    """
    log = stored(creator_of_actions(spark, root).groupBy("author_uid", "event_date").agg(F.count_if(F.col("action") == "play").alias("plays")), "creator-days")
    days = log.filter("plays > 0")
    last = log.agg(F.max("event_date")).first()[0] or dt.date.today()
    end = last - dt.timedelta(days=1)
    week_ago = end - dt.timedelta(days=WEEK)
    check = stored(forecast_week(days, week_ago).withColumnRenamed("plays", "check_plays"), "forecast-check")

    ago = F.datediff(F.lit(week_ago), "event_date")
    mean = days.filter((ago >= 0) & (ago < 28)).groupBy("author_uid").agg((F.sum("plays") / 28).alias("mean_plays"))
    checked = _with_actual(check.join(mean, "author_uid", "left").fillna(0.0, ["mean_plays"]), days)
    report = checked.agg(F.count_distinct("author_uid").alias("creators"), F.sqrt(_squared_error(F.col("check_plays"))).alias("rmse"), F.sqrt(_squared_error(F.col("mean_plays"))).alias("mean_rmse"))
    report.write.mode("overwrite").parquet(os.path.join(report_path or scratch_path(spark, "play-forecast"), "metrics"))

    earlier = check.withColumn("forecast_date", F.date_add("forecast_date", WEEK))
    return forecast_week(days, end).join(earlier, ["author_uid", "forecast_date"], "left").select("author_uid", "forecast_date", "plays", "check_plays")
