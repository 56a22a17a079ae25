"""Which users will be active again in the coming week.

A user is described as of one day by the activity up to that day, always relative
to it, so one model can be learned at an earlier day, where the week after is
known, and then be applied to the last day of the log.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.actions import load_clean_actions
from reelflow.session import scratch_path, stored

WEEK = 7
#: Trailing spans, in days, over which active days are counted.
SPANS = (3, 7, 14, 28)
FEATURES = ["active_share", "days_since_last", "days_since_first", "events_per_day", *[f"active_{n}d" for n in SPANS]]


def activity_as_of(days: DataFrame, first_day: dt.date, day: dt.date) -> DataFrame:
    """Per user with events up to ``day``: ``active_days`` and the ``FEATURES`` seen from that day.

    ``days`` has the number of ``events`` per ``uid`` and ``event_date``; later days are not read.
    """
    ago = F.datediff(F.lit(day), "event_date")
    known = days.filter(F.col("event_date") <= F.lit(day)).groupBy("uid").agg(
        F.count(F.lit(1)).alias("active_days"), F.min(ago).alias("last"), F.max(ago).alias("first"), F.sum("events").alias("events"),
        *[F.count_if(ago < n).alias(f"active_{n}d") for n in SPANS],
    )
    return known.select(
        "uid", "active_days", (F.col("active_days") / ((day - first_day).days + 1)).alias("active_share"),
        F.log1p("last").alias("days_since_last"), F.log1p("first").alias("days_since_first"),
        F.log1p(F.col("events") / F.col("active_days")).alias("events_per_day"), *[F.col(f"active_{n}d").cast("double") for n in SPANS],
    )


def user_return_model(spark: SparkSession, root: str, seed: int = 17, holdout: float = 0.2, model_path: str | None = None) -> DataFrame:
    """Per user, the chance of an event in the week after the log ends, and a check of the same model one week earlier.

    The model learns from activity up to a week before the last day who was active
    in that week. ``check_prob`` is its prediction from the same view; ``return_prob``
    applies it to the whole log. A seeded hash of the uid holds out ``holdout`` of the
    users from learning (``held_out``). The saved model folder's ``metrics`` table has
    the area under the curve for them, beside that of ranking by active days alone.
    Users whose first event lies in the last week have no ``check_prob``. If the log
    is too short to learn from, all chances are null.
    """
    log = load_clean_actions(spark, root).filter(F.col("uid").isNotNull())
    days = stored(log.groupBy("uid", "event_date").agg(F.count(F.lit(1)).alias("events")), "user-days")
    first, last = days.agg(F.min("event_date"), F.max("event_date")).first()
    drawn = F.pmod(F.xxhash64(F.lit(seed), "uid"), F.lit(1_000_000)) / 1_000_000 < holdout
    cutoff = last - dt.timedelta(days=WEEK) if last else None
    if last is None or cutoff < first:
        return days.select("uid", F.lit(None).cast("double").alias("return_prob"), F.lit(None).cast("double").alias("check_prob"), F.lit(False).alias("held_out")).distinct()

    back = days.filter(F.col("event_date") > F.lit(cutoff)).select("uid").distinct().withColumn("_back", F.lit(1.0))
    earlier = stored(
        activity_as_of(days, first, cutoff).join(back, "uid", "left").withColumn("back", F.coalesce("_back", F.lit(0.0))).withColumn("held_out", drawn).drop("_back"),
        "user-activity",
    )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="back", maxIter=100, regParam=0.001),
    ]).fit(earlier.filter("not held_out"))
    path = model_path or scratch_path(spark, "user-return-model")
    model.write().overwrite().save(path)

    chance = lambda rows: model.transform(rows).withColumn("chance", F.element_at(vector_to_array("probability"), 2))
    checked = chance(earlier)
    held = checked.filter("held_out").select("back", "chance", F.col("active_days").cast("double").alias("active_days"))
    area = lambda column: BinaryClassificationEvaluator(labelCol="back", rawPredictionCol=column, numBins=0).evaluate(held)
    metrics = spark.createDataFrame([(held.count(), area("chance"), area("active_days"))], "held_out bigint, auc double, active_days_auc double")
    metrics.write.mode("overwrite").parquet(os.path.join(path, "metrics"))

    now = chance(activity_as_of(days, first, last)).select("uid", F.col("chance").alias("return_prob"))
    before = checked.select("uid", F.col("chance").alias("check_prob"), "held_out")
    return now.join(before, "uid", "left").select("uid", "return_prob", "check_prob", F.coalesce("held_out", F.lit(False)).alias("held_out"))
