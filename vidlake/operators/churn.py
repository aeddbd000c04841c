"""Which active viewers will stay away in the coming week."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.time import utc_date
from vidlake.sources.workspace import materialised

HISTORY_DAYS = 14
AHEAD_DAYS = 7
FEATURES = ["absence", "quiet_share", "events_per_day"]


def active_days(events: DataFrame) -> DataFrame:
    """(user_id, day, events) of every day (UTC) on which a viewer did anything."""
    return events.where("user_id IS NOT NULL AND timestamp IS NOT NULL").groupBy("user_id", utc_date("timestamp").alias("day")).agg(F.count("*").alias("events"))


def _between(days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return days.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))


def viewer_history(days: DataFrame, until: dt.date) -> DataFrame:
    """Features of the viewers active in the two weeks before ``until``.

    ``absence`` is the log-odds of seven days away for somebody who comes as often
    as the viewer did.  Rates refer to the days that the data covers, so histories
    of different lengths can be compared.
    """
    recent = _between(days, until - dt.timedelta(HISTORY_DAYS), until)
    covered = F.datediff(F.lit(until), recent.agg(F.min("day")).scalar())
    seen = recent.groupBy("user_id").agg(F.count("*").alias("active"), F.max("day").alias("last"), F.sum("events").alias("events"))
    away = F.pow(1 - (F.col("active") + 0.5) / (covered + 1), F.lit(AHEAD_DAYS))
    return seen.select(
        "user_id",
        F.log(away / (1 - away)).alias("absence"),
        ((F.datediff(F.lit(until), "last") - 1) / covered).alias("quiet_share"),
        F.log(F.col("events") / F.col("active")).alias("events_per_day"),
    )


def with_outcome(viewers: DataFrame, days: DataFrame, since: dt.date) -> DataFrame:
    """The viewers with ``churned``: not seen in the week from ``since`` on."""
    back = _between(days, since, since + dt.timedelta(AHEAD_DAYS)).select("user_id", F.lit(False).alias("churned")).distinct()
    return viewers.join(back, "user_id", "left").withColumn("churned", F.coalesce("churned", F.lit(True)))


def churn_prediction(events: DataFrame, until: dt.date) -> DataFrame:
    """How probably each viewer of the two weeks before ``until`` stays away in the week after, and whether they did.

    A logistic regression learns from the last full week before ``until``: who of
    those active before it didn't come back in it.  Nothing from ``until`` on is
    learned from.  Where that week shows only one outcome, or nobody was active
    before it, the probability follows from how often the viewer came.
    """
    days = materialised(_between(active_days(events), until - dt.timedelta(HISTORY_DAYS + AHEAD_DAYS), until + dt.timedelta(AHEAD_DAYS)), "active-days")
    week_before = until - dt.timedelta(AHEAD_DAYS)
    lessons = materialised(with_outcome(viewer_history(days, week_before), days, week_before), "churn-lessons")
    viewers = with_outcome(viewer_history(days, until), days, until)
    if lessons.select("churned").distinct().count() < 2:
        return viewers.select("user_id", (1 / (1 + F.exp(-F.col("absence")))).alias("churn_probability"), "churned")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = LogisticRegression(regParam=0.001, labelCol="label")
    model = learner.fit(vectors.transform(lessons.withColumn("label", F.col("churned").cast("double"))))
    return model.transform(vectors.transform(viewers)).select("user_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
