"""Who is likely to fall silent: a forecast from each participant's first four weeks in a course.

The model is a logistic regression on how much and how regularly someone wrote.  It learns only from
participants whose following four weeks had ended before ``cutoff``, and it sees nothing of anybody
after their first four weeks, so it could have been trained and used on that day.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulanet.functions.text import is_iso_date
from aulanet.session import materialize

WATCHED_DAYS, AHEAD_DAYS = 28, 56
FEATURES = ["log_interactions", "log_last_week", "log_active_days", "last_active", "log_recipients", "log_replies"]


def sent_interactions(keyed: DataFrame) -> DataFrame:
    """(graph_id, node, recipient, kind, day) of rows with a course, a sender and a readable date."""
    rows = keyed.filter(F.col("idcurso").isNotNull() & F.col("idorigen").isNotNull() & is_iso_date("fecha"))
    return rows.select(
        F.col("idcurso").alias("graph_id"),
        F.col("idorigen").alias("node"),
        F.col("iddestino").alias("recipient"),
        F.lower("tipointeraccion").alias("kind"),
        F.try_to_date("fecha", "yyyy-MM-dd").alias("day"),
    )


def first_weeks(sent: DataFrame) -> DataFrame:
    """One row per course and sender: first day, interactions and features of the first four weeks, and ``dropped_out``."""
    since = sent.groupBy("graph_id", "node").agg(F.min("day").alias("first_day"))
    rows = sent.join(since, ["graph_id", "node"]).withColumn("age", F.date_diff("day", "first_day")).filter(F.col("age") < AHEAD_DAYS)
    early = F.col("age") < WATCHED_DAYS
    watched = lambda value: F.when(early, value)
    return rows.groupBy("graph_id", "node", "first_day").agg(
        F.count_if(early).alias("interactions"),
        (F.count_if(~early) == 0).alias("dropped_out"),
        F.log1p(F.count_if(early)).alias("log_interactions"),
        F.log1p(F.count_if(early & (F.col("age") >= WATCHED_DAYS - 7))).alias("log_last_week"),
        F.log1p(F.count_distinct(watched(F.col("age")))).alias("log_active_days"),
        F.max(watched(F.col("age"))).cast("double").alias("last_active"),
        F.log1p(F.count_distinct(watched(F.col("recipient")))).alias("log_recipients"),
        F.log1p(F.count_if(early & (F.col("kind") == "respuesta"))).alias("log_replies"),
    )


def predict_dropout(keyed: DataFrame, cutoff: datetime.date = datetime.date(2017, 7, 1)) -> DataFrame:
    """(graph_id, node, first_day, interactions, dropped_out, risk) for those who began on or after ``cutoff``.

    Only participants whose eight weeks lie within the table's dates are listed.  Before the model has seen both
    outcomes, the risk is higher the fewer interactions someone had.
    """
    people, _ = materialize(first_weeks(sent_interactions(keyed)), "first-weeks")
    latest = sent_interactions(keyed).agg(F.max("day")).first()[0]
    ended = F.date_add("first_day", AHEAD_DAYS - 1)
    current = people.filter((F.col("first_day") >= F.lit(cutoff)) & (ended <= F.lit(latest).cast("date")))
    past = people.filter(ended < F.lit(cutoff)).withColumn("label", F.col("dropped_out").cast("double"))
    columns = ["graph_id", "node", "first_day", "interactions", "dropped_out"]
    outcomes = past.agg(F.count_distinct("label")).first()[0]
    if outcomes < 2:
        return current.select(*columns, (1 / (1 + F.col("interactions"))).alias("risk"))
    learnt = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past).select("features", "label")
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(learnt)
    odds = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return current.select(*columns, (1 / (1 + F.exp(-odds))).alias("risk"))
