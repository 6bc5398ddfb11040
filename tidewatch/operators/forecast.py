"""How likely each student is to stay away next week, learned from the weeks before.

What tells most is how often a student attended in the last two weeks. Students who are equal
in that are counted together, so a model is fitted to a few dozen rows however many students
there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import utc_date
from tidewatch.workspace import stash

HABITS = ("last_week", "week_before")
#: Missing a whole week says more than the count of days alone.
FEATURES = """
    SELECT *, ln(1 + last_week) AS log_last_week, ln(1 + week_before) AS log_week_before,
           double(last_week = 0) AS missed_last_week, double(last_week + week_before = 0) AS missed_both
    FROM __THIS__
"""
FEATURE_COLUMNS = ["log_last_week", "log_week_before", "missed_last_week", "missed_both"]


def weeks_around(typed_metrics: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per (student_id, snapshot_date): active days in the last week and the week before it, by
    lines loaded before the snapshot date (UTC), and in the week from that date on, by any line.
    Students without an active day near a date have no row for it."""
    active = (F.col("session_attended_min") > 0) & F.col("metric_date").isNotNull()
    attended = typed_metrics.where(active).groupBy("student_id", "metric_date").agg(F.min(utc_date("loaded_at")).alias("loaded"))
    near = F.filter(F.array(*map(F.lit, days)), lambda d: F.datediff("metric_date", d).between(-14, 6))
    offset, known = F.datediff("metric_date", "snapshot_date"), F.col("loaded") < F.col("snapshot_date")
    return attended.select("*", F.explode(near).alias("snapshot_date")).groupBy("student_id", "snapshot_date").agg(
        F.count_if(known & offset.between(-7, -1)).alias("last_week"),
        F.count_if(known & offset.between(-14, -8)).alias("week_before"),
        F.count_if(offset >= 0).alias("next_week"),
    )


def fit_forecast(habits: DataFrame) -> PipelineModel:
    """A logistic model of staying away, from rows with both `HABITS` and a boolean `inactive`.

    Two imagined students, an absent one who stays away and a daily one who comes back, are
    added, so that a model exists even where past weeks show one outcome only, or nothing.
    """
    imagined = habits.sparkSession.createDataFrame([(0, 0, True, 1), (7, 7, False, 1)], "last_week long, week_before long, inactive boolean, n long")
    groups = habits.groupBy(*HABITS, "inactive").agg(F.count(F.lit(1)).alias("n")).unionByName(imagined)
    rows = stash(groups.select(*HABITS, F.col("inactive").cast("double").alias("label"), F.col("n").cast("double").alias("weight")), "habits")
    prepare = PipelineModel([SQLTransformer(statement=FEATURES), VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")])
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(prepare.transform(rows))
    return PipelineModel([*prepare.stages, model])


def forecast(habits: DataFrame, model: PipelineModel) -> DataFrame:
    """student_id and the probability that the student stays away for the week to come."""
    return model.transform(habits.select("student_id", *HABITS)).select("student_id", vector_to_array("probability")[1].alias("probability"))
