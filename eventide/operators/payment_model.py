"""Chance that an order create is paid within the limit, learned from history.

Each create is labelled by its outcome (``matched`` = paid in time) and
described by what is known when it happens: hour of day and weekday, how
many events and creates its order had before it, and the gap since the
order's previous event. A logistic regression (Spark ML, trained with
distributed aggregation) is fitted on the earlier creates and scores the
later ones, so the score for a create never uses anything after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import epoch_ms, floor_div
from eventide.operators.ordered import before_in_sequence
from eventide.operators.sequences import CREATE, order_outcomes


def create_features(events: DataFrame, limit_seconds: int = 5) -> DataFrame:
    """One row per create: ids, start_ms, label ``paid`` and model features."""
    history = before_in_sequence(
        events.select("order_id", "seq", "event_type", "event_time"), "order_id", "event_time", "seq",
        {"prior_events": F.lit(True), "prior_creates": F.col("event_type") == F.lit(CREATE)})
    creates = history.where(F.col("event_type") == F.lit(CREATE))
    outcomes = order_outcomes(events, limit_seconds).select("seq", "outcome")
    seconds = F.unix_seconds(F.col("event_time"))
    gap = F.unix_seconds(F.col("event_time")) - F.unix_seconds(F.col("prev_time"))
    return creates.join(outcomes, "seq").select(
        "order_id", "seq", epoch_ms(F.col("event_time")).alias("start_ms"),
        (F.col("outcome") == F.lit("matched")).cast("double").alias("paid"),
        F.pmod(floor_div(seconds, 3600), F.lit(24)).cast("double").alias("hour"),
        F.pmod(floor_div(seconds, 86400) + F.lit(4), F.lit(7)).cast("double").alias("weekday"),
        F.col("prior_events").cast("double").alias("prior_events"),
        F.col("prior_creates").cast("double").alias("prior_creates"),
        F.when(F.col("prev_time").isNull(), F.lit(-1.0))
         .otherwise(F.log1p(F.greatest(gap, F.lit(0)).cast("double"))).alias("log_gap"),
        F.col("prev_time").isNull().cast("double").alias("first_event"))


def fit_and_score(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Fit on creates before the ``train_share`` time quantile, score the rest.

    Returns the held-out creates with ``paid`` and ``p_paid``.
    """
    cut = features.approxQuantile("start_ms", [train_share], 0.001)
    split_ms = cut[0] if cut else 0
    train = features.where(F.col("start_ms") <= F.lit(split_ms))
    test = features.where(F.col("start_ms") > F.lit(split_ms))
    encoder = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["hour_vec", "weekday_vec", "prior_events", "prior_creates", "log_gap", "first_event"],
        outputCol="features")
    model = Pipeline(stages=[encoder, assembler, LogisticRegression(
        featuresCol="features", labelCol="paid", maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(test)
    return scored.select("order_id", "seq", "start_ms", F.col("paid").cast("int").alias("paid"),
                         vector_to_array("probability")[1].alias("p_paid"))
