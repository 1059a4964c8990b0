"""How long a trip will take, by a regression tree over what is known at pickup.

The tree learns the logarithm of the duration, so that a meter left running for
a day weighs little more than a slow ride, and its predictions lie near the
median of similar trips.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.time import slot_of

KM_PER_DEGREE = 111.2
KNOWN_AT_PICKUP = ["pickup_time", "pu_lon", "pu_lat", "do_lon", "do_lat"]
CLUES = ["km", "hour", "weekday", "pu_lon", "pu_lat", "do_lon", "do_lat"]


def with_clues(trips: DataFrame) -> DataFrame:
    """Trips with the straight distance, the UTC hour and the weekday of their pickup."""
    north = F.col("do_lat") - F.col("pu_lat")
    east = (F.col("do_lon") - F.col("pu_lon")) * F.cos(F.radians("pu_lat"))
    return trips.withColumns(
        {"km": F.hypot(north, east) * KM_PER_DEGREE, "hour": slot_of("pickup_time", "h"), "weekday": slot_of("pickup_time", "wd")}
    )


def learn_durations(trips: DataFrame, depth: int = 8, least_trips: int = 50) -> PipelineModel:
    """A model of the duration of clean trips; each leaf of its tree rests on at least ``least_trips`` of them."""
    rows = with_clues(trips).select(*CLUES, F.ln("duration").alias("log_duration")).persist(StorageLevel.DISK_ONLY)
    try:
        if rows.isEmpty():
            raise ValueError("no trips to learn from")
        assembler = VectorAssembler(inputCols=CLUES, outputCol="clues")
        tree = DecisionTreeRegressor(
            featuresCol="clues", labelCol="log_duration", predictionCol="log_predicted", maxDepth=depth, minInstancesPerNode=least_trips
        )
        return PipelineModel([assembler, tree.fit(assembler.transform(rows))])
    finally:
        rows.unpersist()


def predict_durations(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Each trip with its true and its predicted duration in seconds."""
    predicted = model.transform(with_clues(trips))
    return predicted.select(*KNOWN_AT_PICKUP, "duration", F.exp("log_predicted").alias("predicted_duration"))


def monthly_errors(predicted: DataFrame) -> DataFrame:
    """Per pickup month the trips and the median absolute error in seconds, within a ten-thousandth of the ranks."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("pickup_time") / 86400).cast("int")), "month").alias("pickup_month")
    error = F.abs(F.col("predicted_duration") - F.col("duration"))
    return predicted.groupBy(month).agg(F.count(F.lit(1)).alias("n_trips"), F.percentile_approx(error, 0.5, 10_000).alias("median_error"))
