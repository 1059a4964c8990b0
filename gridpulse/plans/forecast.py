"""The job that learns trip durations from one period and predicts those of a later one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators.forecast import learn_durations, monthly_errors, predict_durations
from gridpulse.operators.trips import trip_clean, trip_normalize
from gridpulse.session import fresh_dir
from gridpulse.sources.files import require_absent
from gridpulse.sources.tables import read_trip_rows, table_path


def learn_trip_durations(spark: SparkSession, input_path: str, period: tuple[str, str], model_path: str, fmt: str = "csv") -> None:
    """Learn from the clean trips of a period ``(start, end)`` and save the model, which must not exist yet."""
    trips = trip_clean(trip_normalize(read_trip_rows(spark, input_path, fmt)), *period)
    learn_durations(trips).save(model_path)


def forecast_trip_durations(
    spark: SparkSession, input_path: str, period: tuple[str, str], model_path: str, output: str, fmt: str = "csv"
) -> DataFrame:
    """Predict the clean trips of a period with a saved model.

    Writes and returns one row per trip under ``<output>/trips``, and writes the
    median error per pickup month under ``<output>/errors``. Fails if ``output`` exists.
    """
    require_absent(spark, output)
    trips = trip_clean(trip_normalize(read_trip_rows(spark, input_path, fmt)), *period)
    predict_durations(trips, PipelineModel.load(model_path)).write.parquet(f"{output}/trips")
    predicted = spark.read.parquet(f"{output}/trips")
    monthly_errors(predicted).write.parquet(f"{output}/errors")
    return predicted


def trip_duration_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the folder's trips of 2015 and predict those of the first half of 2016."""
    root, trips = fresh_dir(spark, "trip_duration_forecast_job"), table_path(folder, "taxi_trip_rows")
    learn_trip_durations(spark, trips, ("2015-01-01", "2016-01-01"), f"{root}/model", "parquet")
    return forecast_trip_durations(spark, trips, ("2016-01-01", "2016-07-01"), f"{root}/model", f"{root}/forecast", "parquet")
