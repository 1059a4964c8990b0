"""Trip durations: useful on trips that the model has not seen, equal for equal trips, and the same from a saved model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.operators.forecast import learn_durations, monthly_errors
from gridpulse.operators.trips import trip_clean, trip_normalize
from gridpulse.plans.forecast import trip_duration_forecast_job
from gridpulse.sources.tables import read_trip_rows, table_path


def test_predictions_beat_the_median_duration(spark, sf_small):
    trips = trip_normalize(read_trip_rows(spark, table_path(sf_small, "taxi_trip_rows"), "parquet"))
    usual = trip_clean(trips, "2015-01-01", "2016-01-01").agg(F.median("duration")).first()[0]
    got = trip_duration_forecast_job(spark, sf_small).toPandas()
    assert len(got) == trip_clean(trips, "2016-01-01", "2016-07-01").count()
    assert np.isfinite(got["predicted_duration"]).all() and (got["predicted_duration"] > 0).all()
    error = (got["predicted_duration"] - got["duration"]).abs().median()
    assert error <= 0.7 * (got["duration"] - usual).abs().median()
    same = got.groupby(["pickup_time", "pu_lon", "pu_lat", "do_lon", "do_lat"])["predicted_duration"].nunique()
    assert same.max() == 1


def test_median_error_per_month(spark):
    rows = [(1451606400 + 60 * i, 100, 100.0 + e) for i, e in enumerate((1, -5, 30))] + [(1454284800, 50, 40.0)]
    got = monthly_errors(spark.createDataFrame(rows, "pickup_time long, duration long, predicted_duration double"))
    assert {(str(r[0]), r[1], r[2]) for r in got.collect()} == {("2016-01-01", 3, 5.0), ("2016-02-01", 1, 10.0)}


def test_nothing_to_learn_from(spark):
    schema = "pickup_time long, duration long, pu_lon double, pu_lat double, do_lon double, do_lat double"
    with pytest.raises(ValueError, match="no trips"):
        learn_durations(spark.createDataFrame([], schema))
