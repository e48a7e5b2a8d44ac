"""Forecast of soil humidity ten minutes ahead, from each site's level and recent trend.

Readings are first averaged per site and minute, so that everything after it handles at most
1,440 rows per site and day. A regression forest learns the coming change from the trends of the last
minutes; it sees nothing later than the minute it forecasts from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import reuse, stored

AHEAD_SECONDS = 600
# How far back each trend looks.
TRENDS = {"trend_3m": 180, "trend_6m": 360, "trend_12m": 720}
FEATURES = ("avg_soil_humidity", "trend_within", "spread", *TRENDS, "minutes_known")
DRY_BELOW = 30


def minute_history(readings: DataFrame) -> DataFrame:
    """Mean humidity per site and minute, its recent trends (points per hour) and its value ten minutes later."""
    usable = readings.where("location is not null and soil_humidity_percent between 0 and 100")
    hours = F.unix_micros("event_ts") / 3.6e9
    minutes = usable.groupBy("location", F.date_trunc("minute", "event_ts").alias("minute_start")).agg(
        F.avg("soil_humidity_percent").alias("avg_soil_humidity"),
        F.coalesce(F.regr_slope("soil_humidity_percent", hours - F.floor(hours)), F.lit(0.0)).alias("trend_within"),
        F.coalesce(F.stddev_samp("soil_humidity_percent"), F.lit(0.0)).alias("spread"),
    )
    second = F.unix_seconds("minute_start")
    by_time = Window.partitionBy("location").orderBy(second)
    trends = {
        name: F.coalesce(F.regr_slope("avg_soil_humidity", second / 3600.0).over(by_time.rangeBetween(-back, 0)), F.lit(0.0))
        for name, back in TRENDS.items()
    }
    return minutes.withColumns(
        trends
        | {
            "minutes_known": F.count(F.lit(1)).over(by_time.rangeBetween(-max(TRENDS.values()), 0)).cast("double"),
            "actual_10m": F.max("avg_soil_humidity").over(by_time.rangeBetween(AHEAD_SECONDS, AHEAD_SECONDS)),
        }
    )


def train_forecast(history: DataFrame, seed: int = 7) -> PipelineModel | None:
    """Learn the change over the next ten minutes; None if no minute has a later value to learn from."""
    known = history.where("actual_10m is not null").select(*FEATURES, (F.col("actual_10m") - F.col("avg_soil_humidity")).alias("later_change"))
    # The forest goes over the minutes several times.
    known = known.cache()
    if known.isEmpty():
        known.unpersist()
        return None
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestRegressor(labelCol="later_change", predictionCol="change", numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=seed)
    model = PipelineModel([features, forest.fit(features.transform(known))])
    known.unpersist()
    return model


def forecast_humidity(readings: DataFrame, train_before: dt.datetime) -> DataFrame:
    """Forecast every site's humidity for ten minutes after each minute with readings.

    Learns only from readings before ``train_before``. Without any to learn from, the forecast
    is the present value.
    """
    readings = stored(readings.select("location", "event_ts", "soil_humidity_percent"), "humidity-readings")
    history = reuse(minute_history(readings))
    model = train_forecast(minute_history(readings.where(F.col("event_ts") < F.lit(train_before))))
    ahead = history.withColumn("change", F.lit(0.0)) if model is None else model.transform(history)
    forecast = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("avg_soil_humidity") + F.col("change")))
    return ahead.select(
        "location", "minute_start", "avg_soil_humidity", "actual_10m", forecast.alias("forecast_10m"),
        (forecast < DRY_BELOW).cast("int").alias("needs_watering_10m"),
    )
