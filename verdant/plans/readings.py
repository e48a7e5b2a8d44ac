"""Shared first steps of the jobs: decode the topic, clean, join the registry, enrich."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.cleaning import null_out_of_range
from verdant.operators.enrich import enrich, join_locations
from verdant.session import use_utc
from verdant.sources.tables import spread, table
from verdant.sources.topic import decode_readings, valid_readings

ENRICHED_COLUMNS = (
    "msg_offset",
    "event_ts",
    "location",
    "location_id",
    "crop_type",
    "latitude",
    "longitude",
    "season",
    "day_period",
    "is_error",
    "soil_temperature_c",
    "air_temperature_c",
    "soil_humidity_percent",
    "air_humidity_percent",
    "soil_ph",
    "soil_salinity_ds_m",
    "light_intensity_lux",
    "water_level_percent",
    "temp_diff_air_soil",
    "humidity_diff_air_soil",
    "ph_status",
    "salinity_status",
    "is_anomaly_temp",
    "is_anomaly_humidity",
    "is_sensor_error",
    "needs_watering",
    "possible_overheating",
    "ph_not_optimal",
    "env_health_score",
)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(table(spark, tables_dir, "farm_messages"))


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "site_registry")


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_readings(messages(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the topic, raw values, resent copies included."""
    return valid_readings(decoded(spark, tables_dir))


def location_dimension(dim: DataFrame) -> DataFrame:
    return dim.select(
        F.col("location_id").cast("bigint"),
        "location_name",
        "crop_type",
        F.col("latitude").cast("float"),
        F.col("longitude").cast("float"),
    )


def enrich_readings(valid: DataFrame, dim: DataFrame, model=None) -> DataFrame:
    """Clean, join the location dimension, and enrich valid readings.

    A trained :class:`verdant.ml.fault_model.FaultModel` judges the readings first, on the raw
    values that it learned from, and adds its verdict as ``ml_anomaly_score``.
    """
    verdict = () if model is None else ("ml_anomaly_score",)
    judged = valid if model is None else model.score(valid)
    joined = join_locations(null_out_of_range(judged), location_dimension(dim))
    return enrich(joined).select(*ENRICHED_COLUMNS, *verdict)


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_readings(readings(spark, tables_dir), registry(spark, tables_dir))
