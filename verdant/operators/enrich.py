"""Enrichment: location dimension join, differentials, statuses, flags, health score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import DEFAULT_FLAGS, DEFAULT_HEALTH, FlagThresholds, HealthWeights
from verdant.functions import rules
from verdant.operators.sizing import bounded_broadcast

DIMENSION_COLUMNS = ("location_id", "crop_type", "latitude", "longitude")


def dimension_by_name(dim: DataFrame) -> DataFrame:
    """One dimension row per exact location name: the smallest id wins.

    A name registered under two ids would otherwise duplicate readings in the join.
    """
    best = F.min_by(F.struct(*DIMENSION_COLUMNS), F.col("location_id"))
    return (
        dim.filter(F.col("location_name").isNotNull())
        .groupBy("location_name")
        .agg(best.alias("_d"))
        .select("location_name", "_d.*")
    )


def join_locations(df: DataFrame, dim: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Left join readings to the site dimension on byte-exact ``location = location_name``.

    Unknown or NULL locations keep NULL dimension attributes. The dimension side
    is broadcast only after a bounded row count proves it small.
    """
    side = dimension_by_name(dim)
    side = bounded_broadcast(side) if max_broadcast_rows is None else bounded_broadcast(side, max_broadcast_rows)
    return df.join(side, df["location"] == side["location_name"], "left").drop("location_name")


def with_differentials(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "temp_diff_air_soil": F.col("air_temperature_c") - F.col("soil_temperature_c"),
            "humidity_diff_air_soil": F.col("air_humidity_percent") - F.col("soil_humidity_percent"),
        }
    )


def with_statuses(df: DataFrame, t: FlagThresholds = DEFAULT_FLAGS) -> DataFrame:
    return df.withColumns(
        {
            "ph_status": rules.ph_status(F.col("soil_ph"), t),
            "salinity_status": rules.salinity_status(F.col("soil_salinity_ds_m"), t),
        }
    )


def with_flags(df: DataFrame, t: FlagThresholds = DEFAULT_FLAGS) -> DataFrame:
    soil, air = F.col("soil_temperature_c"), F.col("air_temperature_c")
    soil_h, ph = F.col("soil_humidity_percent"), F.col("soil_ph")
    return df.withColumns(
        {
            "is_anomaly_temp": rules.anomaly_temp(soil, air, t),
            "is_anomaly_humidity": rules.anomaly_humidity(soil_h, t),
            "is_sensor_error": rules.flag(F.col("is_error")),
            "needs_watering": rules.needs_watering(soil_h, t),
            "possible_overheating": rules.possible_overheating(soil, air, t),
            "ph_not_optimal": rules.ph_not_optimal(ph, t),
        }
    )


def with_health_score(df: DataFrame, w: HealthWeights = DEFAULT_HEALTH, t: FlagThresholds = DEFAULT_FLAGS) -> DataFrame:
    return df.withColumn(
        "env_health_score",
        rules.health_score(F.col("soil_ph"), F.col("soil_salinity_ds_m"), F.col("soil_humidity_percent"), w, t),
    )


def enrich(df: DataFrame, t: FlagThresholds = DEFAULT_FLAGS, w: HealthWeights = DEFAULT_HEALTH) -> DataFrame:
    """Differentials, pH and salinity status, 0/1 flags and the health score."""
    return df.transform(with_differentials).transform(with_statuses, t).transform(with_flags, t).transform(
        with_health_score, w, t
    )
