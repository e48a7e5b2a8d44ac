"""Notebook anomaly labels and the device display's operator alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import DEFAULT_ALERTS, DEFAULT_LABELS, AlertRules, LabelRules
from verdant.functions import rules


def with_anomaly_label(df: DataFrame, r: LabelRules = DEFAULT_LABELS) -> DataFrame:
    """First-match ``anomaly_flag`` on raw values."""
    return df.withColumn(
        "anomaly_flag",
        rules.anomaly_label(
            F.col("soil_temperature_c"), F.col("air_temperature_c"), F.col("soil_ph"), F.col("soil_humidity_percent"), r
        ),
    )


def anomaly_label_counts(readings: DataFrame, r: LabelRules = DEFAULT_LABELS) -> DataFrame:
    return (
        readings.transform(with_anomaly_label, r)
        .groupBy("location", F.to_date("event_ts").alias("day"), "anomaly_flag")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def reading_alerts(readings: DataFrame, r: AlertRules = DEFAULT_ALERTS) -> DataFrame:
    """One row per (reading, alert) that applies, with the triggering value."""
    arr = rules.alerts(
        F.col("soil_temperature_c"),
        F.col("air_temperature_c"),
        F.col("soil_humidity_percent"),
        F.col("water_level_percent"),
        F.col("soil_ph"),
        r,
    )
    exploded = readings.select("msg_offset", "event_ts", "location", F.explode(arr).alias("_a"))
    return exploded.select("msg_offset", "event_ts", "location", "_a.alert", "_a.value")


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("location", F.to_date("event_ts").alias("day"), "alert").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
