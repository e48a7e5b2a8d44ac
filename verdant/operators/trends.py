"""Trend deltas between consecutive windows and reading-to-reading changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import TREND_DEADBAND
from verdant.operators.sequences import previous_values


def trend_deltas(stats: DataFrame, keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Change of the 5-minute averages since the key's previous window.

    The previous window is the nearest earlier one of the same key (normally one
    minute before); a delta is 0.0 when there is none or either average is NULL.
    The statistics table holds one row per (window, site), so ordering a site's
    windows is cheap however many readings the site sent.
    """
    w = Window.partitionBy(*keys).orderBy("window_start")

    def delta(col: str) -> Column:
        return F.coalesce(F.col(col) - F.lag(col).over(w), F.lit(0.0))

    return stats.select(
        "window_start",
        "window_end",
        *keys,
        "avg_soil_temp_5m",
        delta("avg_soil_temp_5m").alias("delta_temp_5m"),
        "avg_soil_humidity_5m",
        delta("avg_soil_humidity_5m").alias("delta_humidity_5m"),
        "anomaly_temp_count_5m",
        "error_count_5m",
    )


# Differences of averaged two-decimal readings carry float noise far below this;
# a change within NOISE of the dead band counts as inside it.
NOISE = 1e-9


def trend_label(delta: Column, deadband: float = TREND_DEADBAND, up: str = "rising", down: str = "falling", flat: str = "stable") -> Column:
    edge = deadband + NOISE
    return F.when(delta > edge, up).when(delta < -edge, down).when(delta.isNotNull(), flat)


def trend_labels(deltas: DataFrame, deadband: float = TREND_DEADBAND) -> DataFrame:
    return deltas.select(
        "window_start",
        "location",
        "delta_temp_5m",
        trend_label(F.col("delta_temp_5m"), deadband).alias("temp_trend"),
        "delta_humidity_5m",
        trend_label(F.col("delta_humidity_5m"), deadband).alias("humidity_trend"),
    )


def reading_changes(readings: DataFrame, deadband: float = TREND_DEADBAND, bucket: str = "1 hour") -> DataFrame:
    """Change in soil and air temperature since the site's previous reading.

    Order is (event_ts, msg_offset). The change is rounded half away from zero
    to 2 decimals, 0 for a site's first reading and NULL if either value is NULL;
    up / down / flat use the dead band.
    """
    located = readings.filter(F.col("location").isNotNull()).select(
        "msg_offset", "location", "event_ts", "soil_temperature_c", "air_temperature_c"
    )
    prev = previous_values(
        located, ["location"], ["event_ts", "msg_offset"], ["soil_temperature_c", "air_temperature_c"], bucket=bucket
    )

    def change(col: str) -> Column:
        return F.when(~F.col("_has_prev"), F.lit(0.0)).otherwise(F.round(F.col(col) - F.col(f"prev_{col}"), 2))

    out = prev.select(
        "msg_offset",
        "location",
        "event_ts",
        change("soil_temperature_c").alias("soil_change"),
        change("air_temperature_c").alias("air_change"),
    )
    return out.withColumns(
        {
            "soil_trend": trend_label(F.col("soil_change"), deadband, "up", "down", "flat"),
            "air_trend": trend_label(F.col("air_change"), deadband, "up", "down", "flat"),
        }
    )
