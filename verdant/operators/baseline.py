"""Seasonal baseline: expected conditions for a reading's season and time of day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions import calendar

# Normal (air, soil) temperature in degrees C per season and day period.
NORMAL_TEMPERATURES = {
    "winter": {"morning": (18, 16), "afternoon": (25, 22), "evening": (20, 19), "night": (12, 15)},
    "spring": {"morning": (25, 22), "afternoon": (32, 28), "evening": (28, 26), "night": (20, 23)},
    "summer": {"morning": (30, 28), "afternoon": (38, 35), "evening": (35, 33), "night": (26, 30)},
    "autumn": {"morning": (22, 20), "afternoon": (28, 25), "evening": (24, 23), "night": (18, 21)},
}
# Air humidity base (percent) per season.
AIR_HUMIDITY_BASE = {"winter": 70, "spring": 60, "summer": 50, "autumn": 65}
# Daylight intensity factor per season.
LIGHT_FACTOR = {"winter": 0.7, "spring": 1.0, "summer": 1.2, "autumn": 0.9}
# Peak daylight lux, night-time lux, and the clamp ranges.
PEAK_LUX = 80000.0
NIGHT_LUX = 550.0
LUX_RANGE = (0.0, 100000.0)
HUMIDITY_RANGE = (30.0, 90.0)


def _lookup(key: Column, table: dict) -> Column:
    """CASE expression over a small literal table (evaluated in generated code, no join)."""
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, F.lit(float(v))) if expr is None else expr.when(key == k, F.lit(float(v)))
    return expr


def with_seasonal_baseline(readings: DataFrame) -> DataFrame:
    """Attach normal temperatures, expected air humidity and light, and deviations.

    Season, day period and hour are recomputed from ``event_ts`` (UTC).
    """
    ts = F.col("event_ts")
    season, period, hour = calendar.season(ts), calendar.day_period(ts), F.hour(ts)
    pair = F.concat_ws("/", F.col("_season"), F.col("_period"))
    air_normals = {f"{s}/{p}": v[0] for s, ps in NORMAL_TEMPERATURES.items() for p, v in ps.items()}
    soil_normals = {f"{s}/{p}": v[1] for s, ps in NORMAL_TEMPERATURES.items() for p, v in ps.items()}
    air = F.col("air_temperature_c")
    humidity = _lookup(F.col("_season"), AIR_HUMIDITY_BASE) - F.lit(0.5) * (air - F.lit(25.0))
    humidity = F.when(air.isNotNull(), F.least(F.greatest(humidity, F.lit(HUMIDITY_RANGE[0])), F.lit(HUMIDITY_RANGE[1])))
    daylight = F.lit(PEAK_LUX) * F.sin(F.lit(math.pi) * (F.col("_hour") - F.lit(6)) / F.lit(12)) * _lookup(
        F.col("_season"), LIGHT_FACTOR
    )
    daylight = F.least(F.greatest(daylight, F.lit(LUX_RANGE[0])), F.lit(LUX_RANGE[1]))
    light = F.when(F.col("_hour").between(6, 18), daylight).otherwise(F.lit(NIGHT_LUX))
    staged = readings.withColumns({"_season": season, "_period": period, "_hour": hour})
    staged = staged.withColumns(
        {
            "normal_air_temp": _lookup(pair, air_normals),
            "normal_soil_temp": _lookup(pair, soil_normals),
            "expected_air_humidity": humidity,
            "expected_light": light,
        }
    )
    return staged.withColumns(
        {
            "season_calc": F.col("_season"),
            "day_period_calc": F.col("_period"),
            "air_temp_dev": air - F.col("normal_air_temp"),
            "soil_temp_dev": F.col("soil_temperature_c") - F.col("normal_soil_temp"),
            "air_humidity_dev": F.col("air_humidity_percent") - F.col("expected_air_humidity"),
            "light_dev": F.col("light_intensity_lux") - F.col("expected_light"),
        }
    ).drop("_season", "_period", "_hour")
