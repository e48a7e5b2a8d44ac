"""The daily irrigation plan: which sites will be too dry within a day, and which tanks are low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.drift import HOUR_US, hourly_slope
from verdant.session import reuse

TOO_DRY_PERCENT = 30.0
REFILL_PERCENT = 20.0
HORIZON_HOURS = 24.0


def irrigation_plan_daily(readings: DataFrame, too_dry: float = TOO_DRY_PERCENT, refill: float = REFILL_PERCENT, horizon: float = HORIZON_HOURS) -> DataFrame:
    """Sites whose soil humidity falls to ``too_dry`` within ``horizon`` hours of each day's last value, most urgent first.

    The trend is that of the hour before the last value. Readings are looked up by site and hour,
    so a busy site spreads over many tasks.
    """
    percent = {c: F.when(F.col(c).between(0, 100), F.col(c)) for c in ("soil_humidity_percent", "water_level_percent")}
    rows = reuse(readings.where("location is not null").select("location", "event_ts", "msg_offset", *(c.alias(n) for n, c in percent.items())))
    last = F.max(F.struct("event_ts", "msg_offset", "soil_humidity_percent"))
    days = rows.where("soil_humidity_percent is not null").groupBy(F.to_date("event_ts").alias("day"), "location").agg(last.alias("last"))
    days = days.select("day", F.col("location").alias("site"), F.col("last.event_ts").alias("last_ts"), F.col("last.soil_humidity_percent").alias("last_soil_humidity"))

    hour = F.floor(F.unix_micros("last_ts") / HOUR_US)
    wanted = days.withColumn("hour", F.explode(F.array(hour - 1, hour)))
    recent = F.col("event_ts").between(F.col("last_ts") - F.expr("INTERVAL 1 HOUR"), F.col("last_ts"))
    same = (F.col("location") == F.col("site")) & (F.floor(F.unix_micros("event_ts") / HOUR_US) == F.col("hour")) & recent
    water = F.max_by("water_level_percent", F.when(F.col("water_level_percent").isNotNull(), F.struct("event_ts", "msg_offset")))
    trends = rows.join(wanted, same).groupBy("day", "location", "last_ts", "last_soil_humidity").agg(
        hourly_slope("soil_humidity_percent", F.col("last_ts")).alias("trend"), water.alias("water")
    )
    left = F.when(F.col("last_soil_humidity") <= too_dry, 0.0).when(F.col("trend") < 0, (F.col("last_soil_humidity") - too_dry) / -F.col("trend"))
    due = trends.withColumn("hours_left", left).where(F.col("hours_left") <= horizon)
    order = Window.partitionBy("day").orderBy("hours_left", "last_soil_humidity", "location")
    return due.select(
        "day", "location", "last_ts", "last_soil_humidity", "hours_left",
        F.coalesce((F.col("water") < refill).cast("int"), F.lit(0)).alias("refill_first"), F.row_number().over(order).alias("priority"),
    )
