"""Reading schema shared by the topic decoder and the archive readers."""

from __future__ import annotations

from pyspark.sql import types as T

METRICS = (
    "soil_temperature_c",
    "air_temperature_c",
    "soil_humidity_percent",
    "air_humidity_percent",
    "soil_ph",
    "soil_salinity_ds_m",
    "light_intensity_lux",
    "water_level_percent",
)

CALENDAR_TEXT = ("timestamp", "date", "time", "season", "day_period")
FLAGS = ("daytime", "is_error")

# The 16 reading fields in wire order: the newer devices' record layout.
READING_FIELDS = CALENDAR_TEXT + FLAGS + METRICS + ("location",)
# Older devices send 14 fields: no daytime and no is_error.
LEGACY_FIELDS = CALENDAR_TEXT + METRICS + ("location",)

READING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in CALENDAR_TEXT]
    + [T.StructField(name, T.BooleanType()) for name in FLAGS]
    + [T.StructField(name, T.DoubleType()) for name in METRICS]
    + [T.StructField("location", T.StringType())]
)

# Decoded reading columns, with the parsed event time after the sent text.
READING_COLUMNS = ("timestamp", "event_ts") + READING_FIELDS[1:]

# Fields whose absence the completeness report counts.
CHECKED_FIELDS = FLAGS + METRICS
