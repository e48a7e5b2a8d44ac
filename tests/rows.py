"""Builders of small hand-written inputs (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from verdant.schema import READING_FIELDS

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, broker_ts timestamp, value binary"


def reading(ts: str = "2024-06-01T10:00:00", location: str | None = "site-a", **values) -> dict:
    base = {
        "timestamp": ts,
        "date": ts[:10],
        "time": ts[11:19],
        "season": "summer",
        "day_period": "morning",
        "daytime": True,
        "is_error": False,
        "soil_temperature_c": 20.0,
        "air_temperature_c": 22.0,
        "soil_humidity_percent": 60.0,
        "air_humidity_percent": 60.0,
        "soil_ph": 6.5,
        "soil_salinity_ds_m": 2.0,
        "light_intensity_lux": 1000.0,
        "water_level_percent": 50.0,
        "location": location,
    }
    base.update(values)
    return base


def messages(spark, payloads, start=dt.datetime(2024, 6, 1, 10, 0, 0)):
    """Topic rows: each payload is a dict (JSON-encoded), raw bytes, or None."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            p = json.dumps(p).encode()
        rows.append((i, 0, start + dt.timedelta(seconds=i), p))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def readings_frame(spark, records):
    """Decoded valid readings (event_ts parsed) from reading dicts, with msg_offset."""
    from verdant.sources.topic import decode_readings, valid_readings

    return valid_readings(decode_readings(messages(spark, records)))


__all__ = ["reading", "messages", "readings_frame", "READING_FIELDS"]
