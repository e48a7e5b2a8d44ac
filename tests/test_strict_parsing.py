"""Odd messages, archives and constant windows; all rows are made up for these tests."""

import json
from datetime import datetime, timedelta

import pytest

from verdant.operators.windows import pane_aggregate
from verdant.sources.topic import decode_readings

GOOD = '{"timestamp": "2024-05-01T10:00:00", "location": "North", "soil_ph": 6.5}'


def test_only_single_json_objects_are_readings(spark):
    sent = [GOOD, GOOD + " xyz", GOOD + GOOD, GOOD.replace('"', "'"), GOOD.replace("North", "O'Neil {x}"), GOOD.replace('"North"', "12"), GOOD.replace("North", "12"), GOOD.replace("6.5", '"Infinity"')]
    rows = [(k, 0, datetime(2024, 5, 1), bytearray(v.encode())) for k, v in enumerate(sent)]
    found = decode_readings(spark.createDataFrame(rows, "msg_offset long, msg_partition int, broker_ts timestamp, value binary")).orderBy("msg_offset").collect()
    assert [r.reject_reason for r in found] == [None, "malformed", "malformed", "malformed", None, None, None, None]
    assert [found[k].location for k in (0, 4, 5, 6)] == ["North", "O'Neil {x}", None, "12"]
    assert found[7].soil_ph is None


@pytest.mark.parametrize("value", [20.1, 23.7, 55.3])
def test_constant_windows_have_no_deviation(spark, value):
    start = datetime(2024, 5, 1)
    rows = spark.createDataFrame([("a", start + timedelta(seconds=5 * k), value) for k in range(700)], "location string, event_ts timestamp, x double")
    found = pane_aggregate(rows, {"deviation": ("std", "x")}, "1 hour", "5 minutes").collect()
    assert len(found) > 20 and all(r.deviation < 1e-12 for r in found)
