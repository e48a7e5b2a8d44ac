"""Topic decoding: every kind of bad message is labelled, never raised."""

import datetime as dt

from rows import messages, reading

from verdant.sources.topic import decode_readings


def decode(spark, payloads):
    return {r["msg_offset"]: r for r in decode_readings(messages(spark, payloads)).collect()}


def test_reject_reasons(spark):
    good = reading()
    out = decode(
        spark,
        [
            good,
            None,
            b"ping",
            b'{"timestamp": "2024-06-01T10:00:00", "soil_ph": 6.',
            b"\xff\xfe\x00garbage",
            b'[{"timestamp": "2024-06-01T10:00:00"}]',
            b"{}",
            reading(ts="N/A"),
            reading(ts="2024-02-30T10:00:00"),
            reading(ts="2024-06-01T10:00:00.1234567"),
        ],
    )
    reasons = [out[i]["reject_reason"] for i in range(10)]
    assert reasons == [None, "empty", "malformed", "malformed", "malformed", "malformed", "bad_time", "bad_time", "bad_time", "bad_time"]
    assert out[2]["location"] is None and out[2]["soil_ph"] is None


def test_field_types_and_time_forms(spark):
    legacy = reading(ts="2024-06-01 10:00:05.5")
    del legacy["daytime"], legacy["is_error"]
    out = decode(
        spark,
        [
            reading(soil_ph="6.91", daytime=1, extra_field="x" * 3000),
            legacy,
            reading(ts="2024-06-01T10:00:07", soil_temperature_c=float("nan")),
            reading(location=" Site Á "),
        ],
    )
    assert out[0]["soil_ph"] is None and out[0]["daytime"] is None and out[0]["is_error"] is False
    assert out[1]["reject_reason"] is None and out[1]["daytime"] is None and out[1]["is_error"] is None
    assert out[1]["event_ts"] == dt.datetime(2024, 6, 1, 10, 0, 5, 500000)
    assert out[2]["soil_temperature_c"] is None and out[2]["event_ts"] == dt.datetime(2024, 6, 1, 10, 0, 7)
    assert out[3]["location"] == " Site Á "
