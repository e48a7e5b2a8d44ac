"""Sources combined, JSON messages, metric casts and the forecast, on rows written by hand."""

import datetime as dt
import json

import pytest
from rows import messages, reading, readings_frame

from verdant.ml.humidity_forecast import forecast_humidity
from verdant.operators.cleaning import cast_metrics
from verdant.plans import jobs

ARCHIVES = "file_name string, file_format string, modified_ts timestamp, size_bytes long, body string"


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up tables: one reading in the topic (twice) and an archive, one in both archives only."""
    shared = reading("2024-06-01T10:00:00", soil_temperature_c=20.0)
    archived = reading("2024-06-01T10:00:05", soil_temperature_c=70.0, daytime=None, is_error=None)
    columns = [c for c in archived if c not in ("daytime", "is_error")]
    csv = "\r\n".join([",".join(columns), ",".join(str(archived[c]) for c in columns), ""])
    messages(spark, [shared, shared, b"no reading"]).write.parquet(str(tmp_path / "farm_messages.parquet"))
    files = [("a.json", "json", json.dumps([shared, archived])), ("b.csv", "csv", csv), ("c.json", "json", json.dumps([shared])[:-9])]
    rows = [(name, kind, dt.datetime(2024, 6, 2), len(body), body) for name, kind, body in files]
    spark.createDataFrame(rows, ARCHIVES).write.parquet(str(tmp_path / "archive_files.parquet"))
    spark.createDataFrame([(7, "site-a", "mint", 1.0, 2.0)], "location_id long, location_name string, crop_type string, latitude float, longitude float").write.parquet(
        str(tmp_path / "site_registry.parquet")
    )
    return str(tmp_path)


def test_equal_readings_of_all_sources_are_one(spark, tables):
    found = jobs.all_source_readings(spark, tables).orderBy("event_ts").collect()
    assert [(r.in_topic, r.in_csv, r.in_json, r.copies) for r in found] == [(True, False, True, 3), (False, True, True, 2)]


def test_archive_statistics_count_each_reading_once(spark, tables):
    (day,) = jobs.archive_daily_statistics(spark, tables).collect()
    assert (day.date, day.records, day.normal_records) == ("2024-06-01", 2, 1)
    assert (day.min_soil_temp, day.avg_soil_temp, day.max_soil_temp) == (20.0, 45.0, 70.0)


def test_messages_hold_the_row_as_json(spark, tables):
    (kpi,) = jobs.daily_kpis_messages(spark, tables).collect()
    sent = json.loads(kpi.value)
    assert sent == {
        "window_start": "2024-06-01T00:00:00.000000Z", "window_end": "2024-06-02T00:00:00.000000Z", "location": "site-a",
        "avg_env_health_score_day": kpi.avg_env_health_score_day, "pct_time_dry": 0.0, "anomaly_count_day": 0,
        "error_count_day": 0, "records_day": 2, "farm_health_grade": kpi.farm_health_grade,
    }
    for event in jobs.scored_event_messages(spark, tables).collect():
        sent = json.loads(event.value)
        assert (sent["msg_offset"], sent["location_id"], sent["soil_temperature_c"]) == (event.msg_offset, 7, 20.0)
        assert "std_soil_temp_5m" in sent and sent["is_outlier_temp_z"] == 0
    for job in (jobs.trend_messages, jobs.plain_trend_messages):
        for trend in job(spark, tables).collect():
            assert json.loads(trend.value)["avg_soil_temp_5m"] == trend.avg_soil_temp_5m == 20.0


def test_text_metrics_become_numbers_or_null(spark):
    text = spark.createDataFrame([(x,) for x in ("1.5", "NaN", "wet", None)], "soil_ph string")
    assert [r.soil_ph for r in cast_metrics(text).collect()] == [1.5, None, None, None]


def test_forecast_follows_a_drying_site(spark):
    # Made-up readings: two spells in which humidity falls by a quarter of a point a minute.
    spells = [dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)]
    rows = readings_frame(spark, [
        reading((start + dt.timedelta(minutes=m)).isoformat(), soil_humidity_percent=60 - m / 4) for start in spells for m in range(90)
    ])
    cut = spells[1]
    later = forecast_humidity(rows, cut).where("minute_start >= '2024-07-01' AND actual_10m IS NOT NULL").collect()
    error = sum(abs(r.forecast_10m - r.actual_10m) for r in later) / len(later)
    assert len(later) == 80 and error < 1.0  # staying at the present value is 2.5 off
    untrained = forecast_humidity(rows, dt.datetime(2000, 1, 1)).collect()
    assert len(untrained) == 180 and all(r.forecast_10m == r.avg_soil_humidity for r in untrained)
