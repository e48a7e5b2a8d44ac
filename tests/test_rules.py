"""Enrichment rules on hand-written boundary rows."""

from rows import readings_frame, reading

from verdant.operators.cleaning import null_out_of_range
from verdant.operators.enrich import enrich, join_locations
from verdant.operators.labels import with_anomaly_label
from verdant.operators.windows import with_grade


def rows_of(df, col):
    return [r[col] for r in df.orderBy("msg_offset").collect()]


def test_cleaning_bounds(spark):
    df = readings_frame(spark, [reading(soil_temperature_c=v) for v in (-10.0, 60.0, -10.01, 60.01)])
    assert rows_of(null_out_of_range(df), "soil_temperature_c") == [-10.0, 60.0, None, None]


def test_ph_and_salinity_status(spark):
    df = enrich(readings_frame(spark, [reading(soil_ph=v) for v in (None, 5.99, 6.0, 8.0, 8.01)]))
    assert rows_of(df, "ph_status") == ["Unknown", "Acidic", "Normal", "Normal", "Alkaline"]
    df = enrich(readings_frame(spark, [reading(soil_salinity_ds_m=v) for v in (1.99, 2.0, 4.0, None)]))
    assert rows_of(df, "salinity_status") == ["Low", "Moderate", "High", "High"]


def test_cleaning_comes_before_flags(spark):
    df = readings_frame(spark, [reading(soil_temperature_c=61.0, air_temperature_c=20.0)])
    assert rows_of(enrich(null_out_of_range(df)), "is_anomaly_temp") == [0]
    assert rows_of(enrich(df), "is_anomaly_temp") == [1]


def test_health_score(spark):
    df = enrich(readings_frame(spark, [reading(soil_ph=6.5, soil_salinity_ds_m=2.0, soil_humidity_percent=h) for h in (60.0, 29.0)]))
    assert rows_of(df, "env_health_score") == [82.0, 70.0]
    df = enrich(readings_frame(spark, [reading(soil_ph=None)]))
    assert rows_of(df, "env_health_score") == [None]


def test_first_match_label(spark):
    df = with_anomaly_label(readings_frame(spark, [reading(soil_temperature_c=70.0, soil_ph=2.0), reading(soil_ph=None)]))
    assert rows_of(df, "anomaly_flag") == ["temp_anomaly", "normal"]


def test_grades(spark):
    daily = spark.createDataFrame([(80.0,), (60.0,), (40.0,), (39.99,), (None,)], "avg_env_health_score_day double")
    assert [r[1] for r in with_grade(daily).collect()] == ["A", "B", "C", "D", "D"]


def test_location_join(spark):
    # A made-up registry: one name under two ids, and a second site.
    dim = spark.createDataFrame(
        [(5, "حقل ٦", "Tomatoes", 1.0, 2.0), (3, "حقل ٦", None, 1.0, 2.0), (7, "Farm B", "Peppers", 1.0, 2.0)],
        "location_id bigint, location_name string, crop_type string, latitude float, longitude float",
    )
    df = readings_frame(spark, [reading(location="حقل ٦"), reading(location="Unknown"), reading(location=None)])
    out = join_locations(df, dim).orderBy("msg_offset").collect()
    assert [r["location_id"] for r in out] == [3, None, None]
    assert [r["location"] for r in out] == ["حقل ٦", "Unknown", None]
