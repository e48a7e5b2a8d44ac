"""The telemetry jobs, one function per report or load.

Every job takes ``(spark, tables_dir)``: the folder holding the Parquet tables
``farm_messages``, ``site_registry``, ``archive_files``, ``kpi_store`` and
``field_inspections``, and returns the job's result as a DataFrame (lazy; the
caller decides whether to collect, write or stream it).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.ml.humidity_forecast import forecast_humidity
from verdant.operators import kpis as kpi_ops
from verdant.operators.baseline import with_seasonal_baseline
from verdant.operators.distribution import active_sites_hourly, approx_daily_quantiles, iqr_outliers
from verdant.operators.encode import json_value, with_more_fields
from verdant.operators.enrich import enrich
from verdant.operators.labels import alert_counts_daily, anomaly_label_counts, reading_alerts
from verdant.operators.quality import (
    calendar_check,
    daily_stats,
    distinct_readings,
    field_completeness,
    late_arrivals,
    registry_conflicts,
    resent_copies,
    unmatched_sites,
)
from verdant.operators.ranking import least_reliable_daily, top_anomalies, top_anomalies_per_window
from verdant.operators.scoring import score_events
from verdant.operators.sizing import bounded_broadcast
from verdant.operators.spells import (
    activity_sessions,
    dry_minutes_daily,
    dry_sessions,
    error_sessions,
    overheating_sessions,
)
from verdant.operators.trends import reading_changes, trend_deltas, trend_labels
from verdant.operators.unify import archive_daily_stats, unified_readings
from verdant.operators.windows import (
    anomaly_rate,
    daily_kpis,
    reliability,
    stats_1d,
    stats_1h,
    stats_5m,
    weekly_kpis,
    with_grade,
)
from verdant.plans import readings as R
from verdant.schema import READING_COLUMNS
from verdant.session import use_utc
from verdant.sources.archives import csv_archive_rows, json_archive_rows
from verdant.sources.tables import table
from verdant.sources.topic import decode_readings

DECODED_COLUMNS = ("msg_offset", "broker_ts", "reject_reason") + READING_COLUMNS
WINDOW_COLUMNS = (
    "window_start",
    "window_end",
    "avg_soil_temp_5m",
    "std_soil_temp_5m",
    "avg_soil_humidity_5m",
    "std_soil_humidity_5m",
    "z_temp",
    "z_hum",
    "is_outlier_temp_z",
    "is_outlier_hum_z",
    "ml_anomaly_score",
)
SCORED_COLUMNS = R.ENRICHED_COLUMNS + WINDOW_COLUMNS
FACT_COLUMNS = (
    "msg_offset",
    "event_ts",
    "location_id",
    "season",
    "day_period",
    "soil_temperature_c",
    "air_temperature_c",
    "soil_humidity_percent",
    "air_humidity_percent",
    "soil_ph",
    "soil_salinity_ds_m",
    "light_intensity_lux",
    "water_level_percent",
    "env_health_score",
    "is_outlier_temp_z",
    "is_outlier_hum_z",
    "ml_anomaly_score",
    "is_sensor_error",
)
DEBUG_COLUMNS = (
    "msg_offset",
    "window_start",
    "event_ts",
    "location",
    "soil_temperature_c",
    "soil_humidity_percent",
    "is_outlier_temp_z",
    "is_outlier_hum_z",
    "needs_watering",
    "possible_overheating",
    "env_health_score",
    "ml_anomaly_score",
)
KPI_TOPIC_COLUMNS = kpi_ops.KPI_COLUMNS
TREND_COLUMNS = (
    "window_start",
    "window_end",
    "location",
    "avg_soil_temp_5m",
    "delta_temp_5m",
    "avg_soil_humidity_5m",
    "delta_humidity_5m",
    "anomaly_temp_count_5m",
    "error_count_5m",
)
PLAIN_TREND_COLUMNS = (
    "window_start",
    "window_end",
    "location",
    "avg_soil_temp_5m",
    "avg_soil_humidity_5m",
    "anomaly_temp_count_5m",
    "error_count_5m",
)


# ---- topic decoding and message quality -------------------------------------------------


def decoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded into the 16-field reading, with its reject reason."""
    return R.decoded(spark, tables_dir).select(*DECODED_COLUMNS)


def quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become a valid reading, raw bytes unchanged, with the reason."""
    msgs = R.messages(spark, tables_dir)
    dec = decode_readings(msgs, keep=("msg_offset", "msg_partition", "broker_ts", "value"))
    return dec.filter(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "msg_partition", "broker_ts", "value", F.col("reject_reason").alias("reason")
    )


def unmatched_site_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings from names absent from the registry, per name and day."""
    return unmatched_sites(R.readings(spark, tables_dir), R.registry(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings a one-hour lateness limit would drop, with how late they were."""
    return late_arrivals(R.readings(spark, tables_dir))


def resent_message_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per set of resent copies, the first offset kept."""
    return resent_copies(R.readings(spark, tables_dir))


def calendar_tag_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed calendar tags and whether the sent ones disagree."""
    return calendar_check(R.readings(spark, tables_dir))


def field_completeness_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per day, site and field."""
    return field_completeness(R.readings(spark, tables_dir))


def registry_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry names that are NULL, padded or shared by several ids."""
    return registry_conflicts(R.registry(spark, tables_dir))


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse location dimension, one row per registered id, as stored."""
    return R.location_dimension(R.registry(spark, tables_dir))


# ---- archives ---------------------------------------------------------------------------


def archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, tables_dir, "archive_files")


def csv_archive_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the CSV archives, one per data line."""
    return csv_archive_rows(archive_files(spark, tables_dir))


def json_archive_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the JSON archives, one per array element; cut-off files give none."""
    return json_archive_rows(archive_files(spark, tables_dir))


def archive_daily_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive notebook job: union, de-duplicate, label and summarise by date."""
    files = archive_files(spark, tables_dir)
    return archive_daily_stats(csv_archive_rows(files), json_archive_rows(files))


def all_source_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings across the topic and both archive formats, with their sources."""
    files = archive_files(spark, tables_dir)
    return unified_readings(R.readings(spark, tables_dir), csv_archive_rows(files), json_archive_rows(files))


# ---- enrichment and row reports ---------------------------------------------------------


def enriched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, registry-joined and enriched valid readings."""
    return R.enriched(spark, tables_dir)


def enriched_readings_uncleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rules on raw values, with no range cleaning and no registry join."""
    out = enrich(R.readings(spark, tables_dir))
    return out.select(
        "msg_offset",
        "event_ts",
        "location",
        "temp_diff_air_soil",
        "humidity_diff_air_soil",
        "ph_status",
        "salinity_status",
        "is_anomaly_temp",
        "is_anomaly_humidity",
        "is_sensor_error",
        "needs_watering",
        "possible_overheating",
        "ph_not_optimal",
        "env_health_score",
    )


def anomaly_labels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-match anomaly labels on raw values, counted per site and day."""
    return anomaly_label_counts(R.readings(spark, tables_dir))


def operator_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every display alert that applies to each valid reading."""
    return reading_alerts(R.readings(spark, tables_dir))


def operator_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per site, day and type."""
    return alert_counts_daily(reading_alerts(R.readings(spark, tables_dir)))


def seasonal_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading against the normals of its season and time of day."""
    valid = R.readings(spark, tables_dir)
    cleaned = valid.withColumn(
        "soil_temperature_c", F.when(F.col("soil_temperature_c").between(-10, 60), F.col("soil_temperature_c"))
    )
    out = with_seasonal_baseline(cleaned)
    return out.select(
        "msg_offset",
        F.col("season_calc").alias("season"),
        F.col("day_period_calc").alias("day_period"),
        "normal_air_temp",
        "normal_soil_temp",
        "expected_air_humidity",
        "expected_light",
        "air_temp_dev",
        "soil_temp_dev",
        "air_humidity_dev",
        "light_dev",
    )


def temperature_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading-to-reading temperature change per site, labelled up, down or flat."""
    return reading_changes(R.readings(spark, tables_dir))


def daily_stats_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sent date, temperature and humidity statistics over de-duplicated readings."""
    return daily_stats(distinct_readings(R.readings(spark, tables_dir)))


def site_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's most recent reading and its reading count."""
    enriched = R.enriched(spark, tables_dir).filter(F.col("location").isNotNull())
    return latest_per_site(enriched)


def latest_per_site(enriched: DataFrame) -> DataFrame:
    """Greatest (event_ts, msg_offset) per location; a partial aggregate, so skew-safe."""
    latest = F.max_by(
        F.struct(
            "location_id",
            "event_ts",
            "msg_offset",
            "soil_temperature_c",
            "soil_humidity_percent",
            "env_health_score",
            "needs_watering",
            "is_sensor_error",
        ),
        F.struct("event_ts", "msg_offset"),
    )
    agg = enriched.groupBy("location").agg(latest.alias("_l"), F.count(F.lit(1)).alias("readings_total"))
    return agg.select(
        "location",
        "_l.location_id",
        F.col("_l.event_ts").alias("last_event_ts"),
        "_l.msg_offset",
        "_l.soil_temperature_c",
        "_l.soil_humidity_percent",
        "_l.env_health_score",
        "_l.needs_watering",
        "_l.is_sensor_error",
        "readings_total",
    )


def soil_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily medians and 95th percentiles of soil temperature and humidity."""
    return approx_daily_quantiles(R.enriched(spark, tables_dir))


def active_sites_hourly_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and an estimate of distinct reporting sites per hour."""
    return active_sites_hourly(R.readings(spark, tables_dir))


def iqr_outliers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside 1.5 IQR of their site's daily soil temperature."""
    return iqr_outliers(R.enriched(spark, tables_dir))


# ---- daily KPIs -------------------------------------------------------------------------


def graded_daily_kpis(enriched: DataFrame) -> DataFrame:
    return with_grade(daily_kpis(enriched)).select(*KPI_TOPIC_COLUMNS)


def daily_kpis_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs and health grade per site, with the JSON message of each."""
    kpis = graded_daily_kpis(R.enriched(spark, tables_dir))
    return kpis.withColumn("value", json_value(KPI_TOPIC_COLUMNS))


def daily_kpis_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI table after upserting the latest daily KPIs."""
    fresh = graded_daily_kpis(R.enriched(spark, tables_dir))
    return kpi_ops.merge_kpis(table(spark, tables_dir, "kpi_store"), fresh)


def kpi_store_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI table with stale duplicate rows removed."""
    use_utc(spark)
    return kpi_ops.latest_kpi_rows(table(spark, tables_dir, "kpi_store"))


def crop_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health per crop type."""
    return kpi_ops.crop_daily_kpis(R.enriched(spark, tables_dir))


def grade_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a site's grade changed since its previous reported day."""
    return kpi_ops.grade_changes(graded_daily_kpis(R.enriched(spark, tables_dir)))


def abnormal_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.abnormal_share_daily(R.enriched(spark, tables_dir))


def soil_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.soil_status_daily(R.enriched(spark, tables_dir))


def daily_site_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling-day averages and counts per site."""
    return stats_1d(R.enriched(spark, tables_dir))


def weekly_site_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling seven-day KPIs per site (epoch-aligned weeks start on Thursday)."""
    return weekly_kpis(R.enriched(spark, tables_dir))


# ---- windows, trends and rankings -------------------------------------------------------


def sliding_stats_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_5m(R.enriched(spark, tables_dir))


def sliding_stats_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_1h(R.enriched(spark, tables_dir))


def trend_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute averages with their change since the previous window, and the JSON message."""
    deltas = trend_deltas(stats_5m(R.enriched(spark, tables_dir)))
    return deltas.withColumn("value", json_value(TREND_COLUMNS))


def plain_trend_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute averages and counts without deltas, and the JSON message."""
    stats = stats_5m(R.enriched(spark, tables_dir)).select(*PLAIN_TREND_COLUMNS)
    return stats.withColumn("value", json_value(PLAIN_TREND_COLUMNS))


def trend_labels_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_labels(trend_deltas(stats_5m(R.enriched(spark, tables_dir))))


def hourly_anomaly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = anomaly_rate(stats_1h(R.enriched(spark, tables_dir)))
    return rates.select("window_start", "location", "anomaly_temp_count_1h", "records_1h", "anomaly_rate_1h")


def hourly_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor reliability per site and sliding hour."""
    return reliability(stats_1h(R.enriched(spark, tables_dir)))


def top_anomaly_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_anomalies(anomaly_rate(stats_1h(R.enriched(spark, tables_dir))))


def top_anomaly_sites_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_anomalies_per_window(anomaly_rate(stats_1h(R.enriched(spark, tables_dir))))


def least_reliable_sites_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_reliable_daily(reliability(stats_1h(R.enriched(spark, tables_dir))))


# ---- scored events and the star schema --------------------------------------------------


def scored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scored event per valid reading (its tumbling 5-minute window)."""
    return score_events(R.enriched(spark, tables_dir)).select(*SCORED_COLUMNS)


def scored_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading in each of its five sliding 5-minute windows, with the JSON message.

    The reading's own fields are encoded once, and each window's are put behind them.
    """
    judged = ("msg_offset", "location", "event_ts", "soil_temperature_c", "soil_humidity_percent")
    readings = R.enriched(spark, tables_dir).select(*judged, json_value(R.ENRICHED_COLUMNS).alias("reading"))
    scored = score_events(readings, slide="1 minute")
    return scored.select("msg_offset", *WINDOW_COLUMNS, with_more_fields(F.col("reading"), WINDOW_COLUMNS).alias("value"))


def scored_events_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the application prints for debugging: the main columns of each event in each of its windows."""
    return score_events(R.enriched(spark, tables_dir), slide="1 minute").select(*DEBUG_COLUMNS)


def fact_rows(scored: DataFrame) -> DataFrame:
    return scored.select(*FACT_COLUMNS)


def sensor_event_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse fact rows, one per valid reading."""
    return fact_rows(scored_events(spark, tables_dir))


def outlier_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score outliers per site and day."""
    scored = scored_events(spark, tables_dir)
    daily = scored.groupBy("location", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("is_outlier_temp_z").cast("bigint").alias("temp_outliers"),
        F.sum("is_outlier_hum_z").cast("bigint").alias("hum_outliers"),
    )
    return daily.withColumn(
        "outlier_share", (F.col("temp_outliers") + F.col("hum_outliers")) / (F.lit(2.0) * F.col("readings"))
    )


def season_period_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions, health and anomaly rates per crop, season and time of day (star join)."""
    facts = sensor_event_facts(spark, tables_dir)
    dim = location_dimension(spark, tables_dir).select("location_id", "crop_type")
    joined = facts.join(bounded_broadcast(dim), "location_id", "left")
    n = F.count(F.lit(1))
    out = joined.groupBy("crop_type", "season", "day_period").agg(
        n.alias("facts"),
        F.avg("soil_temperature_c").alias("avg_soil_temperature"),
        F.avg("soil_humidity_percent").alias("avg_soil_humidity"),
        F.avg("env_health_score").alias("avg_env_health_score"),
        ((F.sum("is_outlier_temp_z") + F.sum("is_outlier_hum_z")) / (F.lit(2.0) * n)).alias("outlier_rate"),
        (F.sum("ml_anomaly_score") / n).alias("ml_anomaly_rate"),
        (F.sum("is_sensor_error") / n).alias("error_rate"),
    )
    return out


# ---- spells -----------------------------------------------------------------------------


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dry_sessions(R.enriched(spark, tables_dir))


def overheating_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overheating_sessions(R.enriched(spark, tables_dir))


def sensor_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_sessions(R.enriched(spark, tables_dir))


def reporting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_sessions(R.readings(spark, tables_dir))


def dry_minutes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dry_minutes_daily(dry_sessions(R.enriched(spark, tables_dir)))


# ---- forecasts --------------------------------------------------------------------------


def soil_humidity_forecast(spark: SparkSession, tables_dir: str, train_before: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Each site's soil humidity ten minutes ahead, by a model of the readings before ``train_before``."""
    return forecast_humidity(R.readings(spark, tables_dir), train_before)
