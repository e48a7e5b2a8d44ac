"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import pytest
from compare import compare, duck

from verdant.plans import jobs, operations, repairs
from verdant.plans import reference_sql as sql

CASES = [
    (jobs.decoded_readings, sql.DECODE_READINGS),
    (jobs.quarantined_messages, sql.QUARANTINE_BAD_MESSAGES),
    (jobs.location_dimension, sql.LOCATION_DIMENSION_LOAD),
    (jobs.unmatched_site_readings, sql.UNMATCHED_SITE_READINGS),
    (jobs.late_readings, sql.LATE_ARRIVALS),
    (jobs.resent_message_sets, sql.DEDUP_RESENT_MESSAGES),
    (jobs.calendar_tag_check, sql.CALENDAR_CHECK),
    (jobs.enriched_readings, sql.ENRICHED_READINGS),
    (jobs.daily_kpis_merged, sql.DAILY_KPIS_UPSERT),
    (jobs.kpi_store_repaired, sql.KPI_STORE_REPAIR),
    (jobs.crop_daily_kpis, sql.CROP_DAILY_KPIS),
    (jobs.grade_changes, sql.GRADE_CHANGES),
    (jobs.abnormal_share_daily, sql.ABNORMAL_SHARE_DAILY),
    (jobs.soil_status_daily, sql.SOIL_STATUS_DAILY),
    (jobs.daily_stats_by_date, sql.DAILY_STATS_BY_DATE),
    (jobs.anomaly_labels_daily, sql.ANOMALY_LABEL_COUNTS),
    (jobs.operator_alerts, sql.READING_ALERTS),
    (jobs.operator_alert_counts, sql.ALERT_COUNTS_DAILY),
    (jobs.temperature_changes, sql.READING_CHANGES),
    (jobs.dry_spells, sql.DRY_SESSIONS_LOAD),
    (jobs.overheating_spells, sql.OVERHEATING_SESSIONS),
    (jobs.sensor_error_bursts, sql.SENSOR_ERROR_SESSIONS),
    (jobs.reporting_sessions, sql.ACTIVITY_SESSIONS),
    (jobs.dry_minutes_per_day, sql.DRY_MINUTES_DAILY),
    (jobs.site_last_seen, sql.SITE_LAST_SEEN),
    (jobs.iqr_outliers_daily, sql.IQR_OUTLIERS_DAILY),
    (jobs.enriched_readings_uncleaned, sql.ENRICHED_READINGS_UNCLEANED),
    (jobs.field_completeness_daily, sql.FIELD_COMPLETENESS_DAILY),
    (jobs.registry_name_conflicts, sql.REGISTRY_NAME_CONFLICTS),
    (jobs.sliding_stats_5m, sql.SLIDING_STATS_5M),
    (jobs.sliding_stats_1h, sql.SLIDING_STATS_1H),
    (jobs.trend_labels_5m, sql.TREND_LABELS_5M),
    (jobs.hourly_anomaly_rates, sql.ANOMALY_RATES_HOURLY),
    (jobs.hourly_reliability, sql.RELIABILITY_HOURLY),
    (jobs.top_anomaly_sites, sql.TOP_ANOMALY_SITES),
    (jobs.top_anomaly_sites_per_window, sql.TOP_ANOMALY_SITES_PER_WINDOW),
    (jobs.least_reliable_sites_daily, sql.LEAST_RELIABLE_SITES_DAILY),
    (jobs.daily_site_stats, sql.DAILY_SITE_STATS),
    (jobs.weekly_site_kpis, sql.WEEKLY_KPIS),
    (jobs.scored_events, sql.SCORED_EVENTS_LAKE),
    (jobs.sensor_event_facts, sql.FACT_SENSOR_EVENTS_LOAD),
    (jobs.outlier_counts_daily, sql.OUTLIER_COUNTS_DAILY),
    (jobs.season_period_profile, sql.SEASON_PERIOD_PROFILE),
    (jobs.active_sites_hourly_estimate, sql.ACTIVE_SITES_HOURLY),
    (jobs.seasonal_deviation, sql.SEASONAL_DEVIATION),
    (operations.alert_episodes, sql.ALERT_EPISODES),
    (operations.irrigation_plan, sql.IRRIGATION_PLAN_DAILY),
    (operations.alarm_thresholds, sql.ALARM_THRESHOLD_TUNING),
    (repairs.repair_site_names, sql.SITE_NAME_REPAIR),
    (repairs.rebuild_warehouse, sql.WAREHOUSE_REBUILD),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_on_odd_rows(spark, odd_dir, job, statement):
    ok, msg = compare(job(spark, odd_dir), duck(odd_dir), statement)
    assert ok, msg


def test_trend_deltas_match_reference(spark, small_dir):
    out = jobs.trend_messages(spark, small_dir).drop("value")
    ok, msg = compare(out, duck(small_dir), sql.TREND_DELTAS)
    assert ok, msg


def test_daily_kpis_match_reference(spark, small_dir):
    out = jobs.daily_kpis_messages(spark, small_dir).drop("value")
    ok, msg = compare(out, duck(small_dir), sql.DAILY_KPIS)
    assert ok, msg
