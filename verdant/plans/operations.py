"""Jobs for those who run the farm and its devices: alerts, irrigation, alarm limits, the fault model, new firmware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions import rules
from verdant.ml.fault_model import backtest, inspection_labels
from verdant.ml.thresholds import best_thresholds
from verdant.operators import episodes, irrigation
from verdant.operators.cleaning import null_out_of_range
from verdant.operators.fields import field_types
from verdant.plans import readings as R
from verdant.sources.tables import table


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each problem began and ended, by site and alert."""
    return episodes.alert_episodes(R.readings(spark, tables_dir))


def irrigation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the sites to water within 24 hours and the tanks to refill first."""
    return irrigation.irrigation_plan_daily(R.readings(spark, tables_dir))


def alarm_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The limits of each metric that best tell faulty from sound readings, by the technicians' verdicts."""
    labels = inspection_labels(table(spark, tables_dir, "field_inspections"))
    return best_thresholds(R.readings(spark, tables_dir).join(labels, "msg_offset"))


def fault_model_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a fault model trained on the past would have done in each month, beside the placeholder rule."""
    # The rule sees cleaned values, the model those that were sent.
    cleaned = ("soil_temperature_c", "soil_ph")
    judged = null_out_of_range(R.readings(spark, tables_dir).withColumn("sent", F.struct(*cleaned)))
    rule = rules.placeholder_anomaly(F.col("soil_temperature_c"), F.col("soil_humidity_percent"))
    judged = judged.withColumn("ml_anomaly_score", rule).withColumns({c: F.col(f"sent.{c}") for c in cleaned}).drop("sent")
    return backtest(judged, table(spark, tables_dir, "field_inspections"))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types in the topic that the reading schema does not keep."""
    return field_types(R.messages(spark, tables_dir))
