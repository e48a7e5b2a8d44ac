"""Thresholds and parameters of the telemetry rules, as frozen dataclasses.

The defaults are the values the farm pipeline has always used; callers pass a
modified copy (``dataclasses.replace``) to tune a rule without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningBounds:
    """Valid ranges; values outside become NULL (the row is kept)."""

    soil_temperature: tuple[float, float] = (-10.0, 60.0)
    soil_ph: tuple[float, float] = (0.0, 14.0)


@dataclass(frozen=True)
class FlagThresholds:
    """Thresholds of the 0/1 enrichment flags and soil status labels."""

    hot_c: float = 40.0  # soil or air temperature above this is an anomaly / overheating
    frozen_soil_c: float = -20.0  # soil temperature below this is an anomaly
    dry_soil_humidity: float = 30.0  # soil humidity below this needs watering
    wet_soil_humidity: float = 100.0  # soil humidity above this is an anomaly
    ph_low: float = 6.0
    ph_high: float = 8.0
    salinity_low: float = 2.0
    salinity_high: float = 4.0


@dataclass(frozen=True)
class HealthWeights:
    """env_health_score = base - ph_weight*|pH - ph_target| - salinity_weight*salinity - dry_penalty."""

    base: float = 100.0
    ph_target: float = 7.0
    ph_weight: float = 12.0
    salinity_weight: float = 6.0
    dry_penalty: float = 12.0


@dataclass(frozen=True)
class GradeCuts:
    """Daily health grade cut points: A at >= a, B at >= b, C at >= c, else D."""

    a: float = 80.0
    b: float = 60.0
    c: float = 40.0


@dataclass(frozen=True)
class LabelRules:
    """First-match anomaly label bounds on raw values (the notebook's rule)."""

    soil_temperature: tuple[float, float] = (0.0, 60.0)
    air_temperature: tuple[float, float] = (-10.0, 50.0)
    soil_ph: tuple[float, float] = (3.0, 9.0)
    soil_humidity: tuple[float, float] = (10.0, 90.0)


@dataclass(frozen=True)
class AlertRules:
    """Operator alert thresholds of the device display (differ from the flags)."""

    soil_hot_c: float = 35.0
    air_hot_c: float = 40.0
    soil_dry_percent: float = 40.0
    water_low_percent: float = 20.0
    ph_low: float = 6.0
    ph_high: float = 7.5


@dataclass(frozen=True)
class PlaceholderModel:
    """Rule used as the anomaly model until a trained one is supplied."""

    soil_temp_above: float = 35.0
    soil_humidity_below: float = 40.0


DEFAULT_BOUNDS = CleaningBounds()
DEFAULT_FLAGS = FlagThresholds()
DEFAULT_HEALTH = HealthWeights()
DEFAULT_GRADES = GradeCuts()
DEFAULT_LABELS = LabelRules()
DEFAULT_ALERTS = AlertRules()
DEFAULT_MODEL = PlaceholderModel()

# Change below this magnitude is reported as flat / stable.
TREND_DEADBAND = 0.01
# Session gap and minimum session length of the spell detectors.
SESSION_GAP = "15 minutes"
SESSION_MIN_MINUTES = 2.0
# Longest pause between alarmed minutes of one alert episode.
EPISODE_GAP = "15 minutes"
# Event-time lateness the streaming jobs tolerate.
LATENESS = "1 hour"
# z-score magnitude above which a reading is an outlier.
Z_LIMIT = 3.0
