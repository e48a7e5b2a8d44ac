"""Row rules of the enrichment: statuses, 0/1 flags, health score, labels, alerts.

Flags are integers 0/1 and never NULL: an unknown condition gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.config import (
    DEFAULT_ALERTS,
    DEFAULT_FLAGS,
    DEFAULT_HEALTH,
    DEFAULT_LABELS,
    DEFAULT_MODEL,
    AlertRules,
    FlagThresholds,
    HealthWeights,
    LabelRules,
    PlaceholderModel,
)


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ph_status(ph: Column, t: FlagThresholds = DEFAULT_FLAGS) -> Column:
    return (
        F.when(ph.isNull(), "Unknown")
        .when(ph < t.ph_low, "Acidic")
        .when(ph > t.ph_high, "Alkaline")
        .otherwise("Normal")
    )


def salinity_status(sal: Column, t: FlagThresholds = DEFAULT_FLAGS) -> Column:
    """NULL salinity falls through to High, as the warehouse has always stored it."""
    return (
        F.when(sal < t.salinity_low, "Low")
        .when(sal < t.salinity_high, "Moderate")
        .otherwise("High")
    )


def anomaly_temp(soil: Column, air: Column, t: FlagThresholds = DEFAULT_FLAGS) -> Column:
    return flag((soil > t.hot_c) | (air > t.hot_c) | (soil < t.frozen_soil_c))


def anomaly_humidity(soil_h: Column, t: FlagThresholds = DEFAULT_FLAGS) -> Column:
    return flag((soil_h < t.dry_soil_humidity) | (soil_h > t.wet_soil_humidity))


def needs_watering(soil_h: Column, t: FlagThresholds = DEFAULT_FLAGS) -> Column:
    return flag(soil_h < t.dry_soil_humidity)


def possible_overheating(soil: Column, air: Column, t: FlagThresholds = DEFAULT_FLAGS) -> Column:
    return flag((soil > t.hot_c) | (air > t.hot_c))


def ph_not_optimal(ph: Column, t: FlagThresholds = DEFAULT_FLAGS) -> Column:
    return flag((ph < t.ph_low) | (ph > t.ph_high))


def health_score(
    ph: Column,
    sal: Column,
    soil_h: Column,
    w: HealthWeights = DEFAULT_HEALTH,
    t: FlagThresholds = DEFAULT_FLAGS,
) -> Column:
    """Environment health score; NULL if pH or salinity is NULL, never clamped."""
    dry = F.when(soil_h < t.dry_soil_humidity, F.lit(w.dry_penalty)).otherwise(F.lit(0.0))
    score = F.lit(w.base) - F.lit(w.ph_weight) * F.abs(ph - F.lit(w.ph_target)) - F.lit(w.salinity_weight) * sal - dry
    return F.when(ph.isNotNull() & sal.isNotNull(), score)


def outside(value: Column, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return (value < lo) | (value > hi)


def anomaly_label(
    soil: Column, air: Column, ph: Column, soil_h: Column, r: LabelRules = DEFAULT_LABELS
) -> Column:
    """First match wins; a NULL value matches no rule."""
    return (
        F.when(outside(soil, r.soil_temperature), "temp_anomaly")
        .when(outside(air, r.air_temperature), "air_anomaly")
        .when(outside(ph, r.soil_ph), "ph_anomaly")
        .when(outside(soil_h, r.soil_humidity), "humidity_anomaly")
        .otherwise("normal")
    )


def alert_conditions(r: AlertRules = DEFAULT_ALERTS) -> dict[str, tuple[str, Column]]:
    """For every display alert, the metric it watches and when that raises it."""
    ph = F.col("soil_ph")
    return {
        "soil_hot": ("soil_temperature_c", F.col("soil_temperature_c") > r.soil_hot_c),
        "air_hot": ("air_temperature_c", F.col("air_temperature_c") > r.air_hot_c),
        "soil_dry": ("soil_humidity_percent", F.col("soil_humidity_percent") < r.soil_dry_percent),
        "water_low": ("water_level_percent", F.col("water_level_percent") < r.water_low_percent),
        "ph_out": ("soil_ph", (ph < r.ph_low) | (ph > r.ph_high)),
    }


def alerts(
    soil: Column, air: Column, soil_h: Column, water: Column, ph: Column, r: AlertRules = DEFAULT_ALERTS
) -> Column:
    """Array of (alert, value) structs for every display alert that applies."""

    def alert(name: str, cond: Column, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("alert"), value.alias("value")))

    return F.array_compact(
        F.array(
            alert("soil_hot", soil > r.soil_hot_c, soil),
            alert("air_hot", air > r.air_hot_c, air),
            alert("soil_dry", soil_h < r.soil_dry_percent, soil_h),
            alert("water_low", water < r.water_low_percent, water),
            alert("ph_out", (ph < r.ph_low) | (ph > r.ph_high), ph),
        )
    )


def placeholder_anomaly(soil: Column, soil_h: Column, m: PlaceholderModel = DEFAULT_MODEL) -> Column:
    """The rule used as anomaly model: hot and dry soil, 0 when unknown."""
    return flag((soil > m.soil_temp_above) & (soil_h < m.soil_humidity_below))


def grade(score: Column, a: float = 80.0, b: float = 60.0, c: float = 40.0) -> Column:
    """A/B/C/D health grade; a NULL score is D."""
    return F.when(score >= a, "A").when(score >= b, "B").when(score >= c, "C").otherwise("D")
