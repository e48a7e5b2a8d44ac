"""Time-window aggregates per site: sliding, tumbling day and week presets.

Windows are epoch-aligned and half-open; empty windows give no row; NULL
location is its own group. Averages and sample deviations skip NULLs and a
deviation is NULL below two values; ``records_*`` counts all rows.

Each preset is one ``groupBy(window(event_ts, size, slide), location)`` whose
partial aggregation runs map-side, so only one small row per (window, site)
and task crosses the shuffle, however skewed the site volumes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.config import DEFAULT_GRADES, GradeCuts
from verdant.functions import rules
from verdant.functions.durations import micros


def count_flag(name: str) -> Column:
    return F.count_if(F.col(name) == 1)


def flatten_window(df: DataFrame, column: str = "window", prefix: str = "window") -> DataFrame:
    """Replace a window struct by ``<prefix>_start`` and ``<prefix>_end`` columns."""
    others = [c for c in df.columns if c != column]
    return df.select(
        F.col(f"{column}.start").alias(f"{prefix}_start"), F.col(f"{column}.end").alias(f"{prefix}_end"), *others
    )


def window_aggregate(
    df: DataFrame,
    measures: dict[str, Column],
    size: str,
    slide: str | None = None,
    keys: tuple[str, ...] = ("location",),
    ts: str = "event_ts",
    start_offset: str | None = None,
) -> DataFrame:
    """Generic windowed aggregate: ``window_start, window_end, *keys, *measures``."""
    if slide is None:
        slide = size
    w = F.window(ts, size, slide, start_offset) if start_offset else F.window(ts, size, slide)
    agg = df.groupBy(w.alias("window"), *keys).agg(*[c.alias(n) for n, c in measures.items()])
    return flatten_window(agg)


def _merged_squares(panes: Column, mean: Column) -> Column:
    """Sum of squared distances to ``mean`` over a window's few panes (n, mean, m2), in a fixed order."""
    squares = F.transform(F.array_sort(panes), lambda p: p.m2 + p.n * (p.mean - mean) * (p.mean - mean))
    return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)


def pane_aggregate(
    df: DataFrame,
    measures: dict[str, tuple[str, str | None]],
    size: str,
    slide: str,
    keys: tuple[str, ...] = ("location",),
    ts: str = "event_ts",
) -> DataFrame:
    """Sliding-window aggregate computed from per-slide panes.

    Rows are first combined into one partial per (key, slide-long pane): sums,
    counts and within-pane squared deviations. Each pane then contributes to the
    ``size/slide`` windows holding it, and windows merge their panes. The rows
    are aggregated once instead of once per window (x5 for 5 minutes by 1,
    x12 for 1 hour by 5); only the much smaller pane table is expanded.

    ``measures`` maps an output name to ``(kind, column)``: ``avg``, ``std``
    (sample deviation, NULL below two values), ``flags`` (rows whose column is
    1) or ``rows`` (all rows). Deviations merge the panes' squared deviations and
    the distances of their means from the window's mean, which stay small.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    t = F.unix_micros(F.col(ts))
    partial: list[Column] = []
    for name, (kind, col) in measures.items():
        if kind in ("avg", "std"):
            partial += [F.sum(col).alias(f"{name}__s"), F.count(col).alias(f"{name}__n")]
        if kind == "std":
            partial.append(F.when(F.count(col) > 0, F.struct(F.count(col).alias("n"), F.avg(col).alias("mean"), (F.var_pop(col) * F.count(col)).alias("m2"))).alias(f"{name}__m"))
        if kind == "flags":
            partial.append(F.count_if(F.col(col) == 1).alias(f"{name}__n"))
        if kind == "rows":
            partial.append(F.count(F.lit(1)).alias(f"{name}__n"))
    pane = F.window(ts, slide) if df.isStreaming else t - F.pmod(t, F.lit(slide_us))
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(*partial)
    final: list[Column] = []
    for name, (kind, _) in measures.items():
        n = F.sum(f"{name}__n")
        if kind == "avg":
            final.append(F.try_divide(F.sum(f"{name}__s"), n).alias(name))
        elif kind == "std":
            mean = F.try_divide(F.sum(f"{name}__s"), n)
            m2 = _merged_squares(F.collect_list(f"{name}__m"), mean)
            final.append(F.when(n >= 2, F.sqrt(m2 / (n - 1))).alias(name))
        else:
            final.append(n.cast("bigint").alias(name))
    if df.isStreaming:
        merged = panes.groupBy(F.window(F.window_time("_pane"), size, slide).alias("window"), *keys).agg(*final)
        return flatten_window(merged).select("window_start", "window_end", *keys, *measures)
    k = F.explode(F.sequence(F.lit(0), F.lit(size_us // slide_us - 1)))
    spread = panes.withColumn("_k", k).withColumn("_ws", F.col("_pane") - F.col("_k").cast("bigint") * F.lit(slide_us).cast("bigint"))
    windows = spread.groupBy("_ws", *keys).agg(*final)
    return windows.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        *keys,
        *measures,
    )


def _pane_measures(suffix: str, extra: dict[str, tuple[str, str | None]]) -> dict[str, tuple[str, str | None]]:
    return {
        f"avg_soil_temp_{suffix}": ("avg", "soil_temperature_c"),
        f"avg_soil_humidity_{suffix}": ("avg", "soil_humidity_percent"),
        f"avg_salinity_{suffix}": ("avg", "soil_salinity_ds_m"),
        f"avg_env_health_score_{suffix}": ("avg", "env_health_score"),
    } | extra


def stats_5m(df: DataFrame, size: str = "5 minutes", slide: str = "1 minute", keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Sliding short-term statistics, the base of trend deltas and z-scores."""
    spec = _pane_measures(
        "5m",
        {
            "std_soil_temp_5m": ("std", "soil_temperature_c"),
            "std_soil_humidity_5m": ("std", "soil_humidity_percent"),
            "anomaly_temp_count_5m": ("flags", "is_anomaly_temp"),
            "anomaly_humidity_count_5m": ("flags", "is_anomaly_humidity"),
            "error_count_5m": ("flags", "is_sensor_error"),
            "records_5m": ("rows", None),
        },
    )
    return pane_aggregate(df, spec, size, slide, keys)


def early_stats_5m(df: DataFrame, size: str = "5 minutes", slide: str = "1 minute", keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Averages and counts of :func:`stats_5m` in one stateful step, so that a stream can publish windows before they end."""
    m = {
        "avg_soil_temp_5m": F.avg("soil_temperature_c"),
        "avg_soil_humidity_5m": F.avg("soil_humidity_percent"),
        "anomaly_temp_count_5m": count_flag("is_anomaly_temp"),
        "error_count_5m": count_flag("is_sensor_error"),
    }
    return window_aggregate(df, m, size, slide, keys)


def stats_1h(df: DataFrame, size: str = "1 hour", slide: str = "5 minutes", keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Sliding hourly statistics, the base of reliability scores and anomaly rates."""
    spec = _pane_measures(
        "1h",
        {
            "std_soil_temp_1h": ("std", "soil_temperature_c"),
            "error_count_1h": ("flags", "is_sensor_error"),
            "records_1h": ("rows", None),
            "anomaly_temp_count_1h": ("flags", "is_anomaly_temp"),
        },
    )
    return pane_aggregate(df, spec, size, slide, keys)


def stats_1d(df: DataFrame, keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Tumbling UTC-day averages and counts of watering needs, overheating and errors."""
    m = {
        "avg_env_health_score_1d": F.avg("env_health_score"),
        "avg_soil_humidity_1d": F.avg("soil_humidity_percent"),
        "avg_soil_temp_1d": F.avg("soil_temperature_c"),
        "avg_salinity_1d": F.avg("soil_salinity_ds_m"),
        "needs_watering_count_1d": count_flag("needs_watering"),
        "overheat_count_1d": count_flag("possible_overheating"),
        "error_count_1d": count_flag("is_sensor_error"),
        "records_1d": F.count(F.lit(1)),
    }
    return window_aggregate(df, m, "1 day", keys=keys)


def daily_kpis(df: DataFrame, keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Tumbling-day KPIs; ``pct_time_dry`` is the 0-1 share of readings needing water."""
    m = {
        "avg_env_health_score_day": F.avg("env_health_score"),
        "pct_time_dry": count_flag("needs_watering") / F.count(F.lit(1)),
        "anomaly_count_day": count_flag("is_anomaly_temp"),
        "error_count_day": count_flag("is_sensor_error"),
        "records_day": F.count(F.lit(1)),
    }
    return window_aggregate(df, m, "1 day", keys=keys)


def daily_kpi_parts(df: DataFrame) -> DataFrame:
    """Each hour's share of :func:`daily_kpis`: sums and counts by ``hour_start`` and location."""
    return df.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"), "location").agg(
        F.sum("env_health_score").alias("score_sum"),
        F.count("env_health_score").alias("score_count"),
        count_flag("needs_watering").alias("dry_count"),
        count_flag("is_anomaly_temp").alias("anomaly_count"),
        count_flag("is_sensor_error").alias("error_count"),
        F.count(F.lit(1)).alias("records"),
    )


def merge_daily_kpis(parts: DataFrame) -> DataFrame:
    """Add up the parts of each day: the rows of :func:`daily_kpis`."""
    m = {
        "avg_env_health_score_day": F.try_divide(F.sum("score_sum"), F.sum("score_count")),
        "pct_time_dry": F.sum("dry_count") / F.sum("records"),
        "anomaly_count_day": F.sum("anomaly_count"),
        "error_count_day": F.sum("error_count"),
        "records_day": F.sum("records"),
    }
    return window_aggregate(parts, m, "1 day", ts="hour_start")


def with_grade(daily: DataFrame, cuts: GradeCuts = DEFAULT_GRADES, score: str = "avg_env_health_score_day") -> DataFrame:
    """A at >= 80, B at >= 60, C at >= 40, else D (a NULL score included)."""
    return daily.withColumn("farm_health_grade", rules.grade(F.col(score), cuts.a, cuts.b, cuts.c))


def weekly_kpis(df: DataFrame, start_offset: str | None = None, keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Tumbling 7-day KPIs. Epoch-aligned weeks start on Thursday; ``start_offset="4 days"`` gives Mondays."""
    m = {
        "avg_env_health_score_week": F.avg("env_health_score"),
        "pct_time_dry_week": count_flag("needs_watering") / F.count(F.lit(1)),
        "anomaly_count_week": count_flag("is_anomaly_temp"),
        "records_week": F.count(F.lit(1)),
    }
    return window_aggregate(df, m, "7 days", keys=keys, start_offset=start_offset)


def reliability(hourly: DataFrame) -> DataFrame:
    """Sensor reliability per hourly window from error share and temperature variability.

    ``variance_ratio_temp`` is NULL when the deviation is NULL or the divisor is 0,
    and so is the score, which is never clamped.
    """
    ratio = F.col("error_count_1h") / F.col("records_1h")
    variance = F.try_divide(F.col("std_soil_temp_1h"), F.col("avg_soil_temp_1h") + F.lit(0.0001))
    return hourly.select(
        "window_start",
        "window_end",
        "location",
        "avg_soil_temp_1h",
        "avg_soil_humidity_1h",
        "avg_salinity_1h",
        "std_soil_temp_1h",
        "error_count_1h",
        "records_1h",
        ratio.alias("error_ratio_1h"),
        variance.alias("variance_ratio_temp"),
        (F.lit(100.0) - F.lit(200.0) * ratio - F.lit(50.0) * variance).alias("sensor_reliability_score"),
    )


def anomaly_rate(hourly: DataFrame) -> DataFrame:
    """Share of temperature-anomaly readings per hourly window, 0 to 1."""
    return hourly.withColumn("anomaly_rate_1h", F.col("anomaly_temp_count_1h") / F.col("records_1h"))
