"""Distribution summaries: IQR outliers, approximate quantiles, distinct-site estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import reuse


def iqr_outliers(readings: DataFrame, value: str = "soil_temperature_c", k: float = 1.5) -> DataFrame:
    """Readings outside ``k`` interquartile ranges of their site's daily values.

    ``percentile`` is exact with linear interpolation at ``p * (n - 1)``; its
    buffer is a value -> frequency map, merged map-side, so a hot site costs
    memory in its number of distinct values, not its rows. The per-(site, day)
    quartiles are joined back; adaptive execution broadcasts them if their bytes allow it.
    """
    base = reuse(
        readings.filter(F.col("location").isNotNull() & F.col(value).isNotNull()).select(
            "msg_offset", "location", F.to_date("event_ts").alias("day"), value
        )
    )
    both = F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)))
    quartiles = base.groupBy("location", "day").agg(both.alias("_q")).select(
        "location", "day", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")
    )
    joined = base.join(quartiles, ["location", "day"])
    iqr = F.col("q3") - F.col("q1")
    out = joined.filter((F.col(value) < F.col("q1") - k * iqr) | (F.col(value) > F.col("q3") + k * iqr))
    return out.select("msg_offset", "location", "day", value, "q1", "q3")


def approx_daily_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate medians and 95th percentiles of soil temperature and humidity per site and day.

    ``percentile_approx`` keeps a mergeable sketch per group; with ``accuracy``
    A the rank error is at most n / A, and the value returned is one of the data.
    """
    located = readings.filter(F.col("location").isNotNull())
    t, h = "soil_temperature_c", "soil_humidity_percent"
    daily = located.groupBy("location", F.to_date("event_ts").alias("day")).agg(
        F.count(t).alias("n_temp"),
        F.percentile_approx(t, [0.5, 0.95], accuracy).alias("_t"),
        F.count(h).alias("n_hum"),
        F.percentile_approx(h, [0.5, 0.95], accuracy).alias("_h"),
    )
    daily = daily.filter((F.col("n_temp") > 0) | (F.col("n_hum") > 0))
    return daily.select(
        "location",
        "day",
        "n_temp",
        F.col("_t")[0].alias("p50_soil_temp"),
        F.col("_t")[1].alias("p95_soil_temp"),
        "n_hum",
        F.col("_h")[0].alias("p50_soil_humidity"),
        F.col("_h")[1].alias("p95_soil_humidity"),
    )


def active_sites_hourly(readings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Readings per UTC hour and an HLL estimate of the distinct sites reporting.

    The DataSketches HLL sketch is exact for small counts and mergeable, so
    hourly sketches can be rolled up to days without rescanning readings.
    """
    located = readings.filter(F.col("location").isNotNull())
    hourly = located.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("location", lg_config_k).alias("_sketch")
    )
    return hourly.select("hour_start", "readings", F.hll_sketch_estimate("_sketch").alias("sites"))
