"""Cleaning: range nulling, metric casts and exact-duplicate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import DEFAULT_BOUNDS, CleaningBounds
from verdant.functions.parsing import metric
from verdant.schema import METRICS, READING_FIELDS


def null_out_of_range(df: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Soil temperature and pH outside their valid ranges become NULL; rows are kept."""
    (t_lo, t_hi), (p_lo, p_hi) = bounds.soil_temperature, bounds.soil_ph
    return df.withColumns(
        {
            "soil_temperature_c": F.when(F.col("soil_temperature_c").between(t_lo, t_hi), F.col("soil_temperature_c")),
            "soil_ph": F.when(F.col("soil_ph").between(p_lo, p_hi), F.col("soil_ph")),
        }
    )


def cast_metrics(df: DataFrame, columns: tuple[str, ...] = METRICS) -> DataFrame:
    """Cast text metrics to double without failing: NaN and junk become NULL."""
    return df.withColumns({c: metric(F.col(c).cast("string")) for c in columns if c in df.columns})


def deduplicate(df: DataFrame, keys: tuple[str, ...] = READING_FIELDS) -> DataFrame:
    """Keep one row per distinct value of ``keys`` (NULL equals NULL)."""
    return df.dropDuplicates(list(keys))
