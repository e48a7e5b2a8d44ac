"""The site registry as the warehouse location dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DIMENSION_SCHEMA = "location_id bigint, location_name string, crop_type string, latitude float, longitude float"


def location_dimension_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A dimension from literal ``(id, name, crop, latitude, longitude)`` rows (seeding a warehouse)."""
    return spark.createDataFrame(list(rows), DIMENSION_SCHEMA)
