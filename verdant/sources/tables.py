"""Parquet table access by name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    A small topic dump stored as one large Parquet row group is read by one
    task; the decode that follows is CPU-bound, so spreading the raw messages
    pays for its shuffle. Large inputs already have more splits than cores and
    are left alone (no shuffle).
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # no RDD view of the plan (e.g. a remote session): leave the scan as it is
    return df if splits >= cores else df.repartition(cores)
