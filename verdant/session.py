"""Spark session helpers.

All telemetry times are UTC. The jobs compute calendar days and hours with
Spark's session time zone, so :func:`use_utc` pins it before they run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "verdant", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Compute dates and hours in UTC, the time zone of every reading."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which keyed operators need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """A folder that the driver and all executors share, for intermediate tables.

    It is the one named by ``spark.checkpoint.dir``, never a machine-local folder.
    Sessions without that setting (tests, notebooks) use the SQL warehouse instead,
    which every executor must reach anyway.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage: lost executors cost a reread, not a recomputation.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df):
    """Materialise a DataFrame that a plan reads twice, instead of recomputing it.

    Two-phase operators (a small summary first, then the main pass) would
    otherwise decode the raw messages twice. The narrow intermediate is written
    once with a reliable ``checkpoint()`` into the shared ``spark.checkpoint.dir``
    (which also cuts its lineage, so lost executors do not force a re-decode).
    Without that setting, or on a stream, the plan is left to recompute.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        return df
    spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
