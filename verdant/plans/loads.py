"""Jobs that write: archive export, warehouse loads, model training, folder ingestion.

Output locations are arguments; when omitted they default to a fresh folder
under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.ml.fault_model import train_fault_model
from verdant.operators.kpis import latest_kpi_rows
from verdant.operators.quality import registry_conflicts
from verdant.plans import readings as R
from verdant.schema import READING_FIELDS, READING_SCHEMA
from verdant.session import run_dir
from verdant.sinks.files import CSV_READ_OPTIONS, archive_readings
from verdant.sinks.warehouse import JdbcWarehouse
from verdant.sources.archives import stream_csv_folder
from verdant.sources.tables import table

# Text schema of the exported CSV, read back with the flags and metrics typed.
EXPORT_SCHEMA = T.StructType(list(READING_SCHEMA.fields) + [T.StructField("event_date", T.DateType())])


def export_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive valid readings as CSV and JSON lines by event date; count what was written.

    The counts are read back from the written files, so they confirm the round trip.
    """
    out = out_dir or run_dir(spark, "archive-export")
    archive_readings(R.readings(spark, tables_dir), f"{out}/csv", f"{out}/json")
    csv = spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(f"{out}/csv")
    js = spark.read.schema(EXPORT_SCHEMA).json(f"{out}/json")
    counts = csv.select(F.lit("csv").alias("format"), "event_date").unionByName(
        js.select(F.lit("json").alias("format"), "event_date")
    )
    return counts.groupBy("format", "event_date").agg(F.count(F.lit(1)).alias("rows"))


def read_archive_export(spark: SparkSession, out_dir: str, fmt: str) -> DataFrame:
    """Read an exported archive back under the 16-field schema (plus ``event_date``)."""
    reader = spark.read.schema(EXPORT_SCHEMA)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(f"{out_dir}/csv").select(*READING_FIELDS, "event_date")
    return reader.json(f"{out_dir}/json").select(*READING_FIELDS, "event_date")


def load_location_dimension(
    spark: SparkSession,
    tables_dir: str,
    warehouse: JdbcWarehouse,
    name: str = "dim_location",
    conflicts: str = "dim_location_conflicts",
) -> DataFrame:
    """Replace the warehouse dimension with the registry, then read it back for enrichment.

    Registry names that are NULL, padded or shared are written to ``conflicts``
    first, so they are on record before the dimension changes.
    """
    registry = R.registry(spark, tables_dir)
    warehouse.replace(registry_conflicts(registry), conflicts)
    warehouse.replace(R.location_dimension(registry), name)
    return warehouse.read(name)


def repair_kpi_table(warehouse: JdbcWarehouse, name: str = "daily_farm_kpis") -> DataFrame:
    """Keep the latest row per (day, site) of the warehouse KPI table, in one transaction."""
    repaired = latest_kpi_rows(warehouse.read(name))
    warehouse.replace_all({name: repaired})
    return warehouse.read(name)


def fault_model_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the fault classifier on inspections, save it, and score every valid reading."""
    model, scored = train_fault_model(R.readings(spark, tables_dir), table(spark, tables_dir, "field_inspections"))
    model.save(model_path or run_dir(spark, "fault-model"))
    return scored


def ingest_csv_folder(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, trigger: dict | None = None
):
    """Start a stream that appends each new CSV archive file's readings to a Parquet table.

    The schema is fixed; processed files are tracked in the checkpoint, so a
    restart or a re-listed file adds no rows. Returns the started query.
    """
    rows = stream_csv_folder(spark, landing)
    w = rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
