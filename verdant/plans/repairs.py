"""Jobs that put stored tables right: misspelt site names, and the whole star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.scoring import score_events
from verdant.operators.sizing import bounded_broadcast
from verdant.operators.spells import dry_sessions
from verdant.operators.windows import with_grade
from verdant.plans import jobs
from verdant.plans import readings as R
from verdant.plans.audits import plain_name, with_plain_name
from verdant.session import stored
from verdant.sinks.warehouse import FACT_KEY, KPI_KEY, JdbcWarehouse


def with_repaired_site(enriched: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``site_id``, the reading's site even if its name is spelt another way, and whether that ``moved`` it.

    Case, outer spaces and Unicode form make no difference. Of several sites with such a name the
    smallest id counts; readings that no name is alike to are left out.
    """
    names = registry.select(plain_name("location_name").alias("plain_name"), "location_id").where("plain_name is not null")
    names = names.groupBy("plain_name").agg(F.min("location_id").cast("bigint").alias("alike_id"))
    rows = with_plain_name(enriched.where("location is not null")).join(bounded_broadcast(names), "plain_name", "left").drop("plain_name")
    moved = F.col("location_id").isNull()
    return rows.withColumns({"site_id": F.coalesce("location_id", "alike_id"), "moved": moved}).where("site_id is not null").drop("alike_id")


def repair_site_names(spark: SparkSession, tables_dir: str, warehouse: JdbcWarehouse | None = None, fact_table: str = "fact_sensor_events", kpi_table: str = "daily_farm_kpis") -> DataFrame:
    """Give readings sent under a variant of a site's name back to it, and report how its daily KPIs change.

    Given a ``warehouse``, their facts get the site's key, and the KPI rows of all spellings of an
    affected day and site become one, under the registered name. Another run changes nothing.
    """
    registry = R.registry(spark, tables_dir)
    enriched = R.enriched(spark, tables_dir)
    if warehouse is None:
        enriched = enriched.select("event_ts", "location", "location_id", "env_health_score")
    rows = with_repaired_site(stored(enriched, "enriched-readings"), registry)
    if warehouse is not None:
        facts = score_events(rows.where("moved").drop("location_id").withColumnRenamed("site_id", "location_id"))
        warehouse.upsert(jobs.fact_rows(facts), fact_table, FACT_KEY)
        day = rows.withColumn("day", F.to_date("event_ts"))
        touched = day.join(day.where("moved").select("day", "site_id").distinct(), ["day", "site_id"], "left_semi")
        named = registry.select(F.col("location_id").cast("bigint").alias("site_id"), F.col("location_name").alias("site_name"))
        merged = jobs.graded_daily_kpis(touched.join(named, "site_id").drop("location").withColumnRenamed("site_name", "location"))
        variants = touched.select(F.date_trunc("day", "event_ts").alias("window_start"), "location").distinct()
        warehouse.upsert(merged, kpi_table, KPI_KEY, remove=variants)

    def mean(kept: Column) -> Column:
        return F.avg(F.when(kept, F.col("env_health_score")))

    own = ~F.col("moved")
    found = rows.groupBy(F.to_date("event_ts").alias("day"), F.col("site_id").alias("location_id")).agg(
        F.count_if("moved").alias("readings_moved"), F.count_if(own).alias("records_before"), F.count("*").alias("records_after"),
        mean(own).alias("score_before"), F.avg("env_health_score").alias("score_after"),
    ).where("readings_moved > 0")
    graded = with_grade(found, score="score_after").withColumnRenamed("farm_health_grade", "grade_after")
    before = with_grade(graded, score="score_before").withColumn("grade_before", F.when(F.col("records_before") > 0, F.col("farm_health_grade")))
    return before.select("day", "location_id", "readings_moved", "records_before", "records_after", "score_before", "score_after", "grade_before", "grade_after")


def rebuild_warehouse(
    spark: SparkSession,
    tables_dir: str,
    warehouse: JdbcWarehouse | None = None,
    dimension: str = "dim_location",
    fact_table: str = "fact_sensor_events",
    kpi_table: str = "daily_farm_kpis",
    session_table: str = "farm_dry_sessions",
) -> DataFrame:
    """Build the star schema anew from the whole topic, and report what it holds for each day.

    The four tables are written to the shared folder first. Given a ``warehouse``, they then replace
    its own in one transaction, so a failed run leaves the old ones and no earlier row survives.
    """
    scored = stored(jobs.scored_events(spark, tables_dir), "scored-events")
    facts = jobs.fact_rows(scored)
    kpis = stored(jobs.graded_daily_kpis(scored), "daily-kpis")
    sessions = stored(dry_sessions(scored), "dry-sessions")
    if warehouse is not None:
        warehouse.replace_all({dimension: jobs.location_dimension(spark, tables_dir), fact_table: facts, kpi_table: kpis, session_table: sessions})
    by_day = facts.groupBy(F.to_date("event_ts").alias("day")).agg(F.count("*").alias("facts"), F.count_if(F.col("location_id").isNull()).alias("unkeyed_facts"))
    of_kpis = kpis.groupBy(F.to_date("window_start").alias("day")).agg(F.count("*").alias("kpi_rows"), F.sum("records_day").alias("kpi_records"))
    of_sessions = sessions.groupBy(F.to_date("session_start").alias("day")).agg(F.count("*").alias("dry_sessions"))
    return by_day.join(of_kpis, "day").join(of_sessions, "day", "left").fillna(0, ["dry_sessions"])
