"""Alarm thresholds learned from technicians' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.schema import METRICS

COUNTS = ("true_alarms", "false_alarms", "missed", "true_quiet")


def best_thresholds(labelled: DataFrame) -> DataFrame:
    """For each metric and side, the value beyond which readings are most clearly faulty (label 1) rather than sound (0).

    That is where the share of faulty readings beyond it exceeds that of sound ones by most
    (Youden's index); of equals, the one that flags fewest. Always one row per metric and side,
    without a threshold if either kind of reading is missing. Readings are first counted by value,
    so what is ordered is small.
    """
    long = labelled.select("label", F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS))).alias("m"))
    values = long.select("label", "m.*").where("value is not null").groupBy("metric", "value").agg(F.count_if(F.col("label") == 1).alias("faulty"), F.count_if(F.col("label") == 0).alias("sound"))
    whole = Window.partitionBy("metric")
    sides = []
    for side, order in (("above", F.desc("value")), ("below", F.asc("value"))):
        beyond = whole.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        alarms = {name: F.coalesce(F.sum(kind).over(beyond), F.lit(0)) for name, kind in (("true_alarms", "faulty"), ("false_alarms", "sound"))}
        rows = values.withColumns({"side": F.lit(side), "all_faulty": F.sum("faulty").over(whole), "all_sound": F.sum("sound").over(whole), **alarms})
        sides.append(rows.withColumns({"missed": F.col("all_faulty") - F.col("true_alarms"), "true_quiet": F.col("all_sound") - F.col("false_alarms")}))
    # Whole numbers, so that ties are exact.
    exact = F.expr("cast(true_alarms as decimal(19)) * all_sound - cast(false_alarms as decimal(19)) * all_faulty")
    rows = sides[0].unionByName(sides[1]).where("all_faulty > 0 and all_sound > 0")
    best = F.max_by(F.struct(F.col("value").alias("threshold"), *COUNTS), F.struct(exact, -(F.col("true_alarms") + F.col("false_alarms"))))
    found = rows.groupBy("metric", "side").agg(best.alias("best")).select("metric", "side", "best.*")
    youden = F.col("true_alarms") / (F.col("true_alarms") + F.col("missed")) - F.col("false_alarms") / (F.col("false_alarms") + F.col("true_quiet"))
    every = labelled.sparkSession.createDataFrame([(m, side) for m in METRICS for side in ("above", "below")], "metric string, side string")
    return every.join(found, ["metric", "side"], "left").withColumn("youden", youden)
