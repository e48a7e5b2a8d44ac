"""What the topic's messages hold beyond the fixed reading schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.schema import FLAGS, METRICS, READING_FIELDS
from verdant.sources.topic import json_objects

# How Spark's names for the types of JSON values begin; all others are numbers.
JSON_TYPES = {"ST": "text", "BO": "boolean", "VO": "null", "OB": "object", "AR": "array"}


def _one_of(column: str, names: dict[str, str], other: str | None) -> Column:
    """The name that stands for a column's value."""
    return F.coalesce(*(F.when(F.col(column) == value, name) for value, name in names.items()), F.lit(other))


def field_types(messages: DataFrame) -> DataFrame:
    """Count the messages (value, broker_ts, ...) by top-level field and JSON type, and tell which the reading schema drops.

    Messages that are empty or malformed are left out. Of a repeated field the last value counts.
    Devices send the same fields again and again, so messages are counted by their list of fields
    and types first, and only the distinct lists are taken apart.
    """
    objects = json_objects(messages, keep=("broker_ts",)).select("broker_ts", F.from_json("text", "map<string, variant>").alias("sent"))
    kinds = F.transform(F.map_values("sent"), lambda v: F.left(F.schema_of_variant(v), F.lit(2)))
    kinds = F.transform(kinds, lambda kind: F.when(kind.isin(list(JSON_TYPES)), kind).otherwise(""))
    seen = (F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    lists = objects.groupBy(F.map_keys("sent").alias("names"), kinds.alias("kinds")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")
    )
    fields = F.transform("names", lambda name, at: F.struct(name.alias("field"), at.alias("at"), F.get("kinds", at).alias("kind")))
    in_order = lists.select("messages", "first_seen", "last_seen", F.array_sort(fields).alias("fields"))
    last = F.filter("fields", lambda f, at: F.coalesce(F.try_element_at("fields", at + 2)["field"] != f.field, F.lit(True)))
    rows = in_order.withColumn("f", F.explode(last)).select("messages", "first_seen", "last_seen", "f.field", _one_of("f.kind", JSON_TYPES, "number").alias("json_type"))

    kept = {name: "number" if name in METRICS else "boolean" if name in FLAGS else "text" for name in READING_FIELDS}
    wanted = _one_of("field", kept, None)
    status = F.when(wanted.isNull(), "unknown").when(F.col("json_type").isin("null") | (F.col("json_type") == wanted), "expected").otherwise("wrong_type")
    return rows.groupBy("field", "json_type").agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"), *seen).withColumn("status", status)
