"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.sizing import bounded_broadcast
from verdant.session import stored


# Parts in which the rows of a label are ranked first.
PARTS = 16


def first_of_each(rows: DataFrame, label: str, place: str, n: int) -> DataFrame:
    """The ``n`` rows of every label with the smallest ``place``, a hash.

    They are picked within parts of a label before the parts meet, so that no task ranks all
    rows of a frequent label.
    """
    for keys in ((label, F.pmod(F.col(place), F.lit(PARTS))), (label,)):
        order = Window.partitionBy(*keys).orderBy(place)
        rows = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")
    return rows


def per_label_sample(labelled: DataFrame, label: Column, rows: int) -> DataFrame:
    """At most ``rows`` distinct texts of every label, as (text, label, doc_id).

    The texts with the smallest hashes are taken, so every run takes the same ones. Only hashes
    are shuffled to find where to stop; texts are filtered where they are. The doc_id is the smallest
    with that text, or NULL if ``labelled`` has none.
    """
    doc_id = F.col("doc_id") if "doc_id" in labelled.columns else F.lit(None)
    known = labelled.select("text", label.alias("label"), doc_id.cast("long").alias("doc_id")).where("label is not null and text is not null").withColumn("place", F.xxhash64("text"))
    places = first_of_each(known.select("label", "place").distinct(), "label", "place", rows)
    last = stored(places.groupBy("label").agg(F.max("place").alias("last")), "sample-ends")
    # One row per label: sent to the texts, which would otherwise all be dealt out by label.
    return known.join(bounded_broadcast(last), "label").where("place <= last").groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
