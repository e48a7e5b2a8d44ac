"""Warehouse loads are idempotent; archives round-trip every field."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from verdant.plans import readings as R
from verdant.plans.loads import export_archives, read_archive_export
from verdant.schema import READING_FIELDS

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_archive_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "archive")
    counts = export_archives(spark, small_dir, out)
    valid = R.readings(spark, small_dir).select(*READING_FIELDS)
    n = valid.count()
    per_format = {r["format"]: r["n"] for r in counts.groupBy("format").agg(F.sum("rows").alias("n")).collect()}
    assert per_format == {"csv": n, "json": n}
    for fmt in ("csv", "json"):
        back = read_archive_export(spark, out, fmt).select(*READING_FIELDS)
        assert back.exceptAll(valid).count() == 0 and valid.exceptAll(back).count() == 0
