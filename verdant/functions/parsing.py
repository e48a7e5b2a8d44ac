"""Parsing helpers for sent text: event times and metric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sent timestamps: yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional 1-6 digit fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def event_time(text: Column) -> Column:
    """Parse a zone-less ISO reading time as UTC; any other text gives NULL.

    The text is validated against :data:`EVENT_TIME_PATTERN`, normalised to the
    ``T`` form and cast with an explicit ``Z`` suffix, so the result does not
    depend on the session time zone. Impossible dates (2024-02-30) give NULL.
    """
    iso = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 20), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), iso.try_cast("timestamp"))


def nan_to_null(value: Column) -> Column:
    """NaN compares greater than every number in Spark; turn it, and infinity, into NULL."""
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def metric(text: Column) -> Column:
    """Cast sent metric text to double; NaN and unparsable text give NULL."""
    return nan_to_null(F.trim(text).try_cast("double"))


def flag_text(text: Column) -> Column:
    """Boolean from the archives' ``True`` / ``False`` text, else NULL."""
    return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))
