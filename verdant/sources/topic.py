"""The readings topic: subscribe, and decode each JSON message into a reading.

A message is ``(msg_offset, msg_partition, broker_ts, value)`` with ``value``
the UTF-8 JSON bytes the device sent. Decoding never fails on a bad message;
it labels it with a ``reject_reason`` instead:

* ``empty``     - the value is NULL;
* ``malformed`` - not UTF-8, or not exactly one JSON object (reading columns NULL);
* ``bad_time``  - the ``timestamp`` text is missing or not an ISO reading time.

Rows whose ``reject_reason`` is NULL are *valid readings*. Field semantics: a
missing, null or wrongly typed field (a quoted number, a number for a boolean)
is NULL; NaN metrics are NULL; text keeps its bytes; unknown fields are ignored.
14-field records of older devices have NULL ``daytime`` and ``is_error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.parsing import event_time, nan_to_null
from verdant.schema import FLAGS, METRICS, READING_COLUMNS, READING_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(READING_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
# How JSON values other than strings look once the reader has turned them into text.
_NOT_TEXT = r"^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*)$"

MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "broker_ts")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic dump stored as Parquet (offset, partition, broker time, value)."""
    return spark.read.parquet(path)


def stream_topic(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of topic Parquet files as they land (file source)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the readings topic on Kafka, from the earliest offset by default.

    Needs the ``spark-sql-kafka`` package on the classpath. The output has the
    message columns this module decodes (``value`` binary, ``msg_offset`` from
    the Kafka offset, ``msg_partition``, ``broker_ts`` from the Kafka timestamp).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


def _flat_object(text: Column) -> Column:
    """One pair of braces around all the text, and no single quotes. Plain searches; a pattern would take several times as long."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return bare.startswith("{") & (F.locate("{", bare, 2) == 0) & (F.instr(bare, "}") == F.length(bare)) & ~bare.contains("'")


def _malformed(text: Column, parsed: Column) -> Column:
    """Not UTF-8, or not exactly one JSON object.

    A typed parse ignores what follows the first object and accepts single quotes.
    Flat objects without either need no further check; any other text is parsed
    again as the only element of an array.
    """
    flat = _flat_object(text) & parsed.getField(_CORRUPT).isNull()
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), _OBJECTS, {"allowSingleQuotes": "false"})) == 1
    return ~F.is_valid_utf8(text) | parsed.isNull() | ~F.when(flat, F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))


def _only_text(name: str, value: Column, text: Column) -> Column:
    """NULL where a text field was sent as a number, boolean, array or object."""
    sent = F.from_json(text, f"{name} variant").getField(name)
    return F.when(~value.rlike(_NOT_TEXT), value).when(F.schema_of_variant(sent) == "STRING", value)


def _once(*columns: Column) -> Column:
    """Evaluate ``columns`` once per row as the fields of a one-row generator.

    Filters on the outputs cannot be pushed below a generator, so a later
    ``reject_reason IS NULL`` does not make Catalyst inline (and re-run) the
    JSON parse inside the filter condition.
    """
    return F.inline(F.array(F.struct(*columns)))


def json_objects(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = MESSAGE_COLUMNS) -> DataFrame:
    """The ``text`` of the messages that :func:`decode_readings` rejects neither as empty nor as malformed."""
    sent = messages.where(F.col(value).isNotNull()).select(*keep, F.col(value).cast("string").alias("text"))
    parsed = sent.select(*keep, "text", _once(F.from_json("text", _PARSE_SCHEMA, {"mode": "PERMISSIVE"}).alias("_r")))
    return parsed.where(~_malformed(F.col("text"), F.col("_r"))).select(*keep, "text")


def decode_readings(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = MESSAGE_COLUMNS) -> DataFrame:
    """Decode topic messages into readings with ``reject_reason`` (see module doc).

    Works on batch and streaming DataFrames; ``keep`` lists the message columns
    carried in front of the decoded reading (``value`` may be one of them).
    """
    text = F.col(value).cast("string")
    parsed = messages.select(
        *[F.col(c) for c in keep],
        _once(
            F.col(value).isNull().alias("_empty"),
            F.when(F.col(value).isNotNull(), F.from_json(text, _PARSE_SCHEMA, {"mode": "PERMISSIVE"})).alias("_r"),
            text.alias("_text"),
        ),
    )
    malformed = _malformed(F.col("_text"), F.col("_r"))
    judged = parsed.select(
        *[F.col(c) for c in keep],
        "_r",
        "_text",
        _once(
            F.when(F.col("_empty"), "empty").when(malformed, "malformed").alias("_reason"),
            event_time(F.col("_r").getField("timestamp")).alias("_event_ts"),
        ),
    )
    ok = F.col("_reason").isNull()
    event_ts = F.when(ok, F.col("_event_ts")).alias("event_ts")

    def field(name: str) -> Column:
        c = F.col("_r").getField(name)
        if name in METRICS:
            c = nan_to_null(c)
        elif name not in FLAGS:
            c = _only_text(name, c, F.col("_text"))
        return F.when(ok, c).alias(name)

    reason = F.coalesce(F.col("_reason"), F.when(F.col("_event_ts").isNull(), F.lit("bad_time"))).alias("reject_reason")
    return judged.select(
        *[F.col(c) for c in keep],
        reason,
        *[event_ts if name == "event_ts" else field(name) for name in READING_COLUMNS],
    )


def valid_readings(decoded: DataFrame) -> DataFrame:
    """Readings that decoded and carry an event time."""
    return decoded.filter(F.col("reject_reason").isNull()).drop("reject_reason")
