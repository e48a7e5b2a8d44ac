"""Streaming removal of exact copies, with built-in Spark operators only.

Documents arrive as a stream of fingerprints. The stream keeps one entry per distinct content
for ever, in RocksDB on the executors' disks and in the checkpoint: the digest, the id of the
copy that stays, the file that holds it, and how many copies came so far. A digest is only a
hint: whenever it is hit again, the full texts behind it are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import run_dir

# State lives on disk, and a task gives its local copy up as soon as the batch is in the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# Files of fingerprints that one micro-batch takes.
FILES_PER_BATCH = 10_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def track_copies(spark: SparkSession, arrivals: str, store: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Feed the fingerprints that are new in folder ``arrivals`` into the state kept in ``store``.

    Call it again whenever fingerprints (doc_id, digest, file) were added: the state goes on from
    where it was. Returns one row per digest seen so far: digest, keep_id (the largest doc_id),
    file (where that document is) and copies.
    """

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/entries/batch={batch}")

    stream = spark.readStream.schema(spark.read.parquet(arrivals).schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
    entries = stream.groupBy("digest").agg(F.max(F.struct("doc_id", "file")).alias("keep"), F.count("*").alias("copies"))
    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = entries.writeStream.outputMode("update").option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).foreachBatch(save).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    schema = "digest binary, keep struct<doc_id: long, file: string>, copies long"
    latest = spark.read.schema(schema).parquet(f"{store}/entries").groupBy("digest").agg(F.max(F.struct("copies", "keep")).alias("last"))
    return latest.select("digest", F.col("last.keep.doc_id").alias("keep_id"), F.col("last.keep.file").alias("file"), F.col("last.copies").alias("copies"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by their exact text; NULL counts as empty.

    Returns one row per row: doc_id, keep_id (the largest doc_id with that text, which stays),
    group_size, kept, digest. ``digest`` may be any function of the text: texts that share a
    digest without being equal are told apart. Rows that repeat a doc_id with the same text are
    all marked alike, and a row without a doc_id stays only if no copy has one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")).cast("binary"))
    texts.select("doc_id", "digest", F.input_file_name().alias("file")).write.parquet(f"{folder}/arrivals")
    arrived = spark.read.parquet(f"{folder}/arrivals").select("doc_id", "digest")
    seen = track_copies(spark, f"{folder}/arrivals", folder)

    # Full texts of all hits. Equal ones collapse before they are shuffled.
    hits = texts.join(seen.where("copies > 1").select("digest"), "digest", "left_semi")
    contents = hits.groupBy("text").agg(F.first("digest").alias("digest"), F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    contents.select("digest").groupBy("digest").count().where("count > 1").select("digest").write.parquet(f"{folder}/ambiguous")
    ambiguous = spark.read.schema("digest binary").parquet(f"{folder}/ambiguous")

    groups = arrived.join(seen, "digest")
    if not ambiguous.isEmpty():
        apart = texts.join(ambiguous, "digest", "left_semi").join(contents.drop("digest"), "text")
        groups = groups.join(ambiguous, "digest", "left_anti").select("doc_id", "digest", "keep_id", "copies").unionByName(apart.drop("text"))
    return groups.select("doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
