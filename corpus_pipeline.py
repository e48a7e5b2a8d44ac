"""From raw documents to training batches, in five stages.

Each stage takes the session, the documents that its predecessor kept and the folder of tables,
and returns what it keeps. All but the last return the documents' own columns. Rows are judged
one by one: those without a doc_id, or with one that others have too, stay if their text does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.contamination import contamination
from verdant.llm.exact_copies import find_copies
from verdant.llm.language import UNDETERMINED, fit_language_model
from verdant.llm.near_copies import join_similar
from verdant.llm.packing import pack
from verdant.session import stored
from verdant.sources.tables import table


def _only(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows whose doc_id ``judge`` returns. Where ids do not tell rows apart, it sees numbers in their place."""
    columns = docs.columns
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.join(judge(docs).select("doc_id"), "doc_id", "left_semi").select(columns)
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    kept = judge(rows.withColumn("doc_id", F.col("_row")).drop("_row"))
    return rows.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be told, such as empty ones and those without letters."""
    return _only(docs, lambda rows: fit_language_model(rows, F.col("lang")).predict(rows).where(F.col("lang_pred") != UNDETERMINED))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, also of rows that repeat each other altogether."""
    return _only(docs, lambda rows: find_copies(rows).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, lambda rows: join_similar(rows).where("doc_id = class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return _only(docs, lambda rows: contamination(rows, table(spark, sf_dir, "benchmark")).where("not contaminated"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document that is left to a training batch."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each keeps is written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
