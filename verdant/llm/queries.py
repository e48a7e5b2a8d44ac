"""The operators with production settings, each over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.contamination import contamination
from verdant.llm.credentials import find_credentials
from verdant.llm.exact_copies import find_copies
from verdant.llm.language import fit_language_model
from verdant.llm.lexical_search import search
from verdant.llm.licenses import scan_licenses
from verdant.llm.near_copies import join_similar
from verdant.llm.packing import pack
from verdant.llm.page_text import extract_main_text
from verdant.llm.repeated_passages import remove_repeated_passages
from verdant.llm.sampling import first_of_each
from verdant.llm.surrogates import replace_personal_data
from verdant.llm.toxicity import EXAMPLES_PER_LABEL, fit_examples
from verdant.sources.tables import table

# Makes the published results repeatable. Use a secret of your own for data that you share.
EXAMPLE_KEY = "not-a-secret"


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share of benchmark passages, with a digest of the items found."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after its repeated passages are cut, with a digest of the text left."""
    left = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    found = find_copies(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return join_similar(table(spark, tables_dir, "documents"))


def _fold(folds: int):
    """The part of a fixed split that a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(_fold(3) != 1), F.col("lang"))
    return model.predict(docs).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where((_fold(5) != 0) & F.col("toxic").isNotNull())
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # The sample is drawn before the join, so that only its texts are moved; its size is fixed.
    sample = first_of_each(labels.withColumn("place", F.xxhash64("doc_id")), "toxic", "place", EXAMPLES_PER_LABEL).drop("place")
    index = fit_examples(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), F.col("toxic"), totals)
    return index.predict(docs).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bucket and batch for training."""
    return pack(table(spark, tables_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by made-up data."""
    return replace_personal_data(table(spark, tables_dir, "documents"), EXAMPLE_KEY)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence notices."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: how many of each strong kind, a digest of those, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    strong = ("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in strong]
    found = find_credentials(table(spark, tables_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(of(*strong)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
