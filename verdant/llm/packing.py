"""Pack documents into training batches with little padding.

Every document of a bucket is padded to the bucket's length. The best bucket lengths follow from
the histogram of all document lengths by dynamic programming. Inside a bucket, documents are
numbered and cut into batches that fill a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import stored

BUCKETS = 16
TOKENS_PER_BATCH = 65_536
# Lengths are exact up to this many tokens, and rounded up by less than 1/256 beyond.
EXACT_LENGTHS = 512
# Documents that one task numbers.
PART_ROWS = 100_000


def word_tokens(text: Column) -> Column:
    """How many words and single marks a text has; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0))


def rounded(length: Column) -> Column:
    """Round a length up to a value with nine leading bits, which keeps the histogram small at any size."""
    step = F.pow(2, F.floor(F.log2(F.greatest(length, F.lit(1)))) - 8).cast("long")
    return F.when(length <= EXACT_LENGTHS, length).otherwise(F.ceil(length / step) * step).cast("long")


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Bucket lengths, out of ``lengths`` (ascending), for which padding every document up is cheapest."""
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # cost[j]: tokens, padding included, of the first j lengths in the buckets so far.
    cost = np.append(0.0, np.full(n, np.inf))
    choices = []
    for _ in range(buckets):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            total = cost[:j] + (before[j] - before[:j]) * float(lengths[j - 1])
            choice[j] = total.argmin()
            new[j] = total[choice[j]]
        cost = new
        choices.append(choice)
    ends, j = [], n
    for choice in reversed(choices):
        ends.append(int(lengths[j - 1]))
        j = choice[j]
        if j == 0:
            break
    return ends[::-1]


def pack(docs: DataFrame, n_tokens: Column | None = None, buckets: int = BUCKETS, tokens_per_batch: int = TOKENS_PER_BATCH) -> DataFrame:
    """Assign every row (doc_id, text) to a batch.

    ``n_tokens`` is the length of a row; by default its words and marks are counted. Returns
    doc_id, n_tokens, bucket_length (what the row is padded to), batch (number within the
    bucket) and place (within the batch, from 0). Rows of one batch times bucket_length stay
    within tokens_per_batch, except that a longer document is a batch of its own. Nothing is
    cut or left out: NULL and empty texts have length 0 and are packed as well.
    """
    length = n_tokens if n_tokens is not None else word_tokens(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), length.cast("long").alias("n_tokens"))
    rows = stored(rows.withColumn("rounded", rounded(F.col("n_tokens"))), "document-lengths")
    histogram = sorted((r.rounded, r["count"]) for r in rows.groupBy("rounded").count().collect())
    if not histogram:
        return rows.select("doc_id", "n_tokens", F.lit(0).cast("long").alias("bucket_length"), F.lit(0).cast("long").alias("batch"), F.lit(0).cast("long").alias("place"))
    values, counts = np.array(histogram).T
    lengths = best_lengths(values, counts, buckets)
    bucket = F.coalesce(*(F.when(F.col("rounded") <= x, F.lit(x)) for x in lengths)).cast("long")

    # Numbers without gaps: each part of a bucket is numbered on its own and starts where the one before ends.
    parts = 1 + int(counts.sum()) // PART_ROWS
    rows = rows.select("doc_id", "n_tokens", bucket.alias("bucket_length"), F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(parts)).alias("part"))
    sizes = rows.groupBy("bucket_length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket_length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("bucket_length", "part").orderBy("doc_id", "n_tokens")
    batch_rows = F.greatest(F.lit(1), F.floor(tokens_per_batch / F.greatest("bucket_length", F.lit(1))))
    return (
        rows.withColumn("in_part", F.row_number().over(within) - 1)
        .join(starts, ["bucket_length", "part"])
        .select("doc_id", "n_tokens", "bucket_length", (F.col("start") + F.col("in_part")).alias("number"), batch_rows.alias("batch_rows"))
        .select("doc_id", "n_tokens", "bucket_length", F.floor(F.col("number") / F.col("batch_rows")).alias("batch"), (F.col("number") % F.col("batch_rows")).cast("long").alias("place"))
    )
