"""Join documents whose sets of five-word shingles are alike (Jaccard similarity).

Each distinct text gets a MinHash signature. Texts that agree on a whole band of it are
candidates; they compare their signatures a few values at a time, and a pair is dropped as soon
as the posterior probability that its similarity reaches the threshold falls below a tolerance.
What is left is compared exactly, on whole texts.

Pairs are never written out. A task reports the pairs it finds as links to the smallest member
of each group, and groups are then compared within themselves. Exact copies are handled as one
text, and a band or group with very many texts is cut into blocks that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.llm.words import FOLDED, mix, signed, word_slices
from verdant.session import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Probability below which a pair is given up.
TOLERANCE = 1e-4
BANDS, BAND_VALUES = 16, 4
SIGNATURE = BANDS * BAND_VALUES
COMPARED_AT_ONCE = 8
# Rows that a task compares with each other, and texts of a group that meet in one block.
BUCKET_ROWS = 20_000
BLOCK_TEXTS = 2_000
BUCKET_BYTES = 16_000_000

_FACTORS = np.random.default_rng(7).integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_agreement(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` that keep a pair.

    With every similarity equally likely beforehand, the chance that a pair with m equal values
    reaches the threshold is that of at most m successes in compared + 1 trials at the threshold.
    """
    n, chance = compared + 1, 0.0
    for m in range(compared + 1):
        chance += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return compared


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string()).fill_null("")
        signatures: list[bytes | None] = [None] * len(texts)
        for words in word_slices(texts, FOLDED):
            doc, shingles = words.shingles(SHINGLE_WORDS)
            if not len(doc):
                continue
            first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            values = np.stack([np.minimum.reduceat((shingles * f) >> np.uint64(32), first) for f in _FACTORS], axis=1).astype(np.uint32)
            for d, row in zip(doc[first].tolist(), values, strict=True):
                signatures[words.first + d] = row.tobytes()
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "digest", "size")), pa.array(signatures, pa.binary())], ["doc_id", "digest", "size", "signature"])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
        keys = np.arange(BANDS, dtype=np.uint64)[None, :]
        for k in range(BAND_VALUES):
            keys = mix(keys ^ values[:, :, k])
        lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), signed(keys.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["text_id", "bands"])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n nodes and links a-b, the smallest node that each one is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _likely_pairs(table: pa.Table) -> pa.Table:
    """Links among the texts of one bucket that agree on a band and are likely similar enough."""
    key, ids = table["key"].to_numpy(), table["text_id"].to_numpy()
    order = np.lexsort((ids, key))
    key, ids = key[order], ids[order]
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)[order]
    needed = [least_agreement(k) for k in range(COMPARED_AT_ONCE, SIGNATURE + 1, COMPARED_AT_ONCE)]
    found, distance, left = [], 1, np.flatnonzero(key[:-1] == key[1:])
    while len(left):
        a, b, equal = left, left + distance, np.zeros(len(left), np.int64)
        for step, least in enumerate(needed):
            part = slice(step * COMPARED_AT_ONCE, (step + 1) * COMPARED_AT_ONCE)
            equal = equal + (signatures[a, part] == signatures[b, part]).sum(axis=1)
            keep = equal >= least
            a, b, equal = a[keep], b[keep], equal[keep]
        found.append(np.stack([a, b]))
        distance += 1
        left = left[left + distance < len(key)]
        left = left[key[left] == key[left + distance]]
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    root = _roots(len(key), a, b)
    linked = np.flatnonzero(root != np.arange(len(key)))
    return pa.table({"a": ids[linked], "b": ids[root[linked]]})


def _compare_exactly(table: pa.Table) -> pa.Table:
    """Exact links within each group of a bucket: every text's number of links and smallest partner by chain."""
    table = table.sort_by([("block", "ascending"), ("text_id", "ascending")])
    block, ids, side = (table[c].to_numpy() for c in ("block", "text_id", "side"))
    docs, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for words in word_slices(table["text"], FOLDED):
        doc, shingles = words.shingles(SHINGLE_WORDS)
        docs.append(doc + words.first)
        hashes.append(shingles)
    docs, hashes = np.concatenate(docs), np.concatenate(hashes)
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1]))
    docs, hashes = docs[new], hashes[new]
    starts = np.searchsorted(docs, np.arange(len(ids) + 1))
    sizes = np.diff(starts)
    roots, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    borders = np.flatnonzero(np.append(np.append(True, block[1:] != block[:-1]), True))
    for low, high in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        values, number = np.unique(hashes[starts[low] : starts[high]], return_inverse=True)
        own, offsets = sizes[low:high], starts[low:high] - starts[low]
        inside, pairs = np.zeros(len(values), np.int64), []
        for k in range(high - low - 1):
            mine = number[offsets[k] : offsets[k] + own[k]]
            inside[mine] = 1
            shared = np.add.reduceat(inside[number[offsets[k + 1] :]], offsets[k + 1 :] - offsets[k + 1])
            inside[mine] = 0
            rest = own[k + 1 :]
            # In a block of two different parts, pairs within one part are counted elsewhere.
            alike = (shared >= THRESHOLD * (own[k] + rest - shared) - 1e-9) & ((side[low + k] != side[low + k + 1 : high]) | (side[low + k] < 0))
            pairs.append(np.stack([np.full(alike.sum(), k), k + 1 + np.flatnonzero(alike)]))
        if pairs:
            a, b = np.concatenate(pairs, axis=1)
            links[low:high] = np.bincount(np.concatenate([a, b]), minlength=high - low)
            roots[low:high] = low + _roots(high - low, a, b)
    linked = np.flatnonzero(links)
    return pa.table({"a": ids[linked], "b": ids[roots[linked]], "links": links[linked]})


def _in_blocks(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Give each row the blocks in which it meets the rest of its group.

    A group of up to BLOCK_TEXTS rows is one block. A larger one is dealt into parts, and each
    two parts meet in a block of their own; side tells the two apart, and is -1 where all pairs count.
    """
    parts = F.ceil(F.col(size) / BLOCK_TEXTS)
    mine = F.pmod(F.xxhash64("text_id"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    rows = rows.withColumn("mine", mine).withColumn("other", other)
    block = F.xxhash64(group, F.least("mine", "other"), F.greatest("mine", "other"))
    return rows.withColumn("block", block).withColumn("side", F.when(F.col("mine") == F.col("other"), -1).otherwise(F.col("mine")).cast("long")).drop("mine", "other")


def join_similar(docs: DataFrame) -> DataFrame:
    """Find the near copies of every document (doc_id, text).

    Two texts are linked if the Jaccard similarity of their sets of five consecutive words
    reaches 0.8, letters A-Z folded. Returns one row per row: doc_id; class_id, the smallest
    doc_id that a chain of links leads to; n_links, how many different texts are linked to this
    one; n_copies, how many documents have exactly this text. Texts of fewer than five words
    count as one shingle; texts without words, NULL among them, are only alike if equal. Rows
    that repeat a doc_id, or have none, are rows of their own.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, digest binary, size long, signature binary"), "sketches")
    distinct = sketches.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n_copies"), F.first("size").alias("size"), F.first("signature").alias("signature"))
    texts = stored(distinct.withColumn("text_id", F.monotonically_increasing_id()), "distinct-texts")
    signed_texts = texts.where("signature is not null").select("text_id", "signature")

    bands = stored(signed_texts.mapInArrow(_band_keys, "text_id long, bands array<long>").select("text_id", F.explode("bands").alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    candidates = stored(_in_blocks(bands.join(shared, "band"), "band", "n").select("text_id", F.col("block").alias("key")), "candidates")
    buckets = 1 + candidates.count() // BUCKET_ROWS
    likely = (
        candidates.join(signed_texts, "text_id")
        .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(_likely_pairs, "a long, b long")
    )
    groups = stored(connected_components(likely), "likely-groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "text_id").join(texts.select("text_id", "digest", "first_doc", "size"), "text_id")
    # Every text travels once for each part that its group is dealt into.
    volume = members.agg(F.sum(F.col("size") * F.ceil(F.col("n") / BLOCK_TEXTS))).first()[0] or 0
    one_copy = docs.drop("size").join(members.withColumnRenamed("digest", "_digest"), (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("first_doc")))
    contents = _in_blocks(one_copy.select("text_id", "component", "n", "text"), "component", "n")
    links = stored(
        contents.select("text_id", "text", "block", "side", F.pmod(F.xxhash64("block"), F.lit(1 + volume // BUCKET_BYTES)).alias("bucket"))
        .dropDuplicates(["block", "text_id"])
        .groupBy("bucket")
        .applyInArrow(_compare_exactly, "a long, b long, links long"),
        "links",
    )
    classes = connected_components(links).withColumnRenamed("node", "text_id")
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("n_links"))
    found = texts.select("digest", "text_id", "first_doc", "n_copies").join(classes, "text_id", "left").join(counts, "text_id", "left")
    first = found.where("component is not null").groupBy("component").agg(F.min("first_doc").alias("class_id"))
    return sketches.select("doc_id", "digest").join(found.join(first, "component", "left"), "digest").select(
        "doc_id", F.coalesce("class_id", "first_doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "n_copies"
    )
