"""Rank documents for search items by scanning their texts, without an index of the documents.

All terms of the items form one Aho-Corasick automaton, in which every term is guarded by a word
border on both sides, so that only whole words match. The automaton passes over each text once,
counts all terms at the same time, and leads from each term to the items that hold it. A first
scan counts in how many documents each term stands, a second one scores. Only these counts and
the best documents of each task are moved.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.words import FOLDED

BEST = 10
# Item text whose automaton a task holds in memory; more items take more scans.
SCAN_BYTES = 2_000_000
# Scores that a task works out at once: documents times items.
SCORES_AT_ONCE = 2_000_000

# Scores are whole numbers. A document's length, in percent of the mean, counts for LENGTH_SHARE.
LENGTH_SHARE = 90
SCALE = 1_000_000_000

# Text as the automaton reads it: terms in lower case, a space for every other character.
_PLAIN = bytes(c if inside else 32 for c, inside in zip(bytes(range(256)).lower(), FOLDED.in_word, strict=True))


def _plain(text: str | None) -> bytes:
    return (text or "").encode().translate(_PLAIN)


@dataclass
class ItemTerms:
    """The terms of some items, each given by its texts. Tasks receive the texts and build the rest."""

    texts: list[list[str]]

    def __getstate__(self) -> dict:
        return {"texts": self.texts}

    @cached_property
    def items(self) -> dict[bytes, np.ndarray]:
        """Every term in a fixed order, and the items that hold it."""
        owners: dict[bytes, list[int]] = {}
        for item, parts in enumerate(self.texts):
            for term in {term for part in parts for term in _plain(part).split()}:
                owners.setdefault(term, []).append(item)
        return {term: np.array(owners[term]) for term in sorted(owners)}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the number of every term; it reads UTF-8 bytes, each as one character."""
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.items):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found

    def count(self, plain: bytes) -> Counter[int]:
        """How often each term stands in a text. Neighbouring terms share the border between them."""
        return Counter(map(itemgetter(1), self.automaton.iter(f" {plain.decode('latin-1')} "))) if self.items else Counter()


def _statistics(docs: DataFrame, terms: ItemTerms) -> tuple[int, int, list[int]]:
    """How many documents have terms, how many terms they have, and in how many each item term stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                plain = _plain(text.as_py())
                size = len(plain.split())
                n_docs, n_terms = n_docs + (size > 0), n_terms + size
                found.update(terms.count(plain).keys())
        # The totals go under numbers that no term has.
        rows = {**found, -1: n_docs, -2: n_terms}
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), pa.array(list(rows.values()), pa.int64())], ["term", "n"])

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r.term: r.n for r in counts.collect()}
    return totals.get(-1, 0), totals.get(-2, 0), [totals.get(k, 0) for k in range(len(terms.items))]


def _candidates(docs: DataFrame, items: list, best: int) -> DataFrame:
    """The documents of each task that may be among the best of an item: item_id, doc_id, score."""
    terms, names = ItemTerms([row.texts for row in items]), [row.item_id for row in items]
    n_docs, n_terms, frequencies = _statistics(docs, terms)
    weights = [floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in frequencies]

    def scores(texts: pa.Array) -> np.ndarray:
        """One row for each text, one column for each item."""
        found, owners = np.zeros((len(texts), len(names)), np.int64), list(terms.items.values())
        for row, text in zip(found, texts, strict=True):
            plain = _plain(text.as_py())
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * len(plain.split()) * n_docs // max(1, n_terms)
            for term, n in terms.count(plain).items():
                row[owners[term]] += weights[term] * (SCALE * n // (1000 * n + 8 * length))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A document below the best ones that its task has seen so far is not among the best of all.
        seen = np.ones((best, len(names)), np.int64)
        step = max(1, SCORES_AT_ONCE // max(1, len(names)))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                part = part.take(pc.sort_indices(part.column(0)))
                found = scores(part.column(1))
                order = np.argsort(-found, axis=0, kind="stable")[:best]
                top = np.take_along_axis(found, order, axis=0)
                place, item = np.nonzero(top >= seen[-1])
                seen = -np.sort(-np.concatenate([seen, top]), axis=0)[:best]
                columns = [pa.array([names[k] for k in item], pa.string()), part.column(0).take(pa.array(order[place, item])), pa.array(top[place, item])]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "item_id string, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for every item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, whatever the case of A-Z. Rare
    terms weigh more, and terms of long documents less. Equal scores rank by ascending doc_id,
    NULL last; rows that repeat a doc_id rank as rows of their own. Rows that repeat an item_id
    make up one item. Only documents that score above 0 are listed, so an item without terms, or
    whose terms stand nowhere, has no rows. Other columns are ignored.
    """
    whole = items.groupBy(F.col("item_id").cast("string").alias("item_id")).agg(F.collect_set("text").alias("texts"), F.sum(F.octet_length("text")).alias("size"))
    scans = 1 + (whole.agg(F.sum("size")).first()[0] or 0) // SCAN_BYTES
    blocks = [whole.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == k).drop("size").collect() for k in range(scans)]
    found = reduce(DataFrame.unionAll, [_candidates(docs, block, best) for block in blocks])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")
