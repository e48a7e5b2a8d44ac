"""Find benchmark passages in training documents with a positional inverted index.

The index is cut into segments. Each holds some two million consecutive words: which documents
they belong to, and for every distinct word the sorted list of places where it stands. A phrase
is found by taking the places of its rarest word and keeping those at which each further word,
next rarest first, stands at its own distance. Segments are searched where they lie: no posting
is shuffled, and a very frequent word or a very large source only makes more segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.words import FOLDED, word_slices
from verdant.session import stored

SEGMENT_WORDS = 2_000_000
# Benchmark text that one search pass holds in memory; a larger benchmark takes more passes.
PASS_BYTES = 2_000_000
WINDOW_WORDS = 13
# A document is contaminated if at least one word in so many is part of a benchmark passage.
WORDS_PER_HIT = 20

INDEX_SCHEMA = "segment long, doc_ids array<long>, doc_words array<int>, terms binary, term_ends binary, places binary"
MATCH_SCHEMA = "segment long, doc int, item_id string, first_word long, end_word long"


def index_documents(docs: DataFrame) -> DataFrame:
    """Build and store the positional index of ``docs`` (doc_id, text).

    NULL and wordless texts are indexed with no words. Rows that repeat a doc_id stay rows of
    their own. Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, hashes, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            words = np.concatenate(hashes)
            order = np.argsort(words, kind="stable").astype(np.int32)
            words = words[order]
            last = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if len(words) else order
            columns = [
                pa.array([number]),
                pa.ListArray.from_arrays(pa.array([0, sum(map(len, ids))], pa.int32()), pa.concat_arrays(ids)),
                pa.array([np.concatenate(sizes).astype(np.int32)], pa.list_(pa.int32())),
                *(pa.array([x.tobytes()], pa.binary()) for x in (words[last], (last + 1).astype(np.int32), order)),
            ]
            return pa.RecordBatch.from_arrays(columns, ["segment", "doc_ids", "doc_words", "terms", "term_ends", "places"])

        for batch in batches:
            doc_ids = batch.column(0).cast(pa.int64())
            for words in word_slices(batch.column(1), FOLDED):
                ids.append(doc_ids.slice(words.first, words.n_docs))
                sizes.append(np.diff(words.offsets))
                hashes.append(words.hash)
                size += len(words.hash)
                if size >= SEGMENT_WORDS:
                    yield segment()
                    number, ids, sizes, hashes, size = number + 1, [], [], [], 0
        if ids:
            yield segment()

    return stored(docs.select("doc_id", "text").mapInArrow(build, INDEX_SCHEMA), "positional-index")


class Segment:
    """One segment of the index, ready for searches."""

    def __init__(self, doc_ends: np.ndarray, terms: bytes, term_ends: bytes, places: bytes) -> None:
        self.doc_ends = doc_ends
        self.terms = np.frombuffer(terms, np.uint64)
        self.ends = np.concatenate([[0], np.frombuffer(term_ends, np.int32)])
        self.places = np.frombuffer(places, np.int32)

    def postings(self, word: int) -> np.ndarray:
        """The places of a word, given by its rank among the segment's words."""
        return self.places[self.ends[word] : self.ends[word + 1]]

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """Each word's rank in the segment, or -1 if it isn't there."""
        if not len(self.terms):
            return np.full(len(words), -1)
        rank = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[rank] == words, rank, -1)

    def _in_one_doc(self, starts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_ends, starts, "right") == np.searchsorted(self.doc_ends, lasts, "right")

    def phrase(self, ranks: np.ndarray) -> np.ndarray:
        """Starts of the exact phrase made of these words."""
        by_rarity = np.argsort(self.ends[ranks + 1] - self.ends[ranks], kind="stable")
        starts = self.postings(ranks[by_rarity[0]]) - by_rarity[0]
        for k in by_rarity[1:]:
            if not len(starts):
                return starts
            there = self.postings(ranks[k])
            at = np.minimum(np.searchsorted(there, starts + k), len(there) - 1)
            starts = starts[there[at] == starts + k]
        return starts[self._in_one_doc(starts, starts + len(ranks) - 1)]

    def near(self, ranks: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of places with these words in order and at most ``slop`` others between them."""
        starts = last = self.postings(ranks[0])
        for rank in ranks[1:]:
            there = self.postings(rank)
            at = np.searchsorted(there, last, "right")
            starts, at = starts[at < len(there)], at[at < len(there)]
            last = there[at]
        keep = (last - starts < len(ranks) + slop) & self._in_one_doc(starts, last)
        return starts[keep], last[keep] + 1


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Find every passage of ``items`` (item_id, text) in an index.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one. With
    ``slop`` it may have that many other words in between. Returns one row per item and merged
    span of words: segment, doc (its number in the segment), item_id, first_word, end_word.
    Items without words match nothing.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    found = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        hits = index.select("segment", "doc_words", "terms", "term_ends", "places").mapInArrow(_searcher(block, window, slop), MATCH_SCHEMA)
        found = hits if found is None else found.unionAll(hits)
    return found


def _phrases(texts: list[str], window: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All distinct words of the items, and their passages grouped by length: item numbers, and rows of word numbers."""
    items, passages = [], []
    for words in word_slices(pa.array(texts, pa.string()), FOLDED):
        at, _ = words.grams(window)
        items.append(words.first + words.doc[at])
        passages.append(words.hash[at[:, None] + np.arange(window)])
        for d in np.flatnonzero((np.diff(words.offsets) > 0) & (np.diff(words.offsets) < window)):
            items.append(np.array([words.first + d]))
            passages.append(words.hash[words.offsets[d] : words.offsets[d + 1]][None, :])
    vocabulary = np.unique(np.concatenate([p.ravel() for p in passages])) if passages else np.zeros(0, np.uint64)
    return vocabulary, [(item, np.searchsorted(vocabulary, rows)) for item, rows in zip(items, passages, strict=True)]


def _searcher(items: list, window: int, slop: int):
    texts, names = [row.text for row in items], [row.item_id for row in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, phrases = _phrases(texts, window)
        for batch in batches:
            for number, doc_words, terms, term_ends, places in zip(*batch.columns, strict=True):
                doc_ends = np.cumsum(doc_words.values.to_numpy())
                segment = Segment(doc_ends, *(x.as_buffer() for x in (terms, term_ends, places)))
                ranks = segment.ranks(vocabulary)
                spans: dict[int, list] = {}
                for owners, passages in phrases:
                    found = ranks[passages]
                    for k in np.flatnonzero((found >= 0).all(axis=1)):
                        here = found[k]
                        starts, ends = segment.near(here, slop) if slop else ((s := segment.phrase(here)), s + len(here))
                        if len(starts):
                            spans.setdefault(int(owners[k]), []).append((starts, ends))
                for item, parts in spans.items():
                    starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
                    doc = np.searchsorted(doc_ends, starts, "right")
                    base = np.concatenate([[0], doc_ends])
                    # Spans of two neighbouring documents may touch: a gap between documents keeps them apart.
                    starts, ends = _merged(starts + doc, ends + doc)
                    doc = np.searchsorted(doc_ends + np.arange(1, len(doc_ends) + 1), starts, "right")
                    shift = base[doc] + doc
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(doc), number.as_py())),
                            pa.array(doc.astype(np.int32)),
                            pa.array([names[item]] * len(doc), pa.string()),
                            pa.array((starts - shift).astype(np.int64)),
                            pa.array((ends - shift).astype(np.int64)),
                        ],
                        ["segment", "doc", "item_id", "first_word", "end_word"],
                    )

    return search


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Tell how much of every document stands in a benchmark.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside any passage),
    items (sorted ids of the items found), contaminated. Documents without words, an empty
    benchmark and items without words or id give no items; an item without an id still
    marks words.
    """
    index = index_documents(docs)
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first_word", "end_word"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda at, span: F.struct(
            (at.n + F.greatest(F.lit(0), span.end_word - F.greatest(at.reach, span.first_word))).alias("n"),
            F.greatest(at.reach, span.end_word).alias("reach"),
        ),
    )
    hits = find_passages(index, items, window).groupBy("segment", "doc").agg(covered.n.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "row")).select(
        "segment", "doc", F.col("row.doc_ids").alias("doc_id"), F.col("row.doc_words").cast("long").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hits, ["segment", "doc"], "left").select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"),
    )
