"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over telling terms: words, and
word beginnings of a few letters, that are significantly more frequent in toxic examples. The
examples lie in an inverted index whose postings are cut into blocks with the largest weight of
each, so that blocks that cannot hold a nearer example are skipped without changing the result.
The nearest ones vote, weighted by how near they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.sampling import per_label_sample
from verdant.llm.words import _BYTES, FOLDED, Words, _span_sums, mix, signed, word_slices
from verdant.session import stored

EXAMPLES_PER_LABEL = 5_000
BEGINNINGS = (4, 5, 6)
# Terms kept, and the significance (standard deviations) that a term needs.
TERMS = 4_000
SIGNIFICANCE = 6.0
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 8
# Weight of the general share of toxic texts in a vote, in neighbours.
PRIOR_WEIGHT = 3.0


def terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every word and word beginning."""
    values = FOLDED.value[words.data]
    docs, hashes = [words.doc], [words.hash]
    for n in BEGINNINGS:
        long = np.flatnonzero(words.end - words.start > n)
        docs.append(words.doc[long])
        hashes.append(mix(_span_sums(values, words.start[long], words.start[long] + n, _BYTES) + np.uint64(n << 32)))
    return np.concatenate(docs), np.concatenate(hashes)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for words in word_slices(batch.column(0), FOLDED):
            docs, hashes = terms(words)
            order = np.lexsort((docs, hashes))
            docs, hashes = docs[order], hashes[order]
            new = np.append(True, (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])) if len(docs) else np.zeros(0, bool)
            found, number = np.unique(hashes[new], return_inverse=True)
            bad = np.bincount(number, toxic[words.first + docs[new]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(bad), pa.array(np.bincount(number, minlength=len(found)) - bad)], ["term", "toxic", "clean"])


def _vectors(words: Words, vocabulary: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of a slice of texts, as (text, term, weight) in order of the texts."""
    docs, hashes = terms(words)
    term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[term] == hashes
    pairs, counts = np.unique(docs[known] * len(vocabulary) + term[known], return_counts=True)
    doc, term = pairs // len(vocabulary), pairs % len(vocabulary)
    weight = (1 + np.log(counts)) * idf[term]
    norm = np.sqrt(np.bincount(doc, weight**2, words.n_docs))
    return doc, term, weight / norm[doc]


@dataclass(frozen=True)
class ExampleIndex:
    """Labelled examples by term, in blocks of BLOCK examples."""

    vocabulary: np.ndarray
    idf: np.ndarray
    doc_ids: list[int | None]
    toxic: np.ndarray
    vote: np.ndarray  # how many labelled texts each example stands for
    cuts: np.ndarray  # postings of term t in block b: cuts[t, b]:cuts[t, b + 1]
    examples: np.ndarray
    weights: np.ndarray
    largest: np.ndarray  # of each term in each block
    base_rate: float  # of toxic texts among those without telling terms

    def cosines(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The cosine to every example of the given blocks; 0 for all others."""
        low, high = (self.cuts[term[:, None], (blocks + k)[None, :]].ravel() for k in (0, 1))
        n = high - low
        posting = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.examples[posting], np.repeat(np.repeat(weight, len(blocks)), n) * self.weights[posting], len(self.toxic))

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest examples and their cosines; ties go to the smaller number.

        The most promising blocks come first; of the rest, only those are read whose largest
        weights allow an example nearer than the k-th found there.
        """
        bounds = weight @ self.largest[term]
        order = np.argsort(-bounds, kind="stable")
        found = self.cosines(term, weight, order[:FIRST_BLOCKS])
        least = np.partition(found, -k)[-k] if len(found) > k else 0.0
        rest = order[FIRST_BLOCKS:]
        rest = rest[bounds[rest] >= max(least - 1e-9, 1e-12)]
        if len(rest):
            found += self.cosines(term, weight, rest)
        near = np.flatnonzero(found)
        near = near[np.lexsort((near, -np.round(found[near], 12)))[:k]]
        return near, found[near]

    def score(self, cosines: np.ndarray, best: np.ndarray) -> float:
        votes = cosines**2 * self.vote[best]
        votes *= (cosines**2).sum() / max(votes.sum(), 1e-12)
        return float(((votes * self.toxic[best]).sum() + PRIOR_WEIGHT * self.base_rate) / (votes.sum() + PRIOR_WEIGHT))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Score every row (doc_id, text): doc_id, score (0 to 1) and evidence.

        The evidence lists the doc_ids of the nearest examples. Texts without telling terms, empty and
        NULL ones among them, get the share of toxic texts among such examples and no evidence.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores, evidence = np.full(batch.num_rows, self.base_rate), [[] for _ in range(batch.num_rows)]
                for words in word_slices(batch.column(1), FOLDED) if len(self.vocabulary) else ():
                    doc, term, weight = _vectors(words, self.vocabulary, self.idf)
                    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else []
                    for low, high in zip(first, np.append(first[1:], len(doc)) if len(doc) else [], strict=True):
                        best, cosines = self.nearest(term[low:high], weight[low:high])
                        if len(best):
                            scores[words.first + doc[low]] = self.score(cosines, best)
                            evidence[words.first + doc[low]] = [self.doc_ids[k] for k in best]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double, evidence array<long>")


def fit_examples(labelled: DataFrame, toxic: Column, totals: dict[int, int] | None = None) -> ExampleIndex:
    """Index labelled texts (text, and a label that is 1 if toxic, else 0); unlabelled rows are left out.

    At most EXAMPLES_PER_LABEL texts of each label are used, weighted by how many there are. If
    ``labelled`` is itself a sample, ``totals`` tells how many texts each label has in all.
    """
    examples = stored(per_label_sample(labelled, toxic.cast("int"), EXAMPLES_PER_LABEL), "toxicity-examples")
    totals = totals or {r.label: r["count"] for r in labelled.where("text is not null").groupBy(toxic.cast("int").alias("label")).count().collect() if r.label is not None}
    sampled = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    n_bad, n_good = sampled.get(1, 0), sampled.get(0, 0)
    counts = examples.mapInArrow(_count_terms, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = n_bad / max(1, n_bad + n_good)
    n = F.col("toxic") + F.col("clean")
    excess = (F.col("toxic") - n * share) / F.sqrt(n * max(share * (1 - share), 1e-9))
    # A term must also make a toxic text likelier than not, counting all texts it stands for.
    odds = F.col("toxic") * (totals.get(1, 0) / max(1, n_bad)) > (F.col("clean") + 0.5) * (totals.get(0, 0) / max(1, n_good))
    chosen = counts.where((excess >= SIGNIFICANCE * F.sqrt(F.lit(1 - share))) & odds).orderBy(excess.desc(), "term").limit(TERMS).collect()
    chosen.sort(key=lambda r: r.term & (2**64 - 1))
    vocabulary = np.array([r.term for r in chosen], np.int64).view(np.uint64)
    idf = np.log((1 + n_bad + n_good) / np.array([1 + r.toxic + r.clean for r in chosen], float)) if chosen else np.zeros(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(0), FOLDED):
                doc, term, weight = _vectors(words, vocabulary, idf)
                starts = np.searchsorted(doc, np.arange(words.n_docs + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(starts, pa.array(x)) for x in (term, weight)]
                own = [batch.column(c).slice(words.first, words.n_docs) for c in ("label", "doc_id")]
                yield pa.RecordBatch.from_arrays([*own, *lists], ["label", "doc_id", "terms", "weights"])

    rows = examples.mapInArrow(run, "label int, doc_id long, terms array<long>, weights array<double>").collect() if chosen else []
    scale = {label: totals.get(label, 0) / sampled[label] for label in sampled}
    silent = [sum(scale[r.label] for r in rows if not r.terms and r.label == label) for label in (0, 1)]
    base_rate = (silent[1] + 0.1) / (sum(silent) + 1) if rows else totals.get(1, 0) / max(1, sum(totals.values()))
    rows = sorted((r for r in rows if r.terms), key=lambda r: (r.terms, r.weights, r.label))  # like examples share blocks
    term = np.array([t for r in rows for t in r.terms], np.int64)
    weight = np.array([w for r in rows for w in r.weights])
    example = np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows])
    order = np.lexsort((example, term))
    blocks = len(rows) // BLOCK + 1
    cuts = np.searchsorted(term[order] * blocks + example[order] // BLOCK, np.arange(len(vocabulary) * blocks + 1))
    cuts = cuts[np.arange(len(vocabulary))[:, None] * blocks + np.arange(blocks + 1)[None, :]]
    largest = np.zeros((len(vocabulary), blocks))
    np.maximum.at(largest, (term, example // BLOCK), weight)
    return ExampleIndex(
        vocabulary, idf, [r.doc_id for r in rows], np.array([r.label for r in rows], float), np.array([scale[r.label] for r in rows], float),
        cuts, example[order], weight[order], largest, base_rate,
    )
