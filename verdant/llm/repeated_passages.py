"""Remove long passages that an earlier document already holds.

Every run of WINDOW_WORDS consecutive words is a window. The rarest-looking short run of words
inside a window, the one with the smallest hash, is its minimiser; neighbouring windows mostly
share it, so they travel together, as one packed string, to the bucket of that minimiser. Equal
windows have equal minimisers and meet in one bucket, where sorting brings them together.

Only minimisers that stand in two documents or more can lead to a repeated window, so a first
light pass over the hashes finds those, and only their strings are sent. A minimiser that
stands in very many places would overfill its bucket: its windows are sent one by one under
their own fingerprint and reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.words import SPACED, Words, mix, signed, word_slices
from verdant.session import stored

WINDOW_WORDS = 50
MINIMISER_WORDS = 8
# Strings a bucket is meant to hold, and the places from which a minimiser is frequent.
BUCKET_STRINGS = 20_000
FREQUENT = 2_000
# Parts into which the documents of a frequent window are dealt.
SALTS = 16

SPAN = "doc_id long, first_word long, end_word long"


def _minimisers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the slice's windows, and the place of each window's minimiser among the short runs."""
    short = min(MINIMISER_WORDS, window)
    at, _ = words.grams(window)
    if not len(at):
        return at, at
    # All short runs, borders between texts included: no window reaches over a border.
    hashes = mix(sum(np.roll(words.hash, -k) * np.uint64(2 * k * k + 1) for k in range(short)))
    # The smallest of each window - short + 1 neighbours, by doubling the stretch it covers.
    least, covered, width = np.arange(len(hashes)), 1, window - short + 1
    while covered < width:
        step = min(covered, width - covered)
        other = np.append(least[step:], least[-step:])
        least = np.where(hashes[other] < hashes[least], other, least)
        covered += step
    return at, least[at]


def _runs(at: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of consecutive windows with one minimiser."""
    new = np.append(True, (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)) if len(at) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1] if len(first) else first


def _short_hashes(words: Words, place: np.ndarray, window: int) -> np.ndarray:
    short = min(MINIMISER_WORDS, window)
    return mix(sum(words.hash[np.minimum(place + k, len(words.hash) - 1)] * np.uint64(2 * k * k + 1) for k in range(short)))


def _list_minimisers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for words in word_slices(batch.column(1), SPACED):
                at, place = _minimisers(words, window)
                first, _ = _runs(at, place)
                key = _short_hashes(words, place[np.searchsorted(at, first)], window)
                pairs = np.unique(np.stack([words.doc[first].astype(np.uint64), key]), axis=1) if len(first) else np.zeros((2, 0), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(pairs[1])), ids.take(pa.array(words.first + pairs[0].astype(np.int64)))], ["minimiser", "doc_id"]
                )

    return run


def _pack_strings(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted, frequent = batch.column(0).cast(pa.int64()), batch.column(2), batch.column(3)
            for words in word_slices(batch.column(1), SPACED):
                at, place = _minimisers(words, window)
                first, last = _runs(at, place)
                if not len(first):
                    continue
                key = signed(_short_hashes(words, place[np.searchsorted(at, first)], window))
                doc = words.doc[first]
                kind = np.zeros(len(first), np.int8)
                for d in np.unique(doc):
                    own = slice(*np.searchsorted(doc, [d, d + 1]))
                    for value, column in ((1, wanted), (2, frequent)):
                        kind[own][np.isin(key[own], column[words.first + int(d)].values.to_numpy())] = value
                pick = np.flatnonzero(kind == 1)
                if len(pick):
                    text, start, end = words.data.tobytes(), words.start[first[pick]], words.end[last[pick] + window - 1]
                    yield _strings(key[pick], ids, words, first[pick], [text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], None)
                # Windows of frequent minimisers, one by one: two hashes of 64 bits stand for their words.
                pick = np.flatnonzero(kind == 2)
                if len(pick):
                    alone = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[pick], last[pick], strict=True)])
                    starts, one = words.grams(window)
                    spread = mix(words.hash ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                    _, two = Words(0, words.data, words.start, words.end, words.doc, spread, words.offsets).grams(window)
                    row = np.searchsorted(starts, alone)
                    yield _strings(signed(one[row]), ids, words, alone, [None] * len(alone), signed(two[row]))

    return run


def _strings(key: np.ndarray, ids: pa.Array, words: Words, at: np.ndarray, packed: list, check: np.ndarray | None) -> pa.RecordBatch:
    doc = words.doc[at]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key),
            ids.take(pa.array(words.first + doc)),
            pa.array((at - words.offsets[doc]).astype(np.int64)),
            pa.array(packed, pa.binary()),
            pa.array(check) if check is not None else pa.nulls(len(at), pa.int64()),
        ],
        ["key", "doc_id", "word", "packed", "check"],
    )


def _sort_bucket(window: int):
    """Spans of a bucket's windows whose words also start in a document with a smaller id."""

    def run(table: pa.Table) -> pa.Table:
        ids, word = table["doc_id"].to_numpy(), table["word"].to_numpy()
        packed = table["packed"].combine_chunks().cast(pa.large_binary())
        # The bytes are whole words of valid UTF-8.
        texts = pa.Array.from_buffers(pa.large_string(), len(packed), packed.buffers(), 0, packed.offset)
        hashes, docs, places = [], [], []
        for words in word_slices(texts, SPACED):
            at, window_hash = words.grams(window)
            row = words.first + words.doc[at]
            hashes.append(window_hash)
            docs.append(ids[row])
            places.append(word[row] + at - words.offsets[words.doc[at]])
        hashes, docs, places = (np.concatenate(x) for x in (hashes, docs, places))
        order = np.lexsort((docs, hashes))
        hashes, docs, places = hashes[order], docs[order], places[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        later = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1]
        docs, places = docs[later], places[later]
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        # Windows that overlap or touch become one span.
        new = np.append(True, (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + window)) if len(docs) else np.zeros(0, bool)
        return pa.table({"doc_id": docs[new], "first_word": places[new], "end_word": places[np.append(new[1:], True)] + window if len(docs) else places})

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Spans of words (doc_id, first_word, end_word) whose windows also start in a smaller doc_id.

    Spans may overlap. Documents shorter than a window, and repeats within one document, have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    places = stored(docs.mapInArrow(_list_minimisers(window), "minimiser long, doc_id long"), "minimisers")
    shared = stored(
        places.groupBy("minimiser").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("minimiser", "n"),
        "shared-minimisers",
    )
    frequent = F.col("n") > FREQUENT
    wanted = (
        places.join(shared, "minimiser")
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(~frequent, F.col("minimiser"))).alias("wanted"), F.collect_set(F.when(frequent, F.col("minimiser"))).alias("frequent"))
    )
    strings = stored(
        docs.join(wanted, "doc_id").select("doc_id", "text", "wanted", "frequent").mapInArrow(_pack_strings(window), "key long, doc_id long, word long, packed binary, check long"),
        "packed-windows",
    )
    packed, alone = strings.where("packed is not null"), strings.where("packed is null").select("key", "check", "doc_id", "word")
    buckets = 1 + packed.count() // BUCKET_STRINGS
    in_buckets = packed.select(F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"), "doc_id", "word", "packed").groupBy("bucket").applyInArrow(_sort_bucket(window), SPAN)
    first = stored(alone.groupBy("key", "check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high"), "frequent-windows")
    # A passage that very many documents share is spread over several tasks.
    salted = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    one_by_one = alone.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(salted, ["key", "check", "salt"]).where("doc_id > low").select("doc_id", F.col("word").alias("first_word"), (F.col("word") + window).alias("end_word"))
    return in_buckets.unionByName(one_by_one)


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept, removed, total = batch.column(2), [], [], []
        for words in word_slices(batch.column(1), SPACED):
            for d in range(words.n_docs):
                low, high = words.offsets[d : d + 2]
                gone = np.zeros(high - low + 1, np.int64)
                own = spans[words.first + d]
                if own.is_valid and len(own):
                    np.add.at(gone, own.values.field("first_word").to_numpy(), 1)
                    np.add.at(gone, own.values.field("end_word").to_numpy(), -1)
                stay = np.flatnonzero(np.cumsum(gone)[:-1] == 0) + low
                text = words.data
                kept.append(b" ".join([text[a:b].tobytes() for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)]).decode())
                total.append(high - low)
                removed.append(high - low - len(stay))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"]
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that lies in a window which a document with a smaller doc_id holds too.

    Words are what stands between ASCII white space. Returns doc_id, n_words, n_removed and the
    text that is left, its words joined by single spaces. NULL texts have no words. Windows are
    judged on the input, not on what is left. Rows that repeat a doc_id are judged as one
    document's; rows without a doc_id lose nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_keep_rest, "doc_id long, n_words long, n_removed long, text string")
