"""Language identification with a string kernel.

Two texts are as alike as the share of byte runs of one to three letters that both contain
(the blended spectrum kernel on presence). A few labelled texts serve as landmarks: the Nystroem
method expresses every text by its likeness to them, and kernel ridge regression learns one
language against the rest. Whole batches are scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.sampling import per_label_sample
from verdant.llm.words import mix, text_slices

RUNS = (1, 2, 3)
# Runs are told apart by a hash of so many bits.
BITS = 12
EXAMPLES_PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 48
RIDGE = 1e-3
UNDETERMINED = "und"
# A long text holds nearly every run, so it is judged in pieces of about so many bytes.
PIECE_BYTES = 8_000

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_SLOT = (mix(np.arange(1 << 16, dtype=np.uint64)) >> np.uint64(40)).astype(np.uint32)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every text, which slots its runs of bytes fall into."""
    n, size = len(offsets) - 1, 1 << BITS
    there = np.zeros(n * size, bool)
    codes = _LOWER[data]
    row = np.repeat(np.arange(n, dtype=np.int64) << BITS, np.diff(offsets))
    code = codes
    for length in RUNS:
        if length > 1:
            # A run of three bytes is hashed through the slot of its first two.
            code = (_SLOT[code[:-1] & 0xFFFF] << 8 | codes[length - 1 :]) & 0xFFFF if length > 2 else code[:-1] << 8 | codes[1:]
        if not len(code):
            break
        start = row[: len(code)]
        slot = start + ((_SLOT[code] + np.uint32(length * 1_000_003)) & (size - 1))
        there[slot if length == 1 else slot[start == row[length - 1 :]]] = True
    return there.reshape(n, size)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum((_LOWER[data] >= 97) & (_LOWER[data] <= 122))])
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for d in np.flatnonzero(~found):
        found[d] = any(c.isalpha() for c in data[offsets[d] : offsets[d + 1]].tobytes().decode())
    return found


def in_pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut long texts into equal pieces: the offsets of all pieces, and the number of each text's first one."""
    sizes = np.diff(offsets)
    n = np.maximum(1, -(-sizes // PIECE_BYTES))
    first = np.cumsum(n) - n
    text = np.repeat(np.arange(len(sizes)), n)
    within = np.arange(n.sum()) - first[text]
    return np.append(offsets[text] + within * sizes[text] // n[text], offsets[-1]), first


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # presence of the landmarks, one column each
    sizes: np.ndarray
    weights: np.ndarray  # from likeness to the landmarks to a value for each language

    def scores(self, there: np.ndarray) -> np.ndarray:
        return _likeness(there, self.landmarks, self.sizes) @ self.weights

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add lang_pred and score (0 to 1) to every row (doc_id, text).

        Texts that are NULL or hold no letter get ``und`` and 0, and so does every text if the
        model has seen no labelled one.
        """
        languages = np.array([*self.languages, UNDETERMINED], object)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best, score = np.full(batch.num_rows, len(self.languages)), np.zeros(batch.num_rows)
                for first, data, offsets in text_slices(batch.column(1)):
                    known = np.flatnonzero(_has_letter(data, offsets)) if self.languages else []
                    if len(known):
                        pieces, start = in_pieces(offsets)
                        values = np.add.reduceat(np.clip(self.scores(presence(data, pieces)), 1e-6, None), start)[known]
                        best[first + known] = values.argmax(axis=1)
                        score[first + known] = values.max(axis=1) / values.sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def _likeness(there: np.ndarray, landmarks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    there = there.astype(np.float32)
    return there @ landmarks / np.sqrt(np.maximum(there.sum(axis=1), 1)[:, None] * sizes[None, :])


def fit_language_model(labelled: DataFrame, language: Column) -> LanguageModel:
    """Learn from texts and their languages; rows without either are left out.

    At most EXAMPLES_PER_LANGUAGE texts of each language are used, and of those only which runs
    they contain reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                rows = [row.tobytes() for row in np.packbits(presence(data, offsets), axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1).slice(first, len(rows))], ["runs", "label"])

    rows = per_label_sample(labelled, language, EXAMPLES_PER_LANGUAGE).mapInArrow(run, "runs binary, label string").collect()
    rows.sort(key=lambda r: (r.label, bytes(r.runs)))
    languages = sorted({r.label for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), np.zeros((0, 0)))
    there = np.unpackbits(np.frombuffer(b"".join(r.runs for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    labels = np.array([languages.index(r.label) for r in rows])
    chosen = np.concatenate([np.flatnonzero(labels == k)[:: max(1, (labels == k).sum() // LANDMARKS_PER_LANGUAGE)][:LANDMARKS_PER_LANGUAGE] for k in range(len(languages))])
    landmarks = there[chosen].T.astype(np.float32)
    sizes = np.maximum(landmarks.sum(axis=0), 1)
    values, vectors = np.linalg.eigh(_likeness(there[chosen], landmarks, sizes).astype(np.float64))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    features = _likeness(there, landmarks, sizes) @ to_features
    # Every language weighs the same, however many examples it has.
    weight = (1 / np.bincount(labels))[labels][:, None]
    target = np.eye(len(languages))[labels]
    ridge = np.linalg.solve(features.T @ (weight * features) + RIDGE * np.eye(keep.sum()), features.T @ (weight * target))
    return LanguageModel(languages, landmarks, sizes, (to_features @ ridge).astype(np.float32))
