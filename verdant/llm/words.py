"""Words and word n-grams of whole Arrow batches, as numpy arrays of 64-bit hashes.

Text is never split into Python strings: word borders come from a lookup table over the
UTF-8 bytes, and the hash of every word, or of every run of n words, is a difference of two
running sums. All results are exact functions of the words, so equal words have equal hashes
in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the arrays of a task.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value each adds to a word's hash."""

    in_word: np.ndarray
    value: np.ndarray


def _alphabet(in_word: np.ndarray, fold_case: bool) -> Alphabet:
    value = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
    return Alphabet(in_word, value[_LOWER] if fold_case else value)


_codes = np.arange(256)
# Letters, digits and everything beyond ASCII, without regard to the case of A-Z.
FOLDED = _alphabet(
    ((_codes >= 48) & (_codes < 58)) | ((_codes >= 65) & (_codes < 91)) | ((_codes >= 97) & (_codes < 123)) | (_codes >= 128),
    fold_case=True,
)
# Everything between ASCII white space, as it stands.
SPACED = _alphabet(~((_codes == 32) | ((_codes >= 9) & (_codes <= 13))), fold_case=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def until(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up))
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)])) for x in (self.base, self.inverse)
            )
        return self.up, self.down


_BYTES, _WORDS = _Powers(_BASE), _Powers(_WORD_BASE)


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Position-dependent sums of ``values[start:end]``, the same wherever a span stands."""
    up, down = powers.until(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class Words:
    """The words of a slice of texts. Word i stands at data[start[i]:end[i]] of text doc[i]."""

    first: int  # index of the slice's first text in its batch
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray  # counted from `first`
    hash: np.ndarray
    offsets: np.ndarray  # the words of text d are offsets[d]:offsets[d + 1]

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``n`` words that lie in one text, and the hashes of the runs."""
        at = np.arange(max(0, len(self.hash) - n + 1))
        at = at[self.doc[at] == self.doc[at + n - 1]] if len(at) else at
        return at, mix(_span_sums(self.hash, at, at + n, _WORDS))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the hash of every run of ``n`` words; of all words where a text has fewer."""
        at, hashes = self.grams(n)
        counts = np.diff(self.offsets)
        short = np.flatnonzero((counts > 0) & (counts < n))
        whole = mix(_span_sums(self.hash, self.offsets[short], self.offsets[short + 1], _WORDS) + counts[short].astype(np.uint64))
        docs = np.concatenate([self.doc[at], short])
        order = np.argsort(docs, kind="stable")
        return docs[order], np.concatenate([hashes, whole])[order]


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, UTF-8 bytes, offsets) for slices of whole texts; NULL is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_slices(texts: pa.Array | pa.ChunkedArray, alphabet: Alphabet, max_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Yield the words of every text, in slices of whole texts."""
    for first, data, offsets in text_slices(texts, max_bytes):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = alphabet.in_word[data]
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        sums = _span_sums(alphabet.value[data], start, end, _BYTES)
        counts = np.searchsorted(start, offsets)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(counts))
        yield Words(first, data, start, end, doc, mix(sums + (end - start).astype(np.uint64)), counts)


def phrase_hashes(phrase: str, alphabet: Alphabet = FOLDED) -> np.ndarray:
    """The hashes of the words of one short text."""
    return np.concatenate([w.hash for w in word_slices(pa.array([phrase]), alphabet)])


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(hashes).view(np.int64)
