"""Find licence notices in texts by matching marked-up templates.

A template is the wording of a notice in which parts may be missing or replaced:
``<<beginOptional>> ... <<endOptional>>`` encloses words that may be left out, and ``<<var>>``
stands for up to MAX_REPLACED words of any kind, such as a name or a year. Each template becomes
an automaton over words. A text is accepted where all mandatory words stand exactly, whatever
their case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.words import FOLDED, Words, phrase_hashes, word_slices

# Words that a replaceable part may have.
MAX_REPLACED = 40
# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# The mandatory wording of common notices, by label.
TEMPLATES = {
    "mit-notice": "released under the <<beginOptional>>terms of the<<endOptional>> mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    " <<beginOptional>>the software<<endOptional>> to deal in the software without restriction including without limitation the rights to use copy modify merge"
    " publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following"
    " conditions the above copyright notice and this permission notice <<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies"
    " or substantial portions of the software the software is provided as is without warranty of any kind express or implied including but not limited to the"
    " warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <<var>> be liable for any claim damages or other"
    " liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the<<endOptional>> gnu <<beginOptional>>lesser<<endOptional>> general public license"
    " <<beginOptional>>as published by the free software foundation either<<endOptional>> version <<var>>",
    "gpl-text": "<<var>> is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "cc-by": "licensed under <<beginOptional>>a creative commons<<endOptional>> cc by <<beginOptional>>nc<<endOptional>> <<beginOptional>>sa<<endOptional>>"
    " <<beginOptional>>nd<<endOptional>> <<var>>",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    " <<beginOptional>>1<<endOptional>> redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    " <<beginOptional>>2<<endOptional>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
    " in the documentation and or other materials provided with the distribution"
    " <<beginOptional>><<beginOptional>>3<<endOptional>> neither the name of <<var>> nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission<<endOptional>>"
    " this software is provided by <<var>> as is and any express or implied warranties including but not limited to the implied warranties of merchantability and"
    " fitness for a particular purpose are disclaimed in no event shall <<var>> be liable for any direct indirect incidental special exemplary or consequential"
    " damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on"
    " any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software"
    " even if advised of the possibility of such damage",
    "isc": "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and <<var>> disclaims all warranties"
    " with regard to this software including all implied warranties of merchantability and fitness in no event shall <<var>> be liable for any special direct"
    " indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other"
    " tortious action arising out of or in connection with the use or performance of this software",
}


class TokenAutomaton:
    """A template as states 0 to ``end``. A state may read one word, and may be left without reading."""

    def __init__(self, template: str) -> None:
        self.reads: dict[int, int | None] = {}  # the word a state reads on to the next; None: any word
        self.skips: dict[int, set[int]] = {}
        state, opened = 0, []
        # A variable part at either end adds nothing to the mandatory wording.
        template = re.sub(r"^\s*<<var>>|<<var>>\s*$", "", template)
        for part in re.split(r"(<<\w+>>)", template):
            if part == "<<beginOptional>>":
                opened.append(state)
            elif part == "<<endOptional>>":
                self.skips.setdefault(opened.pop(), set()).add(state)
            elif part == "<<var>>":
                for k in range(MAX_REPLACED):
                    self.reads[state + k] = None
                    self.skips.setdefault(state + k, set()).add(state + MAX_REPLACED)
                state += MAX_REPLACED
            else:
                for word in phrase_hashes(part).tolist():
                    self.reads[state] = word
                    state += 1
        self.end = state
        self.first = self.reads[0]

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accepts(self, words: list[int]) -> bool:
        """Whether the template matches from the first of these words on."""
        states = self._closed({0})
        for word in words:
            states = self._closed({s + 1 for s in states if s in self.reads and self.reads[s] in (None, word)})
            if self.end in states:
                return True
            if not states:
                return False
        return False


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    n = len(phrase)
    at = np.flatnonzero(words.hash[: max(0, len(words.hash) - n + 1)] == phrase[0])
    for k in range(1, n):
        at = at[words.hash[at + k] == phrase[k]]
    return at[words.doc[at] == words.doc[at + n - 1]]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Label every row (doc_id, text) with the licences it names or quotes.

    Returns doc_id, n_words, n_base (places where any of the phrases stands), first_word and
    last_word (the first and last such place, else NULL), base_labels, labels (those of the
    matching templates too) and score: 1 if a template matches, 0.5 if only phrases do, else 0.
    NULL and wordless texts have no labels.
    """
    automata = {label: TokenAutomaton(text) for label, text in (TEMPLATES if templates is None else templates).items()}
    named = [(phrase_hashes(text), label) for text, label in (PHRASES if phrases is None else phrases).items()]
    longest = max((a.end for a in automata.values()), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places, base, labels = [], [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            for words in word_slices(batch.column(1), FOLDED):
                n_words += np.diff(words.offsets).tolist()
                for phrase, label in named:
                    for at in _phrase_places(words, phrase).tolist():
                        doc = words.doc[at]
                        places[words.first + doc].append(int(at - words.offsets[doc]))
                        base[words.first + doc].add(label)
                for label, automaton in automata.items():
                    second = [automaton.reads[s] for s in automaton._closed({1}) if s in automaton.reads]
                    at = np.flatnonzero(words.hash[:-1] == np.uint64(automaton.first))
                    if None not in second:
                        at = at[np.isin(words.hash[at + 1], np.array(second, np.uint64))]
                    for start in at.tolist():
                        doc = words.doc[start]
                        if label not in labels[words.first + doc] and automaton.accepts(words.hash[start : min(start + longest, words.offsets[doc + 1])].tolist()):
                            labels[words.first + doc].add(label)
            score = [1.0 if new else 0.5 if old else 0.0 for new, old in zip(labels, base, strict=True)]
            columns = [
                pa.array(n_words, pa.int64()),
                pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p, default=None) for p in places], pa.int64()),
                pa.array([max(p, default=None) for p in places], pa.int64()),
                pa.array([sorted(b) for b in base], pa.list_(pa.string())),
                pa.array([sorted(a | b) for a, b in zip(labels, base, strict=True)], pa.list_(pa.string())),
                pa.array(score, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
