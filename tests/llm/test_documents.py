"""The text operators against plain computations, on small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from verdant.llm.contamination import contamination, find_passages, index_documents
from verdant.llm.exact_copies import find_copies
from verdant.llm.near_copies import join_similar, least_agreement
from verdant.llm.repeated_passages import remove_repeated_passages

FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, pattern=FOLDED):
    if pattern is FOLDED:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return pattern.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    vocabulary = [f"w{k}é" for k in range(400)]

    def prose(n):
        return [pick.choice(vocabulary) for _ in range(n)]

    passage, base = prose(70), prose(120)
    found = [None, "", " \n\t", "...", "One", "one two", "Two words", "x" * 50_000]
    found += [" ".join(prose(n)) for n in (5, 13, 49, 50, 51, 300, 9_000)]
    found += [" ".join(prose(20) + passage + prose(k)) for k in range(5)]  # one passage in many places
    found += [" ".join(base), " ".join(base), " ".join(base).upper()]  # copies, one in other letters
    for k in range(6):  # near copies
        changed = list(base)
        changed[7 * k] = "other"
        found.append(" ".join(changed))
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that an operator uses inside must not disturb it.
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({c: F.lit(1) for c in ("digest", "n", "key", "segment", "band", "component", "spans", "file")}).repartition(3)


def rows(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_repeated_passages_match_a_plain_scan(docs, texts):
    found, first = rows(remove_repeated_passages(docs)), {}
    for doc_id, text in texts:
        own = words(text, SPACED)
        gone = set()
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k : k + 50]), doc_id) < doc_id:
                gone.update(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].text) == (len(own), len(gone), left)


def test_frequent_passages_are_found_one_by_one(docs, monkeypatch):
    expected = {k: r.text for k, r in rows(remove_repeated_passages(docs)).items()}
    monkeypatch.setattr("verdant.llm.repeated_passages.FREQUENT", 3)
    assert {k: r.text for k, r in rows(remove_repeated_passages(docs)).items()} == expected


def test_near_copies_match_all_pairs(docs, texts):
    found, sets, first = rows(join_similar(docs)), {}, {}
    for doc_id, text in texts:
        first.setdefault(text or "", doc_id)
        own = words(text)
        if own and first[text] == doc_id:
            sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))}
    links = {a: {b for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for doc_id, text in texts:
        own, group = first[text or ""], {first[text or ""]}
        while more := {b for a in group for b in links.get(a, ())} - group:
            group |= more
        assert (found[doc_id].class_id, found[doc_id].n_links) == (min(group), len(links.get(own, ()))), doc_id
        assert found[doc_id].n_copies == sum((t or "") == (text or "") for _, t in texts)


def test_near_copies_of_texts_that_share_an_id(spark):
    text = [f"w{k}" for k in range(60)]
    near = " ".join([*text[:-1], "other"])
    rows = [(5, "something else entirely, and nothing more"), (5, " ".join(text)), (7, near), (None, near), (None, "alone here")]
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in found) == Counter([(5, 5, 0, 1), (5, 5, 1, 1), (7, 5, 1, 2), (None, 5, 1, 2), (None, None, 0, 1)])


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    expected = {k: (r.class_id, r.n_links) for k, r in rows(join_similar(docs)).items()}
    monkeypatch.setattr("verdant.llm.near_copies.BLOCK_TEXTS", 3)
    assert {k: (r.class_id, r.n_links) for k, r in rows(join_similar(docs)).items()} == expected


def test_unlikely_pairs_need_more_agreement():
    assert least_agreement(8) < least_agreement(64) < 0.8 * 64
    assert least_agreement(64, tolerance=0.1) > least_agreement(64)


@pytest.mark.parametrize("pass_bytes", [2_000_000, 100])
def test_contamination_matches_a_plain_scan(spark, docs, texts, monkeypatch, pass_bytes):
    monkeypatch.setattr("verdant.llm.contamination.PASS_BYTES", pass_bytes)
    items = [("a", texts[11][1]), ("b", "TWO-words"), ("c", texts[15][1]), ("d", None), ("e", "!"), ("b", "TWO-words")]
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item)
    found = rows(contamination(docs, spark.createDataFrame(items, "item_id string, text string")))
    for doc_id, text in texts:
        own, hit, names = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    names |= windows[tuple(own[k : k + n])]
                    hit.update(range(k, k + n))
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(own), len(hit), sorted(names), 0 < len(hit) and 20 * len(hit) >= len(own))


def test_contamination_of_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "one two three"), (None, None), (1, "four")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in contamination(docs, items).collect()) == [(0, 0, 0), (0, 3, 2), (1, 1, 0)]
    assert contamination(docs.limit(0), items).count() == 0 and contamination(docs, items.limit(0)).count() == 3


def test_passages_with_other_words_between(spark):
    index = index_documents(spark.createDataFrame([(1, "a red and very old house"), (2, "old red house")], "doc_id long, text string"))
    items = spark.createDataFrame([("x", "red old house")], "item_id string, text string")
    assert [(r.first_word, r.end_word) for r in find_passages(index, items, slop=2).collect()] == [(1, 6)]
    assert find_passages(index, items, slop=1).count() == 0


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_exact_copies(docs, texts, digest):
    """Even a digest that many different texts share leads to the right groups."""
    found = rows(find_copies(docs, digest) if digest else find_copies(docs))
    for doc_id, text in texts:
        same = [k for k, t in texts if (t or "") == (text or "")]
        row = found[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
        if not digest:
            assert row.digest == hashlib.sha256((text or "").encode()).digest()


@pytest.mark.parametrize("operator", [remove_repeated_passages, join_similar, find_copies])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
