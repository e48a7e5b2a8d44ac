"""Reports for operators and repairs of stored tables, against plain computations on made-up readings."""

import datetime as dt
import json
import uuid
from collections import Counter, defaultdict

import pytest
from rows import messages
from verdant.operators.fields import field_types
from verdant.plans import loads, operations, repairs
from verdant.plans import readings as R
from verdant.schema import FLAGS, METRICS, READING_FIELDS
from verdant.sources.tables import table


def content(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_field_types_match_a_plain_decoder(spark, odd_dir):
    def kind(value):
        for types, name in ((bool, "boolean"), (str, "text"), ((int, float), "number"), (dict, "object"), (list, "array")):
            if isinstance(value, types):
                return name
        return "null"

    expected = defaultdict(list)
    for r in R.messages(spark, odd_dir).collect():
        try:
            value = json.loads(r.value.decode())
        except (AttributeError, ValueError):
            continue
        for name, v in value.items() if isinstance(value, dict) else ():
            expected[name, kind(v)].append(r.broker_ts)
    found = operations.schema_drift(spark, odd_dir).collect()
    assert {(r.field, r.json_type): (r.messages, r.first_seen, r.last_seen) for r in found} == {k: (len(v), min(v), max(v)) for k, v in expected.items()}
    for r in found:
        kept = "number" if r.field in METRICS else "boolean" if r.field in FLAGS else "text"
        assert r.status == ("unknown" if r.field not in READING_FIELDS else "expected" if r.json_type in ("null", kept) else "wrong_type")


def test_last_of_repeated_fields_counts(spark):
    sent = [b'{"a": 1, "b": true, "a": "x", "A": null, "\\u0061 ": [NaN]}', b"[1]", None, b'{"a": {']
    found = {(r.field, r.json_type, r.messages) for r in field_types(messages(spark, sent)).collect()}
    assert found == {("a", "text", 1), ("b", "boolean", 1), ("A", "null", 1), ("a ", "array", 1)}
