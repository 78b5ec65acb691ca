"""The JSON decoders against Python's parser. The damaged lines are made up for the tests."""

import json
from collections import Counter
from datetime import timedelta
from random import Random

from tests.building import utc_datetime
from tests.by_hand import parse_bounded_int
from windrow.operators.decoding import decode_documents, decode_edit_feed

JSON_FRAGMENTS = [
    *"{}[]\",:\\ \t\n\x00'-+.e0/é",
    "null",
    "true",
    "NaN",
    "1e999",
    "\\n",
    "\\u00e9",
    "/**/",
]
JSON_FRAGMENTS += [
    '"x":1,',
    '"x":{"y":[]},',
    '"_seal":"1",',
    '"broken":1,',
    "﻿",
    "\xa0",
    "9" * 45,
]


def generate_corrupted_texts(valid_record: dict, count: int) -> list[str]:
    rng, texts = Random(1), set()
    while len(texts) < count:
        text = json.dumps(valid_record, separators=(",", ":"))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            fragment = rng.choice(JSON_FRAGMENTS + [""] * 9)
            text = (
                text[:position] + fragment + text[position + rng.choice([0, 0, 1, 3]) :]
            )
        texts.add(text)
    return sorted(texts)


def parse(text: str) -> dict | None:
    """Parse a JSON object, or return None. ``parse_constant=int`` rejects NaN and infinities."""
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def feed_line_by_hand(text):
    if (record := parse(text)) is None:
        return "malformed", None, None, None
    user = record.get("user")
    diff = record.get("byteDiff")
    millis = record.get("timestamp")
    if type(user) is not str:
        return "bad_user", None, None, None
    if type(diff) is not int or not -(2**31) <= diff < 2**31:
        return "bad_diff", None, None, None
    if type(millis) is not int or not 0 < millis < 10**13:
        return "bad_time", None, None, None
    return "ok", user, diff, utc_datetime(0) + timedelta(milliseconds=millis)


def document_by_hand(text):
    if (document := parse(text)) is None:
        return "malformed", None, None, None, None
    fields = [document.get(name) for name in ("path", "key", "count", "timestamp")]
    if None in fields:
        return "missing_field", None, None, None, None
    path, *numeric_fields = (field if type(field) is str else None for field in fields)
    limits = [2**31, 2**31, 2**63]
    values = [
        path,
        *(
            parse_bounded_int(n, -limit, limit - 1)
            for n, limit in zip(numeric_fields, limits, strict=True)
        ),
    ]
    return ("bad_type", None, None, None, None) if None in values else ("ok", *values)


def assert_matches_reference(decoded_df, reference_decoder, n_outcomes):
    rows = decoded_df.collect()
    assert [row for row in rows if row[1:] != reference_decoder(row[0])] == []
    outcome_counts = Counter(row.outcome for row in rows)
    assert len(outcome_counts) == n_outcomes and min(outcome_counts.values()) > 20


def test_feed_decoder_matches_reference_on_corrupted_json(spark):
    texts = generate_corrupted_texts(
        {"timestamp": 15, "title": "P", "user": "u", "byteDiff": -3}, 20_000
    )
    feed_df = spark.createDataFrame([(text,) for text in texts], "payload STRING")
    assert_matches_reference(
        decode_edit_feed(feed_df).drop("title"), feed_line_by_hand, n_outcomes=5
    )


def test_document_decoder_matches_reference_on_corrupted_json(spark):
    texts = generate_corrupted_texts(
        {"path": "/p", "count": "2", "key": "7", "timestamp": "15"}, 20_000
    )
    documents_df = spark.createDataFrame([(text,) for text in texts], "body STRING")
    assert_matches_reference(
        decode_documents(documents_df), document_by_hand, n_outcomes=4
    )
