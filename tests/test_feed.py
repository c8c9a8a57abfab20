"""Feed parsing tests. All feed lines, including malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from tagtide.plans.feed import feed_rejects

REJECTION_REASON_CASES = {
    '{"text":"hi #a"}': None,
    '{"text":""}': None,
    ' \t{"text" : "padded"}\r\n': None,
    '{"text":5,"text":"the last key wins"}': None,
    '{"\\u0074ext":"escaped key"}': None,
    "": "malformed",
    "  ": "malformed",
    "{bad": "malformed",
    "<html></html>": "malformed",
    "{'text':'single quotes'}": "malformed",
    '{"text":"a",}': "malformed",
    '{"text":"a"} trailing': "malformed",
    '{"text":"a"}{"text":"b"}': "malformed",
    '{"text":"a"},1': "malformed",
    '{"text":"a"}]': "malformed",
    '{"text":"a","n":NaN}': "malformed",
    '{"text":"a","n":01}': "malformed",
    '{"text":"raw\ttab"}': "malformed",
    '{"text":"bad \\x escape"}': "malformed",
    '{"text":"a"} // comment': "malformed",
    '\ufeff{"text":"a"}': "malformed",
    "null": "no_text",
    "5": "no_text",
    '"text"': "no_text",
    '[{"text":"a"}]': "no_text",
    '{"Text":"a"}': "no_text",
    '{"quoted":{"text":"a"}}': "no_text",
    '{"text":null}': "not_string",
    '{"text":5}': "not_string",
    '{"text":true}': "not_string",
    '{"text":["a"]}': "not_string",
    '{"text":"a","text":{}}': "not_string",
}

FIELD_PARSING_CASES = {
    "post_id": {
        '"id":7': 7,
        '"id":-9223372036854775808': -(2**63),
        '"id":9223372036854775808': None,
        '"id":7.0': None,
        '"id":7e0': None,
        '"id":"7"': None,
        '"id":true': None,
        '"quoted":{"id":7}': None,
    },
    "user_id": {
        '"user":{"id":1,"id":9}': 9,
        '"user":9': None,
        '"user":[{"id":9}]': None,
    },
    "ts": {
        '"timestamp_ms":"1500"': datetime(1970, 1, 1, 0, 0, 1, 500_000, UTC),
        '"timestamp_ms":1500': None,
        '"timestamp_ms":"-1"': None,
        '"timestamp_ms":"15\\n"': None,
        '"timestamp_ms":"١٥"': None,
        '"timestamp_ms":"12345678901234"': None,
        '"timestamp_ms":""': None,
    },
    "lang": {'"lang":"\\u0065n"': "en", '"lang":5': None, '"lang":null': None},
    "lon": {
        '"coordinates":[1,2]': 1.0,
        '"coordinates":[-0.1,2]': -0.1,
        '"coordinates":[1e3,2]': 1000.0,
        '"coordinates":[100.00000000000001,2]': 100.00000000000001,
        '"coordinates":[1,2,null]': None,
        '"coordinates":[1]': None,
        '"coordinates":[1,"2"]': None,
        '"coordinates":[1,true]': None,
        '"coordinates":{"0":1,"1":2}': None,
    },
    "text": {'"text":"caf\\u00e9 \\ud83d\\ude00\\n\\/\\u0000"': "café 😀\n/\0"},
    "withheld_total": {'"limit":{"track":0}': 0, '"limit":{"track":-1}': None},
}


def reference_rejection_reason(raw: str) -> str | None:
    try:
        value = json.loads(raw, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict) or "text" not in value:
        return "no_text"
    return None if isinstance(value["text"], str) else "not_string"


def test_quarantine_is_partitioned_by_rejection_reason(spark, data_dir, tmp_path):
    feed_rejects(spark, data_dir, str(tmp_path / "quarantine"))
    partitions = {path.name for path in (tmp_path / "quarantine").glob("reason=*")}
    assert partitions == {"reason=malformed", "reason=no_text", "reason=not_string"}
