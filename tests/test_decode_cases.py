"""Decoding raw topic records: accepted shapes and quarantine reasons. Values are made up."""

from adquality.sources import topics
from tests.helpers import records

VALID = '{"eventType": "click", "uid": "u1", "timestamp": 12, "ip": "10.0.0.7", "impressionId": "imp-1"}'
CASES = [
    ("extra key", VALID[:-1] + ', "ua": "Navigateur Économique"}', None),
    ("fraction", VALID.replace('"timestamp": 12', '"timestamp": 12.9'), None),
    ("quoted time", VALID.replace('"timestamp": 12', '"timestamp": "12"'), "bad_timestamp"),
    ("ip missing", VALID.replace(', "ip": "10.0.0.7"', ""), "missing_field"),
    ("ip null", VALID.replace('"10.0.0.7"', "null"), "missing_field"),
    ("uid number", VALID.replace('"u1"', "7"), None),
    ("uid object", VALID.replace('"u1"', '{"id": 1}'), "missing_field"),
    ("not json", "<html><body>502 Bad Gateway</body></html>", "malformed"),
    ("cut off", VALID[:40], "malformed"),
    ("empty", "", "malformed"),
    ("null value", None, "malformed"),
    ("array", "[1, 2]", "malformed"),
    ("reordered", '{"impressionId":"imp-1","ip":"10.0.0.7","timestamp":12,"uid":" U1 ","eventType":"CLICK"}', None),
]


def test_reasons(spark):
    recs = records(spark, [("clicks", i, v) for i, (_, v, _) in enumerate(CASES)])
    decoded = {r["offset"]: r for r in topics.decode_records(recs).collect()}
    for i, (name, _, reason) in enumerate(CASES):
        assert decoded[i]["reason"] == reason, name


def test_decoded_values(spark):
    recs = records(spark, [("clicks", i, v) for i, (_, v, _) in enumerate(CASES)] + [("displays", 99, VALID)])
    rows = {r["offset"]: r for r in topics.decode_events(recs).collect()}
    assert rows[1]["timestamp"] == 12
    assert rows[5]["uid"] == "7"
    assert rows[12]["uid"] == " U1 " and rows[12]["eventType"] == "CLICK"
    assert rows[99]["role"] == "display" and rows[0]["role"] == "click"


def test_every_record_lands_once(spark):
    recs = records(spark, [("clicks", i, v) for i, (_, v, _) in enumerate(CASES)])
    assert topics.decode_events(recs).count() + topics.quarantine_records(recs).count() == len(CASES)


def test_envelope_accepts_integer_strings(spark):
    values = [VALID.replace('"timestamp": 12', '"timestamp": "12"'), VALID.replace(', "ip": "10.0.0.7"', ""),
              VALID.replace('"timestamp": 12', '"timestamp": "12.5"'), "[1]"]
    recs = records(spark, [("clicks", i, v) for i, v in enumerate(values)])
    rows = {r["offset"]: r for r in topics.decode_envelope(recs).collect()}
    assert sorted(rows) == [0, 1]
    assert rows[0]["timestamp"] == 12 and rows[1]["ip"] is None


def test_numbers_keep_their_own_digits_and_keys_may_repeat(spark):
    event = '"eventType":"click","timestamp":5,"ip":"p","impressionId":"i"'
    values = [
        '{"extra":{"uid":7.50},%s,"uid":7.5}', r'{"extra":[{"uid":7.50,"s":"}{\""}],"uid":7.500 ,%s}', '{"x":1,"x":2,"uid":0.10,%s}',
        r'{"s":"\"uid\":9.0","uid":9,%s}', '{"uid":"a",%s} {}', '{"uid":"a",%s},{}', '{"uid":"a",%s}]',
        '{"long":"' + "a" * 9000 + '","uid":1.0,%s}',
    ]
    rows = records(spark, [("clicks", at, value % event) for at, value in enumerate(values)])
    decoded = topics.decode_records(rows).orderBy("offset").collect()
    assert [row.uid for row in decoded if row.reason is None] == ["7.5", "7.500", "0.10", "9", "1.0"]
    assert [row.offset for row in decoded if row.reason == "malformed"] == [4, 5, 6]
    assert [row.uid for row in topics.decode_envelope(rows).orderBy("offset").collect()] == ["7.5", "7.500", "0.10", "9", "1.0"]
