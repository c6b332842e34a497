"""The plain-split CSV dialect: each file bound by its own header (file contents made up)."""

import json

import pytest
from pyspark.sql import functions as F

from driftload.operators import records
from landing_rows import feed, make_landing


def bind(spark, lines, delimiter=","):
    landing = make_landing(spark, [{"path": "in/a.csv", "lines": lines}], feeds=[feed(delimiter=delimiter)])
    keyed = records.keyed_lines(landing).orderBy("line_no")
    return [(r.payload, r.failure_reason) for r in keyed.collect()]


CASES = [
    ("plain", [b"a,b", b"1,2"], [('{"a":"1","b":"2"}', None)]),
    ("surplus field", [b"a,b", b"1,2,3"], [('{"a":"1","b":"2"}', None)]),
    ("too few fields", [b"a,b", b"1"], [(None, "short_row")]),
    ("empty last field", [b"a,b", b"1,"], [(None, "short_row")]),
    ("empty first field", [b"a,b", b",2"], [('{"a":"","b":"2"}', None)]),
    ("empty inner field", [b"a,b", b"1,,3"], [('{"a":"1","b":""}', None)]),
    ("blank line", [b"a,b", b"", b"1,2"], [(None, "short_row"), ('{"a":"1","b":"2"}', None)]),
    ("blank line, one column", [b"a", b""], [('{"a":""}', None)]),
    ("delimiter only", [b"a", b","], [(None, "short_row")]),
    ("quotes are data", [b"a,b", b'"x,y",2'], [('{"a":"\\"x","b":"y\\""}', None)]),
    ("repeated name", [b"a,b,a", b"1,2,3"], [('{"a":"3","b":"2"}', None)]),
    ("header ends in a delimiter", [b"a,b,", b"1,2,3"], [('{"a":"1","b":"2"}', None)]),
    ("no trimming", [b"a, b", b"1, 2"], [('{"a":"1"," b":" 2"}', None)]),
    ("header repeated as data", [b"a,b", b"a,b"], [('{"a":"a","b":"b"}', None)]),
    ("header only", [b"a,b"], []),
    ("invalid utf-8 line", [b"a", b"\xff"], [(None, "invalid_utf8")]),
    ("invalid utf-8 header", [b"\xffa", b"1"], [(None, "invalid_utf8")]),
]


@pytest.mark.parametrize("name,lines,expected", CASES, ids=[c[0] for c in CASES])
def test_dialect_cases(spark, name, lines, expected):
    assert bind(spark, lines) == expected


def test_byte_order_mark_stays_in_first_name(spark):
    [(payload, reason)] = bind(spark, [b"\xef\xbb\xbfa,b", b"1,2"])
    assert reason is None
    assert list(json.loads(payload)) == ["\ufeffa", "b"]


def test_delimiter_is_a_regular_expression(spark):
    assert bind(spark, [b"a|b", b"1|2"], delimiter=r"\|") == [('{"a":"1","b":"2"}', None)]
    assert bind(spark, [b"a;b;", b"1;2"], delimiter=";") == [('{"a":"1","b":"2"}', None)]


def test_control_characters_and_non_ascii_in_payload(spark):
    [(payload, _)] = bind(spark, [b"a,b", "x\u0001\u001f\t\"\\é,\u2028/".encode()])
    assert payload == '{"a":"x\\u0001\\u001F\\t\\"\\\\é","b":"\u2028/"}'


def test_fingerprint_check_values(spark):
    rows = spark.createDataFrame([('{"first":"Ada","second":"Oslo"}',), ('{"second":"Oslo","first":"Ada"}',)], "p string")
    keys = [r[0] for r in rows.select(records.fingerprint(F.col("p"))).collect()]
    assert keys == ["8bfe610533dca7a2786edf05654af84f", "80ae8e6d584722f6e049943a6306dab3"]


def test_excluded_names_do_not_change_the_key(spark):
    landing = make_landing(
        spark, [{"path": "in/a.csv", "lines": [b"a,notes", b"1,x", b"1,y"]}, {"path": "in/b.csv", "lines": [b"notes", b"z"]}]
    )
    keyed = records.keyed_lines(landing, exclude=["notes"]).collect()
    keys = {(r.source, r.line_no): r.dedup_key for r in keyed}
    assert keys[("a.csv", 2)] == keys[("a.csv", 3)]
    assert keys[("b.csv", 2)] == "99914b932bd37a50b983c5e7c90ae93b"  # md5('{}')


def test_stamp_source_replaces_exact_name_only(spark):
    landing = make_landing(spark, [{"path": "in/s.csv", "lines": [b"source,Source,a", b"x,y,1"]}])
    [row] = records.with_stamped_row(records.keyed_lines(landing)).collect()
    assert row.row == '{"source":"s.csv","Source":"y","a":"1"}'
    landing = make_landing(spark, [{"path": "in/t.csv", "lines": [b"a", b"1"]}])
    [row] = records.with_stamped_row(records.keyed_lines(landing)).collect()
    assert row.row == '{"a":"1","source":"t.csv"}'


def test_payload_round_trip_and_invalid_json(spark):
    payloads = spark.createDataFrame(
        [(1, 2, '{"b":"1","a":"x\\"y"}'), (1, 3, '{"id":'), (1, 4, "[1]")], "file_id long, line_no long, payload string"
    )
    pairs = records.payload_pairs(payloads).orderBy("line_no", "position").collect()
    assert [(p.line_no, p.position, p.name, p.value, p.failure_reason) for p in pairs] == [
        (2, 1, "b", "1", None),
        (2, 2, "a", 'x"y', None),
        (3, 0, None, None, "invalid_json"),
        (4, 0, None, None, "invalid_json"),
    ]
    rebuilt = records.payload_pairs(payloads.where("line_no = 2")).groupBy("line_no").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("position", F.struct("name", "value")))).getField("col2"))).alias("p")
    )
    assert rebuilt.first().p == '{"b":"1","a":"x\\"y"}'


def test_glob_matches_segments(spark):
    feeds = [feed(name="deep", folder="in"), ("flat", "gs://land/flat/*.csv", "gs://land-locks", 30, "t.deltas", "t.f", 10, ",")]
    landing = make_landing(
        spark,
        [
            {"path": "in/x/y/a.csv", "lines": [b"a", b"1"]},
            {"path": "flat/b.csv", "lines": [b"a", b"1"]},
            {"path": "flat/sub/c.csv", "lines": [b"a", b"1"]},
            {"path": "other/d.csv", "lines": [b"a", b"1"]},
        ],
        feeds=feeds,
    )
    from driftload.sources.landing import feed_objects

    got = {(r.feed_name, r.object_path) for r in feed_objects(landing).collect()}
    assert got == {("deep", "in/x/y/a.csv"), ("flat", "flat/b.csv")}


@pytest.mark.parametrize(
    "raw",
    [b"ab\xffcd", b"\xc3", b"x\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80z", b"\xc0\xafq", b"ok \xc3\xa9"],
)
def test_malformed_line_text_replaces_invalid_bytes(spark, raw):
    # Invalid byte sequences made up for the test.
    df = spark.createDataFrame([(bytearray(raw), "f.csv")], "raw binary, source string")
    got = df.select(records.malformed_line_row(F.col("raw"), F.col("source"))).first()[0]
    assert json.loads(got) == {"line": raw.decode("utf-8", errors="replace"), "source": "f.csv"}
