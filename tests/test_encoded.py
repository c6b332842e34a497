"""Files in declared encodings (all values made up, some deliberately corrupted)."""

import json
import re

from driftload.plans import ingest
from driftload.plans.encoded import load_exports, to_utf8
from driftload.sinks.tables import Warehouse
from landing_rows import make_landing

SCHEMA = "file_id bigint, feed_name string, file_name string, encoding string, content binary"
FILES = [
    (1, "f", "one.csv", "Windows-1252", b"a,b\r\n\x80,caf\xe9\r\x81,bad\n"),
    (2, "f", "two.csv", "UTF-16", "a,b\nž,1\n ,2\n\n€,café".encode("utf-16-be")),
    (3, "f", "three.csv", "utf-16", b"\xff\xfe" + "a,b\nu,v\n".encode("utf-16-le") + b"\x00\xd8" + ",x\nlast,1\n".encode("utf-16-le") + b"\x41"),
    (4, "f", "four.csv", None, "﻿a,b\n1,2".encode()),
    (5, "f", "five.csv", "iso-8859-1", b"a,b\n\xe9,\x85\n\n"),
    (6, "f", "six.csv", "ebcdic", b"\x81\x6b\x82"),
    (7, "f", "seven.csv", "utf-8", b""),
    (8, "f", "eight.csv", "utf-8", b"a,b\n\xe9,1\nu,v\n"),
    (9, "nobody", "nine.csv", "utf-8", b"a,b\n1,1"),
]


def test_each_encoding(spark):
    landing = make_landing(spark, [{"path": "x"}])
    wh = Warehouse.isolated(spark)
    ingest.create_tables(wh, landing)
    exports = spark.createDataFrame(FILES, SCHEMA)
    for _ in range(2):  # a repeated commit replaces itself
        rows = load_exports(spark, wh, landing.feeds, landing.columns, exports, "once").collect()
    found = {(r.file_id, r.line_no): (r.failure_reason, r.payload and tuple(json.loads(r.payload).values())) for r in rows}
    assert len(found) == len(rows)
    assert found == {
        (1, 2): (None, ("€", "café")),
        (1, 3): ("invalid_text", None),
        (2, 2): (None, ("ž", "1")),
        (2, 3): (None, (" ", "2")),
        (2, 4): ("short_row", None),
        (3, 2): (None, ("u", "v")),
        (3, 3): ("invalid_text", None),
        (3, 4): (None, ("last", "1")),
        (3, 5): ("invalid_text", None),
        (4, 2): ("unknown_column:﻿a", ("1", "2")),
        (5, 2): (None, ("é", "\x85")),
        (5, 3): ("short_row", None),
        (6, 0): ("unknown_encoding", None),
        (8, 2): ("invalid_text", None),
    }
    assert sorted(r.source for r in wh.table("t.deltas").collect()) == ["five.csv", "one.csv", "three.csv", "three.csv", "two.csv", "two.csv"]
    letters = {(r.failure_reason, r.table_row) for r in wh.table("t.deltas_failed").collect()}
    assert ("invalid_text", '{"line":"�,bad","source":"one.csv"}') in letters
    assert ("unknown_encoding", '{"line":"","source":"six.csv"}') in letters


def test_lines_of_exports_equal_plain_python(spark, data_root):
    from driftload.plans.encoded import encoded_lines

    exports = spark.read.parquet(f"{data_root}/sf0.01/encoded_exports.parquet")
    expected = set()
    for r in exports.collect():
        encoding = (r.encoding or "utf-8").lower()
        if encoding in ("utf-8", "utf-16", "iso-8859-1", "windows-1252"):
            whole = bytes(r.content) if encoding == "utf-8" else to_utf8(r.content, encoding)
            lines = re.split(rb"\r\n|\r|\n", whole)
            expected |= {(r.file_id, n, line) for n, line in enumerate(lines[:-1] if not lines[-1] else lines, start=1)}
    rows = encoded_lines(exports).collect()
    assert {(r.file_id, r.line_no, bytes(r.raw)) for r in rows} == expected and len(rows) == len(expected) > 0
