"""Spans against plain pattern searches over whole texts. All names, numbers and credentials are made up."""

import os
import random
import re

import pyarrow.parquet as pq
import pytest

from driftload.llm.personal_data import passes_luhn, personal_data, personal_span_finder
from driftload.llm.secrets import secret_span_finder, secrets

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def digits(text):
    return re.sub("[^0-9]", "", text)


def personal_by_pattern(text):
    checks = [
        ("email", EMAIL, lambda s: True),
        ("ip", IP, lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", CARD, lambda s: 16 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        ("phone", PHONE, lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in checks for m in re.finditer(p, text) if ok(m[0])]


def secrets_by_pattern(text):
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"), columns=["text"])
    rng = random.Random(5)
    parts = ["@", "a.b", "c-d", ".", "..", "1", "12", "255", "256", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "é", "+1", "x@y.z", "token", "PassWord", ":", "= ", '"', "AKIA", "Z9Q8", "0a1b2c3d", "api_key", "ſecret=abcdefg"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(20_000)]
    return table.column(0).to_pylist() + made


def test_personal_data_equals_patterns(texts):
    find = personal_span_finder()
    for text in texts:
        assert [s for s in find(text) if s[0] in ("email", "ip", "card", "phone")] == personal_by_pattern(text), text[:200]


def test_secrets_equal_patterns(texts):
    find = secret_span_finder(vocabulary())
    for text in texts:
        assert [s for s in find(text) if s[0] != "random"] == secrets_by_pattern(text), text[:200]


def test_cued_personal_data():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, SSN 123-45-6789, ftp://me:pw@host.example/x, at 12 Long Hill Road."
    found = {(k, text[a:b]) for k, a, b in personal_span_finder()(text)}
    assert {("account", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"), ("login", "me:pw"), ("address", "12 Long Hill Road")} <= found
    assert not personal_span_finder()("IBAN: GB83 WEST 1234 5698 7654 32 Road")


def test_random_strings_but_not_digests_or_words():
    find = secret_span_finder(vocabulary())
    key = "q7Zx0Kp9vT2mWc4RbY8nLd6H"
    assert find(f"use {key} now") == [("random", 4, 4 + len(key))]
    for harmless in ("internationalization-of-documents-2024", "123e4567-e89b-12d3-a456-426614174000", "thonbleedentionering" * 3):
        assert find(harmless) == []


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "a@b.cc " * 3, 5), (3, "x" * 300_000 + " a@b.cc", 5)], "doc_id long, text string, spans int")
    assert sorted(((r.doc_id, len(r.spans)) for r in personal_data(docs).collect()), key=repr) == [(1, 0), (2, 0), (3, 1), (None, 3)]
    assert [len(r.spans) for r in secrets(docs).collect()] == [0, 0, 0, 0]
    assert personal_data(docs.filter("false")).count() == 0
