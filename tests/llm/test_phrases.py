import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa

from driftload.llm import phrases
from driftload.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, support, top):
    """Every phrase of every text counted and scored in plain Python."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= support}
        inside = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and c >= counts[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_phrases_match_plain_count(spark, data_root, monkeypatch):
    """Shards of a few texts, so that most phrases are frequent in some shards only."""
    monkeypatch.setattr(phrases, "SHARD_BYTES", 200_000)
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text", "lang")
    rows = [tuple(r) for r in docs.collect()]
    for support, top in ((100, 2000), (7, 30)):
        assert sorted(map(tuple, collocations(docs, support, top=top).collect())) == brute_force(rows, support, top)


def test_odd_texts(spark):
    """Made-up texts: blanks, nulls, overlaps, breaks between words, one long text and columns with names used inside."""
    rows = [("No no no no", None), ("a b,a b;a b\ta\x0bb", "x"), (None, "x"), ("", ""), (" .,\n", "x"), ("Über über ÜBER a  b " * 30_000, "y"), ("a b", "x"), ("a b", "x")]
    docs = spark.createDataFrame([(t, lang, 0, 0, "z") for t, lang in rows], "text string, lang string, f int, n int, phrase string")
    assert sorted(map(tuple, collocations(docs, 2).collect())) == brute_force(rows, 2, 2000)
    assert collocations(docs.limit(0)).count() == 0


def test_large_counts_stay_exact(spark):
    """The score of counts whose product passes 64 bits."""
    a, n, left, right = 3 * 10**11, 9 * 10**13, 4 * 10**11, 5 * 10**11
    row = spark.sql(f"SELECT CAST({a}L AS DECIMAL(18, 0)) * 1000 * CAST({n}L AS DECIMAL(15, 0)) DIV (CAST({left}L AS DECIMAL(18, 0)) * CAST({right}L AS DECIMAL(18, 0)))").first()
    assert row[0] == 1000 * a * n // (left * right)


def test_rows_sent_do_not_outgrow_the_corpus(spark, monkeypatch):
    """Made-up texts with phrases found once each: however many shards there are, no more than pairs of their words are counted."""
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2_000)
    rare = [(" ".join(f"w{i}x{j}" for j in range(40)), "x") for i in range(200)]
    docs = spark.createDataFrame([*rare, *[("one two three four five six", "x")] * 5], "text string, lang string").coalesce(1)
    finder, lengths = phrases._finder, []

    def watched(sizes, bitmap=None):
        count = finder(sizes, bitmap)
        if bitmap is not None:
            rows = docs.mapInArrow(count, "hash long, f long")
            lengths.append((sizes, rows.select("hash").distinct().count()))
        return count

    monkeypatch.setattr(phrases, "_finder", watched)
    assert sorted(map(tuple, collocations(docs, 5).collect())) == brute_force([tuple(r) for r in docs.collect()], 5, 2000)
    assert lengths == [((3,), 4), ((4,), 3)]


def test_a_task_sends_each_phrase_once(monkeypatch):
    """Made-up texts in many shards of one task: counts are added up before they are sent, unless there are too many to hold."""
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2_000)
    texts = pa.RecordBatch.from_pydict({"text": ["one two three", "two three, four"] * 500, "lang": ["x", "y"] * 500})
    every = SimpleNamespace(value=b"\xff" * (phrases.SLOTS // 8))
    expected = Counter({(lang, phrase): 500 for lang, phrase in [*(("x", p) for p in ("one", "two", "three", "one two", "two three", "one two three")), *(("y", p) for p in ("two", "three", "four", "two three"))]})
    expected |= Counter({("x", None): 1500, ("y", None): 1500})
    for held, once in ((phrases.HELD, True), (5, False)):
        monkeypatch.setattr(phrases, "HELD", held)
        sent = [r for batch in phrases._counter(every, 4, 5)(iter([texts])) for r in batch.to_pylist()]
        found = Counter()
        for r in sent:
            found[r["lang"], r["phrase"]] += r["f"]
        assert found == expected
        assert (len(sent) == len(expected)) is once
