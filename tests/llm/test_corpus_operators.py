"""Corpus operators against plain Python over small tables. All texts are made up or from the test data."""

import os
import random
import re
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from driftload.llm.attention_quality import quality_scores
from driftload.llm.decontamination import leaked_passages
from driftload.llm.fair_mixing import mix_plan, mixed_documents
from driftload.llm.line_dedup import drop_repeated_lines
from driftload.llm.outlier_rules import judged_documents
from driftload.llm.toxicity import _reader, document_marks, language_model, restore, toxicity_scores
from driftload.llm.words import blocks

ODD = [(1, None, None, None, "x"), (2, "", "en", "a", "x"), (2, "", "en", "a", "x"), (None, "some words\nsome words here", "en", None, "x"), (3, "w " * 60_000, None, "a", "x")]
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def documents(spark, data_root, folder="odd"):
    return spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))


def test_repeated_lines(spark, data_root):
    rows = [(r.doc_id, r.text) for r in documents(spark, data_root).collect()]
    last = float("inf")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(last if doc is None else doc)
    expected = [(d, None if t is None else "\n".join(x for x in t.split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == (last if d is None else d))) for d, t in rows]
    found = [(r.doc_id, r.text) for r in drop_repeated_lines(documents(spark, data_root)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_mix_meets_targets(spark, data_root):
    docs = documents(spark, data_root, "sf0.1")
    plan = mix_plan(docs).groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"), F.max("size").alias("largest"))
    rows = plan.collect()
    assert abs(sum(r.target for r in rows) / sum(r["size"] for r in rows) - 1.5) < 1e-6
    for r in rows:
        assert r.most <= 2 and r.target <= 2 * r["size"] and abs(r.taken - r.target) <= max(r.largest, 0.02 * r.target)


def test_quality_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    scored = quality_scores(documents(spark, data_root, "sf0.1"), labels).filter("held_out").join(labels, "doc_id")
    assert scored.filter((F.col("score") >= 0.7) == (F.col("quality") == 1)).count() >= 0.98 * scored.count() > 0


def test_hidden_words_are_restored(spark, data_root):
    model = language_model(documents(spark, data_root))
    assert [restore(w, model) for w in ("m0r0n", "1d10t", "$tup1d", "l.o.s.e.r", "scuuum")] == ["moron", "idiot", "stupid", "loser", "scum"]


def test_toxic_words_are_learned_and_found_when_hidden(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(5))
    rows = [(i, " ".join([word() for _ in range(60)] + (["You", "moron"] if i % 5 == 1 else []))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (10_000, "what a m0r0n"), (10_001, "m o r o n"), (10_002, "what a day"), (10_003, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 1)) for i, _ in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 1) for i, _ in rows)
    assert [scores[i] >= 0.5 for i in range(10_000, 10_004)] == [True, True, False, False]


def test_toxic_words_are_found_among_others_and_with_signs_at_their_edges(spark, data_root):
    """All texts with toxic words are made up for the test."""
    model = language_model(documents(spark, data_root, "sf0.01"))
    hidden = {
        "what a m o r o n": "moron", "y o u m o r o n": "moron", "y o u   m o r o n !": "moron", "m 0 r 0 n": "moron", "so m, o, r, o, n.": "moron",
        "an !diot": "idiot", "an !d10t!": "idiot", "@moron": "moron", "what an a$$": "ass", "l o s e r": "loser",
    }
    for text, word in hidden.items():
        for block in blocks(pa.array([text, "a day"]), folded=True):
            row, mark = document_marks(block, _reader(model))
        wanted = next(blocks(pa.array([word]), folded=True)).word_hashes[0]
        assert set(row[mark == wanted].tolist()) == {0}, text


def regular_text(rng):
    """Ten lines of ten words without repetition, made up for the test."""
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvwy") for _ in range(rng.randint(3, 8)))
    return "\n".join(" ".join(word() for _ in range(10)) + "." for _ in range(10))


def verdicts(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    return {r.doc_id: (r.base_failed, r.kept) for r in judged_documents(docs).collect()}


def test_junk_copies_that_make_up_a_third_are_outliers(spark):
    rng = random.Random(5)
    junk = " ".join(f"BUY{i} | NOW{i * 7} $$" for i in range(40))
    found = verdicts(spark, [junk if i % 3 == 0 else regular_text(rng) for i in range(600)])
    assert all(found[i] == (False, i % 3 != 0) for i in range(600))


def without_repeated_runs(words):
    """The words over and over, no three of them twice in the same order."""
    text, seen = words[:2], set()
    while new := [w for w in reversed(words) if (*text[-2:], w) not in seen]:
        seen.add((*text[-2:], new[0]))
        text.append(new[0])
    return text


def test_each_statistic_alone_makes_an_outlier(spark):
    rng = random.Random(6)
    plain = [regular_text(rng) for _ in range(8)]
    words = plain[7].split()
    odd = {
        "word_length": re.sub("([a-z]+)", r"\1\1\1", plain[0]),
        "symbols": plain[1].replace(" ", " ## "),
        "punctuation": plain[2].replace(" ", "--- "),
        "capitals": plain[3].upper(),
        "repeated_lines": "\n".join(without_repeated_runs(["fair", "words", "make", "few", "songs"])),
        "repeated_words": " ".join(words[:48] + [w for x in words[48:72] for w in ("over", "and", "again", x)]),
    }
    found = verdicts(spark, [regular_text(rng) for _ in range(400)] + list(odd.values()))
    assert all(found[i] == (False, True) for i in range(400))
    assert {name: found[400 + i] for i, name in enumerate(odd)} == dict.fromkeys(odd, (False, False))


def test_leaks_are_found_whole_and_paraphrased(spark, data_root):
    docs = documents(spark, data_root, "sf0.01")
    item = " ".join(f"term{i}" for i in range(30))
    loose = " ".join(f"term{i}" for i in range(30) if i not in (3, 8, 14))
    more = spark.createDataFrame([(90_000, f"so {item} it is"), (90_001, f"so {loose} it is"), (90_002, " ".join(f"term{i}" for i in range(8))), (None, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = leaked_passages(docs.select("doc_id", "text").unionByName(more), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(90_000, 7), (90_001, 7)}


def test_leaks_of_common_words_are_found(spark):
    rng = random.Random(4)
    common, rare = [f"common{i}" for i in range(12)], [f"rare{i}" for i in range(400)]
    shared, plain = " ".join(f"term{i}" for i in range(20)), " ".join(common[:8])
    filler = lambda n: " ".join(rng.sample(rare, n))
    # every document holds all common words, a third hold the first item, two hold the second in order
    texts = [f"{filler(30)} {shared if i % 3 == 0 else filler(20)} {' '.join(rng.sample(common, 12))} {filler(30)}" for i in range(298)]
    texts += [f"{filler(50)} {plain} {filler(50)}"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    others = [(10 + i, " ".join(rare[i * 20 : i * 20 + 20])) for i in range(20)]
    found = leaked_passages(docs, spark.createDataFrame([(1, shared), (2, plain), *others], "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.filter("overlap = 1").collect()}
    assert found == {(i, 1) for i in range(0, 298, 3)} | {(298, 2), (299, 2)}


def test_only_holders_of_short_common_items_are_found(spark):
    """Made-up texts of few common words: an item's words are easily found in order, but only a real copy counts."""
    rng = random.Random(8)
    words = [f"common{i}" for i in range(40)]
    texts = [[rng.choice(words) for _ in range(rng.randrange(20, 300))] for _ in range(300)]
    items = [[rng.choice(words) for _ in range(rng.randrange(4, 9))] for _ in range(20)]
    for i, item in enumerate(items[:5]):
        texts[i][7:7] = item
    holds = lambda text, item: any(text[i : i + len(item)] == item for i in range(len(text)))
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(x)) for i, x in rows], f"{key} long, text string")
    docs, long = table(enumerate(texts), "doc_id"), (99, [f"other{i}" for i in range(60)])
    for rows in (list(enumerate(items)), [*enumerate(items), long]):
        assert {(r.doc_id, r.item_id) for r in leaked_passages(docs, table(rows, "item_id")).collect()} == expected
    few = leaked_passages(docs.filter("doc_id < 5"), table([(0, items[0])], "item_id"))
    assert {(r.doc_id, r.item_id) for r in few.collect()} == {x for x in expected if x[0] < 5 and x[1] == 0}


def test_leaks_match_a_search_of_every_stretch(spark, data_root):
    """Every item against every stretch of every document, by a plain common subsequence."""
    docs = documents(spark, data_root, "sf0.001")
    bench = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet"))
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    items = {r.item_id: split(r.text) for r in bench.collect()}
    expected = set()
    for r in docs.collect():
        text = split(r.text)
        for item, words in items.items():
            held, span = set(words), len(words) * 3 // 2
            inside = [0, *accumulate(w in held for w in text)]
            starts = (i for i, w in enumerate(text) if w in held and inside[min(len(text), i + span)] - inside[i] >= 0.7 * len(words))
            if any(common(words, text[i : i + span]) >= 0.7 * len(words) for i in starts):
                expected.add((r.doc_id, item))
    found = {(r.doc_id, r.item_id) for r in leaked_passages(docs, bench).filter("overlap >= 0.7").collect()}
    assert found == expected and expected


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    for table in (docs, docs.filter("false")):
        n = table.count()
        assert quality_scores(table, labels).count() == toxicity_scores(table, labels).count() == judged_documents(table).count() == n
        assert drop_repeated_lines(table).count() == mix_plan(table).count() == n
        mixed_documents(table).collect()
        leaked_passages(table, bench).collect()
