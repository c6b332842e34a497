import re
from collections import defaultdict
from itertools import permutations

from driftload.llm.filter_audit import filter_interactions


def fails(rows):
    """The filters that each document fails, in plain Python; rows are (id, text, language) with distinct ids."""
    smallest = {}
    for doc, text, _ in rows:
        smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    out = {}
    for doc, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": smallest[text] < doc,
        }
    return out


def brute_force(rows, good, toxic):
    """Every order of the filters run over the documents themselves."""
    failed, parts, out = fails(rows), defaultdict(list), []
    for doc, _, lang in rows:
        parts[lang or ""].append(doc)
    for part, ids in parts.items():
        removed_in_all, found = defaultdict(int), []
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {d for d in ids if failed[d][name]}
                gone = failing & left
                left -= gone
                removed_in_all[name] += len(gone)
                alone = sum(sum(failed[d].values()) == 1 for d in failing)
                found.append((name, order, step, len(left), len(gone), len(failing) - len(gone), alone, len(gone & good), len(gone & toxic)))
        out += [(part, *x[1:], removed_in_all[x[0]]) for x in found]
    return sorted(out)


def test_counts_match_runs_of_every_order(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    marks = labels.collect()
    good, toxic = {r.doc_id for r in marks if r.quality == 1}, {r.doc_id for r in marks if r.toxic == 1}
    assert sorted(map(tuple, filter_interactions(docs, labels).collect())) == brute_force(rows, good, toxic)


def test_odd_rows(spark):
    """Made-up documents: nulls, blanks, copies across languages, labels of unknown documents, clashing column names."""
    long = " ".join(f"word{i}" for i in range(250))
    rows = [(5, long, "x"), (3, long, "y"), (9, long, None), (1, None, "x"), (2, "", ""), (4, "A # B", "x"), (8, "A # B", "x"), (7, "the " * 50_000, "y"), (6, " \n", None)]
    docs = spark.createDataFrame([(*r, "z", True) for r in rows], "doc_id long, text string, lang string, part string, first boolean")
    labels = spark.createDataFrame([(5, 1, 0), (4, None, 1), (8, 1, 1), (77, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_interactions(docs, labels).collect())) == brute_force(rows, {5, 8, 77}, {4, 8, 77})
    assert filter_interactions(docs.limit(0), labels).count() == 0


def test_rows_that_share_an_id_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b #", "x"), (2, "a", "x"), (None, "c", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = {r.filter_order: r for r in filter_interactions(docs, labels).filter("step = 1").collect()}
    assert (first["DABCE"].removed, first["DABCE"].kept) == (1, 1)
    assert (first["EABCD"].removed, first["EABCD"].kept) == (1, 1)
