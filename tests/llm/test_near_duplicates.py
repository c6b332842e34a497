import os
import random
import re

from driftload.llm.near_duplicates import allowed_distance, index_masks, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, similarity):
    """Every pair of rows compared; rows that share an id are joined too."""
    sets = [shingles(text, width) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if rows[i][0] is None or rows[j][0] is None or not a or not b:
                continue
            same = rows[i][0] == rows[j][0]
            if same or min(len(a), len(b)) >= similarity * max(len(a), len(b)) and 100 * len(a & b) >= 100 * similarity * len(a | b):
                root[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            low[find(i)] = min(low.get(find(i), doc), doc)
    return sorted(((d, len(s), None if d is None else low[find(i)] if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def found(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=repr)


def test_components_match_comparison_of_all_pairs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(near_duplicates(docs, 3, 0.85)) == brute_force(rows, 3, 0.85)


def test_odd_rows_and_chains(spark):
    """Made-up texts: a chain of edits whose ends are not similar themselves, blanks, nulls and repeated rows."""
    words = [f"w{i}" for i in range(60)]
    chain = [(10 + k, " ".join([f"x{i}" if i < 2 * k else w for i, w in enumerate(words)])) for k in range(6)]
    rows = chain + [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (5, "one  TWO"), (None, "one two"), (6, words[0] * 40_000)]
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, component_id string, rep int")
    result = near_duplicates(docs, 3, 0.85)
    assert found(result) == brute_force(rows, 3, 0.85)
    assert {r.doc_id for r in result.filter("kept").collect()} == {None, 1, 2, 3, 4, 6, 10}


def test_group_of_edited_copies(spark):
    """Made-up copies of one text with few to many words replaced, so that only some are linked with its middle."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(d, " ".join(f"x{rng.random()}" if rng.random() < d % 7 / 60 else w for w in base)) for d in range(300)]
    rows += [(1000 + d, " ".join([*rows[d][1].split()[:-1], "end"])) for d in range(0, 300, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_duplicates(docs, 3, 0.85)) == brute_force(rows, 3, 0.85)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_finds_every_pair_within_the_distance():
    """Whatever symbols differ, some key leaves all of them out."""
    rng = random.Random(1)
    for similarity in (0.8, 0.85, 0.95):
        distance = allowed_distance(similarity)
        masks = [set(m) for m in index_masks(distance)]
        for _ in range(2000):
            differ = set(rng.sample(range(18), distance))
            assert any(not differ & m for m in masks)
