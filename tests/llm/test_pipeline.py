"""Each stage of the corpus pipeline on small made-up tables with odd rows."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _text string, n_lines int, copies string, toxicity int, others long, hash int"
PLAIN = " ".join(f"plain{i}" for i in range(200))
ROWS = [
    (1, f"{PLAIN}\nshared line of text\nmy own words here", "en", "a"),
    (2, f"shared line of text\n{PLAIN} end", None, None),
    (2, "another text under the same number", "en", "b"),
    (3, "a line said twice", "en", "a"),
    (3, "a line said twice", "en", "a"),
    (4, None, "en", "a"),
    (5, "", "en", None),
    (None, "nobody knows my number", "en", "b"),
    (6, " ".join(f"item{i}" for i in range(20)), "en", "b"),
]


@pytest.fixture()
def tables(spark, scratch_dir):
    spark.createDataFrame([(i, int(i % 2), int(i % 2)) for i in range(20)], "doc_id long, quality int, toxic int").filter("false").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, ROWS[-1][1])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return spark.createDataFrame([(*r, "t", 1, "c", 2, 3, 4) for r in ROWS], SCHEMA), scratch_dir


def left(spark, tables, name):
    docs, folder = tables
    stage = dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, docs, folder)
    assert out.columns == [c for c in docs.columns if c != "copies"] + ["copies"] if name == "source mixing" else out.columns == docs.columns
    extra = {(r._text, r.n_lines, r.toxicity, r.others, r.hash) for r in out.collect()}
    assert extra == {("t", 1, 2, 3, 4)}
    assert stage(spark, docs.filter("false"), folder).count() == 0
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


def rows_but(*gone):
    return sorted(((d, t) for i, (d, t, _, _) in enumerate(ROWS) if i not in gone), key=repr)


def test_toxicity(spark, tables):
    """Without labels nothing is known to be toxic."""
    assert left(spark, tables, "toxicity") == rows_but()


def test_repeated_lines(spark, tables):
    cut = [(d, f"{PLAIN} end" if i == 1 else t) for i, (d, t, _, _) in enumerate(ROWS)]
    assert left(spark, tables, "line dedup") == sorted(cut, key=repr)


def test_near_copies(spark, tables):
    """The copy goes, another text of the same number stays, and so does one of two equal rows."""
    assert left(spark, tables, "near-duplicates") == rows_but(1, 4)


def test_benchmark_leaks(spark, tables):
    assert left(spark, tables, "benchmark decontamination") == rows_but(8)


def test_mix(spark, tables):
    """Texts with words only, and no more of them than there are."""
    assert set(left(spark, tables, "source mixing")) <= {(d, t) for d, t, _, _ in ROWS if t}
