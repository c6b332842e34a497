"""Once-only admission by stem or by path (object names made up)."""

from driftload.operators import admission as adm
from landing_rows import make_landing


def decisions(spark, objects, locks=()):
    landing = make_landing(spark, objects, locks=locks)
    return {(r.object_path, r.generation): r.decision for r in adm.admission(landing).collect()}


def by_path(spark, objects):
    landing = make_landing(spark, objects)
    return {(r.object_path, r.generation): r.decision for r in adm.admission_by_path(landing).collect()}


def obj(path, t=0, generation=1, lines=(b"a", b"1")):
    return {"path": path, "discovered": t, "generation": generation, "lines": list(lines)}


def test_same_stem_in_two_folders(spark):
    objects = [obj("in/x/a.csv"), obj("in/y/a.csv")]
    assert decisions(spark, objects) == {("in/x/a.csv", 1): "admitted", ("in/y/a.csv", 1): "stem_taken"}
    assert set(by_path(spark, objects).values()) == {"admitted"}


def test_extension_does_not_change_the_stem(spark):
    got = decisions(spark, [obj("in/a.csv", 0), obj("in/a.txt", 30), obj("in/a.csv.gz", 60)])
    assert got == {("in/a.csv", 1): "admitted", ("in/a.txt", 1): "stem_taken", ("in/a.csv.gz", 1): "admitted"}


def test_rewrite_keeps_the_first_version(spark):
    objects = [obj("in/a.csv", 30, 2), obj("in/a.csv", 0, 1)]
    assert decisions(spark, objects) == {("in/a.csv", 1): "admitted", ("in/a.csv", 2): "stem_taken"}
    assert by_path(spark, objects) == {("in/a.csv", 1): "admitted", ("in/a.csv", 2): "path_taken"}


def test_locked_stem_and_hidden_names(spark):
    got = decisions(spark, [obj("in/a.csv"), obj("in/.x"), obj("in/_SUCCESS", lines=())], locks=["a.lock"])
    assert got == {("in/a.csv", 1): "locked", ("in/.x", 1): "admitted", ("in/_SUCCESS", 1): "admitted"}


def test_undiscovered_objects_and_folders_are_not_candidates(spark):
    got = decisions(spark, [obj("in/a.csv"), {"path": "in/b.csv", "discovered": None, "lines": [b"a"]}, obj("in/dir/", lines=())])
    assert got == {("in/a.csv", 1): "admitted"}


def test_stems(spark):
    df = spark.createDataFrame([("x/a.csv",), ("a.csv.gz",), (".x",), ("noext",), ("d/e.f/g",)], "p string")
    from driftload.functions import text

    assert [r[0] for r in df.select(text.stem(df.p)).collect()] == ["a", "a.csv", "", "noext", "g"]
