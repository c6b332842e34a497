"""Glob rules, and idempotent stream sinks."""

from pyspark.sql import functions as F

from driftload.functions import text

GLOBS = ["gs://b/in/**", "gs://b/in/*.csv", "gs://b/in/?.csv", "gs://b/a.b/**/x.csv"]
# Made-up object paths, hidden names and literal dots included.
PATHS = [
    "gs://b/in/a.csv", "gs://b/in/x/y/a.csv", "gs://b/in/_tmp.csv", "gs://b/in/.up.csv", "gs://b/in/ab.csv",
    "gs://b/inx/a.csv", "gs://b/a.b/q/x.csv", "gs://b/aXb/q/x.csv", "gs://b/a.b/x.csv", "gs://b/in/a.csvx",
]


def test_globs(spark):
    df = spark.createDataFrame([(g, p) for g in GLOBS for p in PATHS], "g string, p string")
    matched = {(r.g, r.p) for r in df.where(F.regexp_like("p", text.glob_regex(F.col("g")))).collect()}
    assert {p for g, p in matched if g == "gs://b/in/**"} == {p for p in PATHS if p.startswith("gs://b/in/")}
    assert ("gs://b/in/*.csv", "gs://b/in/x/y/a.csv") not in matched
    assert ("gs://b/a.b/**/x.csv", "gs://b/aXb/q/x.csv") not in matched
