"""Dead letters loaded after their column names are corrected.

A renamed header ('email_address' for 'email') refuses every row of its files.
Once the new names are known, the refused rows can be loaded from the dead-letter
table itself; the files need not be read again.

A repeated run, or one redone after a crash, loads nothing twice. Loaded rows go
to a commit of the target named after the letters' own commit and the names
applied, written before the letters are removed: whatever was left half done is replaced.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions import text
from driftload.operators import records, validate
from driftload.plans import ingest
from driftload.session import materialize
from driftload.sinks.tables import COMMIT, Warehouse
from driftload.sources.landing import Landing

#: Lines that never became records: they have no names to correct.
MALFORMED_REASONS = (records.INVALID_UTF8, records.SHORT_ROW)


def targets_of_letters(feeds: DataFrame) -> dict[str, str]:
    """The table that each dead-letter table's rows were meant for."""
    found: dict[str, str] = {}
    for r in feeds.select("dead_letter_table", "output_table").distinct().collect():
        if found.setdefault(r.dead_letter_table, r.output_table) != r.output_table:
            raise ValueError(f"{r.dead_letter_table} holds letters of several tables; it can't be told which")
    return found


def judged_letters(letters: DataFrame, target: str, columns: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Adds ``stamped``, the renamed record, and ``loads``, whether ``target`` accepts it, to dead letters."""
    known = F.create_map(*(F.lit(x) for pair in renames.items() for x in pair)) if renames else F.create_map().cast("map<string,string>")
    pairs = F.map_entries(F.from_json("table_row", "map<string,string>"))
    renamed = F.transform(pairs, lambda p: text.pair(F.coalesce(F.try_element_at(known, p["key"]), p["key"]), p["value"]))
    rows = letters.withColumnRenamed("failure_reason", "reason").withColumns({"stamped": renamed, "output_table": F.lit(target)})
    checked = validate.reject_split(rows, columns)
    loads = F.col("failure_reason").isNull() & F.col("stamped").isNotNull() & ~F.col("reason").isin(*MALFORMED_REASONS)
    return checked.withColumn("loads", loads).drop("failure_reason", "output_table").withColumnRenamed("reason", "failure_reason")


def redrive(spark: SparkSession, wh: Warehouse, feeds: DataFrame, columns: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Load the dead letters that their target accepts once keys are renamed; all others stay as they are.

    ``renames`` maps keys, matched exactly, to new names. Letters are judged one by
    one and never compared, so equal letters each count. Returns (table_name,
    table_row, failure_reason) for every letter there was: the table that holds it now,
    its row (renamed if loaded) and its reason (null if loaded).
    """
    names = hashlib.sha1(json.dumps(sorted(renames.items())).encode()).hexdigest()[:12]
    out = None
    for dead, target in sorted(targets_of_letters(feeds).items()):
        wh.require(target)
        judged = materialize(judged_letters(wh.table(dead), target, columns, renames), "letters")
        loaded = judged.where("loads")
        touched = [r[COMMIT] for r in loaded.select(COMMIT).distinct().collect()]
        if touched:
            row = validate.target_row(F.col("stamped"), ingest._target_schema(wh, columns, target))
            wh.write_commit(target, loaded.select(*row, F.concat(COMMIT, F.lit(f".redriven-{names}")).alias(COMMIT)), "")
            left = judged.where(~F.col("loads") & F.col(COMMIT).isin(touched))
            wh.replace_commits(dead, left, touched)
        now = judged.select(
            F.when(F.col("loads"), F.lit(target)).otherwise(F.lit(dead)).alias("table_name"),
            F.when(F.col("loads"), text.pairs_json(F.col("stamped"))).otherwise(F.col("table_row")).alias("table_row"),
            F.when(~F.col("loads"), F.col("failure_reason")).alias("failure_reason"),
        )
        out = now if out is None else out.unionByName(now)
    return out


#: Names that later headers use for columns of the target tables.
CORRECTED_NAMES = {"email_address": "email", "amount_eur": "amount", "\ufeffcontact_id": "contact_id"}


def redrive_dead_letters(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Run the ingest, then load the letters that ``CORRECTED_NAMES`` puts right."""
    wh, landing = wh or Warehouse.isolated(spark), Landing.read(spark, data_dir)
    ingest.create_tables(wh, landing)
    ingest.ingest_batch(spark, wh, landing)
    return redrive(spark, wh, landing.feeds, landing.columns, CORRECTED_NAMES)
