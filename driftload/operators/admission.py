"""Once-only file admission against a lock ledger.

A file is loaded at most once per identity. The identity is its *stem* (file
name without its last extension) when compared with the lock ledger, or its
full ``gs://bucket/path`` when admitting by path. Within one run, objects are
taken in ``(discovered_at, object_path, generation)`` order and only the first
object of an identity is admitted.

The first object of a stem comes from a partial aggregate that is joined back, so
a marker name like ``_SUCCESS``, which every folder of every feed may hold, never
gathers all its objects in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions import text
from driftload.sources.landing import Landing, feed_objects

ADMITTED = "admitted"
LOCKED = "locked"
STEM_TAKEN = "stem_taken"
PATH_TAKEN = "path_taken"

ARRIVAL_ORDER = ("discovered_at", "object_path", "generation")


def candidate_objects(landing: Landing) -> DataFrame:
    """Feed objects that a listing poll has seen, folder markers left out."""
    objects = feed_objects(landing)
    return objects.where(F.col("discovered_at").isNotNull() & ~text.is_folder(F.col("object_path"))).withColumn(
        "stem", text.stem(F.col("object_path"))
    )


def lock_names(locks: DataFrame) -> DataFrame:
    """``(lock_dir, lock_name)`` pairs of a lock-object listing (bucket, lock_name)."""
    return locks.select(F.concat(F.lit("gs://"), F.col("bucket")).alias("lock_dir"), F.col("lock_name"))


def decide(candidates: DataFrame, held: DataFrame | None) -> DataFrame:
    """Mark each candidate 'locked', 'admitted' or 'stem_taken'.

    ``held`` lists ``(lock_dir, lock_name)`` of existing locks, or is None for
    a fresh, empty ledger. Stems compete within one lock location
    (``mutex_directory``), case included.
    """
    first = candidates.groupBy(F.col("mutex_directory").alias("_dir"), F.col("stem").alias("_stem")).agg(
        F.min(F.struct(*ARRIVAL_ORDER, "file_id"))["file_id"].alias("first_file_id")
    )
    same = candidates["mutex_directory"].eqNullSafe(first["_dir"]) & (candidates["stem"] == first["_stem"])
    ranked = candidates.join(first, same, "left").drop("_dir", "_stem")
    if held is not None:
        held = held.select("lock_dir", "lock_name").distinct().withColumn("locked", F.lit(True))
        ranked = ranked.join(
            held,
            (ranked["mutex_directory"] == held["lock_dir"])
            & (F.concat(ranked["stem"], F.lit(".lock")) == held["lock_name"]),
            "left",
        ).drop("lock_dir", "lock_name")
    else:
        ranked = ranked.withColumn("locked", F.lit(None).cast("boolean"))
    decision = (
        F.when(F.col("locked"), F.lit(LOCKED))
        .when(F.col("file_id") == F.col("first_file_id"), F.lit(ADMITTED))
        .otherwise(F.lit(STEM_TAKEN))
    )
    return ranked.withColumn("decision", decision).drop("locked", "first_file_id")


def admission(landing: Landing, extra_locks: DataFrame | None = None) -> DataFrame:
    """Every candidate object with its decision against the landing's lock ledger.

    ``extra_locks`` (``lock_dir, lock_name``) adds locks written by this
    library's own runs to the ``lock_objects`` listing.
    """
    held = lock_names(landing.locks)
    if extra_locks is not None:
        held = held.unionByName(extra_locks.select("lock_dir", "lock_name"))
    return decide(candidate_objects(landing), held)


def admission_across_feeds(feeds: DataFrame, objects: DataFrame, locks: DataFrame) -> DataFrame:
    """Every object with its decision for each feed whose glob matches it, and what won its lock.

    ``feeds`` (feed_name, input_glob, mutex_directory) may overlap. A stem is
    taken per lock file, ``mutex_directory/stem.lock``, case included: feeds that
    share a lock location compete for it, others do not. ``locks`` lists the
    ``lock_path`` of existing locks; locked stems have no winner. The first in
    order of arrival, then file id and feed name, is admitted.
    """
    uri = text.object_uri(F.col("bucket"), F.col("object_path"))
    # the feeds are job configuration, a row each: one expression lists those that match
    config = feeds.select("feed_name", text.glob_regex(F.col("input_glob")).alias("glob"), "mutex_directory").collect()
    matches = [
        F.when(F.regexp_like(uri, F.lit(f.glob)), F.struct(F.lit(f.feed_name).alias("feed_name"), F.lit(f.mutex_directory).alias("dir")))
        for f in config
    ]
    seen = objects.where(F.col("discovered_at").isNotNull() & ~text.is_folder(F.col("object_path")))
    judged = seen.select("file_id", *ARRIVAL_ORDER, F.explode(F.array_compact(F.array(*matches))).alias("feed")).select(
        "file_id",
        *ARRIVAL_ORDER,
        "feed.feed_name",
        F.concat("feed.dir", F.lit("/"), text.stem(F.col("object_path")), F.lit(".lock")).alias("lock_path"),
    )
    free = judged.join(locks.select("lock_path").distinct(), "lock_path", "left_anti")
    winners = free.groupBy("lock_path").agg(F.min(F.struct(*ARRIVAL_ORDER, "file_id", "feed_name")).alias("first"))
    winners = winners.select("lock_path", F.col("first.feed_name").alias("winner_feed"), F.col("first.file_id").alias("winner_file_id"))
    won = (F.col("file_id") == F.col("winner_file_id")) & (F.col("feed_name") == F.col("winner_feed"))
    decision = F.when(F.col("winner_file_id").isNull(), F.lit(LOCKED)).when(won, F.lit(ADMITTED)).otherwise(F.lit(STEM_TAKEN))
    return judged.join(winners, "lock_path", "left").select(
        "feed_name", "file_id", "lock_path", decision.alias("decision"), "winner_feed", "winner_file_id"
    )


def new_locks(decisions: DataFrame) -> DataFrame:
    """Lock rows for admitted objects: ``lock_name = stem + '.lock'``."""
    return decisions.where(F.col("decision") == ADMITTED).select(
        F.concat(F.col("stem"), F.lit(".lock")).alias("lock_name"),
        "file_id",
        F.col("mutex_directory").alias("lock_dir"),
        "object_path",
        "discovered_at",
        "feed_name",
    )


def admission_by_path(landing: Landing) -> DataFrame:
    """Admit by full object identity against a fresh ledger; rewrites of a path stay skipped."""
    candidates = candidate_objects(landing).withColumn(
        "identity", text.object_uri(F.col("bucket"), F.col("object_path"))
    )
    first = Window.partitionBy("identity").orderBy(*ARRIVAL_ORDER)
    return candidates.withColumn(
        "decision",
        F.when(F.row_number().over(first) == 1, F.lit(ADMITTED)).otherwise(F.lit(PATH_TAKEN)),
    )


def stems_of_landed(landing: Landing) -> DataFrame:
    """Distinct stems of every landed object that is not a folder marker."""
    objects = landing.objects.where(~text.is_folder(F.col("object_path")))
    return objects.select(text.stem(F.col("object_path")).alias("stem")).distinct()
