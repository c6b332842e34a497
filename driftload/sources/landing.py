"""The landing zone as tables: feeds, objects, their lines and the lock ledger.

A landing location is described by five tables:

* ``feed_options``: one row per feed (glob, lock location, poll seconds,
  target, dead-letter table, session gap, delimiter);
* ``target_columns``: the column descriptors of every target table;
* ``landed_files``: the object listing, one row per object version;
* ``file_lines``: the raw lines of every object, one row per line;
* ``lock_objects``: the ledger of stems admitted by earlier runs.

``Landing`` bundles them; the functions below attach each object to its feed
and each data line to its object, which every other operator starts from.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions import text

TABLE_NAMES = ("feed_options", "target_columns", "landed_files", "file_lines", "lock_objects")


@dataclass(frozen=True)
class FeedMatch:
    """The feeds' globs as one expression naming an object's feed, and their settings by feed name."""

    feed_name: Column
    settings: DataFrame

    def of(self, objects: DataFrame) -> DataFrame:
        """``objects`` with their feed and its settings; those of no feed are dropped."""
        named = objects.withColumn("feed_name", self.feed_name).where(F.col("feed_name").isNotNull())
        return named.join(F.broadcast(self.settings), "feed_name")


@dataclass(frozen=True)
class Landing:
    feeds: DataFrame
    columns: DataFrame
    objects: DataFrame
    lines: DataFrame | None
    locks: DataFrame | None
    match: FeedMatch | None = None  # prepared once for many polls; read from ``feeds`` when absent
    read_lines: Callable[[DataFrame], DataFrame] | None = None  # reads the lines of admitted objects where ``lines`` is None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the five tables from ``<data_dir>/<name>.parquet``."""

        def table(name: str) -> DataFrame:
            return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))

        return cls(
            feeds=table("feed_options"),
            # Descriptor rows equal in (table_name, ordinal) are copies.
            columns=table("target_columns").dropDuplicates(["table_name", "ordinal"]),
            objects=table("landed_files"),
            lines=table("file_lines"),
            locks=table("lock_objects"),
        )

    def only_feed(self, feed_name: str) -> "Landing":
        return replace(self, feeds=self.feeds.where(F.col("feed_name") == feed_name), match=None)


FEED_COLUMNS = (
    "feed_name",
    "delimiter",
    "gap_seconds",
    "poll_interval_seconds",
    "output_table",
    "dead_letter_table",
    "mutex_directory",
)


def feed_settings(feeds: DataFrame) -> DataFrame:
    """Feed options with the glob compiled to a regular expression."""
    return feeds.select(
        "feed_name",
        text.glob_regex(F.col("input_glob")).alias("glob_regex"),
        "delimiter",
        F.col("dedup_interval_seconds").cast("bigint").alias("gap_seconds"),
        "poll_interval_seconds",
        "output_table",
        "dead_letter_table",
        F.regexp_replace("mutex_directory", "/+$", "").alias("mutex_directory"),
    )


def feed_match(feeds: DataFrame, uri: Column | None = None) -> FeedMatch:
    """Match objects to the first feed (by name) whose glob matches ``uri``, by default ``gs://bucket/path``.

    The feed options are job configuration,
    one row per configured feed, so their globs are read once and compiled
    into a single ``CASE`` expression; the settings then join by feed name on
    a broadcast of those few rows. No nested-loop join, and the listing's
    size estimate stays that of the listing.
    """
    settings = feed_settings(feeds)
    globs = settings.select("feed_name", "glob_regex").orderBy("feed_name").collect()
    uri = text.object_uri(F.col("bucket"), F.col("object_path")) if uri is None else uri
    match = F.lit(None).cast("string")
    for row in reversed(globs):
        match = F.when(F.regexp_like(uri, F.lit(row.glob_regex)), F.lit(row.feed_name)).otherwise(match)
    return FeedMatch(match, settings.drop("glob_regex"))


def feed_objects(landing: Landing) -> DataFrame:
    """Objects whose ``gs://bucket/path`` matches a feed's glob, with that feed's settings.

    Names starting with '_' or '.' are kept and folder markers are included;
    callers drop what they do not need.
    """
    match = landing.match or feed_match(landing.feeds)
    return match.of(landing.objects).withColumn("source", text.file_name(F.col("object_path")))




def lines_per_object(lines: DataFrame) -> DataFrame:
    """``file_id, lines`` counted from the line table (partial aggregation first)."""
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
