"""Whole files loaded in the encoding that their sender declared.

Each file is turned into UTF-8 and split into lines; from there on the rules of the
ingest hold. A byte that is invalid in the declared encoding spoils its own line only.
"""

from __future__ import annotations

import codecs
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions import text
from driftload.operators import records
from driftload.plans import ingest
from driftload.session import materialize
from driftload.sinks.tables import Warehouse
from driftload.sources.landing import Landing, feed_settings

UTF8, UTF16 = "utf-8", "utf-16"
RECODED = {"iso-8859-1": "latin-1", "windows-1252": "cp1252", UTF16: "utf-16-be"}

INVALID_TEXT = "invalid_text"
UNKNOWN_ENCODING = "unknown_encoding"


def _mark_invalid(error: UnicodeError) -> tuple[str, int]:
    return "\udcff", error.end  # written below as the byte FF, which UTF-8 never holds


def to_utf8(content: bytes | None, encoding: str) -> bytes | None:
    """``content`` in UTF-8, with the byte FF in place of what ``encoding`` can't decode."""
    if content is None:
        return None
    codec = RECODED[encoding]
    if encoding == UTF16 and content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        codec = "utf-16-le" if content[:2] == codecs.BOM_UTF16_LE else codec
        content = content[2:]
    codecs.register_error("driftload.mark_invalid", _mark_invalid)
    return bytes(content).decode(codec, "driftload.mark_invalid").encode("utf-8", "surrogateescape")


def split_lines(content: Column) -> Column:
    """The lines of a file's bytes, ended by LF, CR or CRLF only; an empty rest after the last end is no line."""
    # Latin-1 maps every byte to one character and back, so invalid bytes survive the split
    parts = F.split(F.decode(content, "ISO-8859-1"), "\r\n|\r|\n", -1)
    whole = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.transform(whole, lambda line: F.encode(line, "ISO-8859-1"))


def encoded_lines(exports: DataFrame) -> DataFrame:
    """(file_id, line_no, raw): every line, in UTF-8, of the files whose encoding is known."""
    encoding = F.lower(F.coalesce("encoding", F.lit(UTF8)))
    known = exports.withColumn("encoding", encoding).where(F.col("encoding").isin(UTF8, *RECODED))
    recode = F.udf(to_utf8, "binary", useArrow=False)  # whole files: in small batches
    other = recode(F.when(F.col("encoding") != UTF8, F.col("content")), F.col("encoding"))
    whole = known.select("file_id", F.when(F.col("encoding") == UTF8, F.col("content")).otherwise(other).alias("content"))
    lines = whole.select("file_id", F.posexplode(split_lines(F.col("content"))).alias("position", "raw"))
    return lines.select("file_id", (F.col("position") + 1).cast("bigint").alias("line_no"), "raw")


def load_exports(
    spark: SparkSession, wh: Warehouse, feeds: DataFrame, columns: DataFrame, exports: DataFrame, commit_id: str | None = None
) -> DataFrame:
    """Append the rows of whole files to their feeds' tables, which must exist; dead-letter tables are created.

    ``exports`` holds (file_id, feed_name, file_name, encoding, content); no encoding means
    UTF-8. Every file is loaded. Of a feed's equal records the first by file and line is
    written. A file in an unknown encoding gives one dead letter, with line 0; files of
    unknown feeds are left out. Repeating a ``commit_id`` replaces what it wrote. Returns
    (file_id, line_no, table_name, failure_reason, payload) for every row written.
    """
    commit_id = commit_id or f"exports-{uuid.uuid4().hex}"
    landing = Landing(feeds, columns, None, materialize(encoded_lines(exports), "lines"), None)
    files = exports.join(F.broadcast(feed_settings(feeds).drop("glob_regex")), "feed_name").select(
        "file_id", "feed_name", "delimiter", "gap_seconds", "output_table", "dead_letter_table",
        F.col("file_name").alias("source"),
        F.lower("encoding").alias("encoding"),
        # copies found at one instant are taken in this order: all paths equal, then by file
        F.lit("").alias("object_path"),
        F.col("file_id").alias("generation"),
        F.current_timestamp().alias("discovered_at"),
    )
    reason = F.when(F.col("failure_reason") == records.INVALID_UTF8, INVALID_TEXT).otherwise(F.col("failure_reason"))
    keyed = records.keyed_lines(landing, files).withColumn("failure_reason", reason)
    unknown = files.where(~F.col("encoding").isin(UTF8, *RECODED)).select(
        "file_id",
        F.lit(0).cast("bigint").alias("line_no"),
        "feed_name",
        "discovered_at",
        F.lit(ingest.MALFORMED).alias("route"),
        F.col("dead_letter_table").alias("table_name"),
        F.lit(UNKNOWN_ENCODING).alias("failure_reason"),
        records.malformed_line_row(F.lit(b""), F.col("source")).alias("table_row"),
    )
    outcomes = ingest.row_outcomes(keyed, columns, keep=["record"]).unionByName(unknown, allowMissingColumns=True)
    outcomes = materialize(outcomes, "outcomes")
    setup = ingest.TableSetup.prepare(wh, landing)
    for table in setup.tables:
        wh.write_commit(table, ingest.table_rows(outcomes, table, setup), commit_id)
    payload = F.when(F.col("record").isNotNull(), text.pairs_json(F.col("record")))
    return outcomes.select("file_id", "line_no", "table_name", "failure_reason", payload.alias("payload"))


def load_encoded_exports(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Load the files of ``encoded_exports`` into newly created tables."""
    wh, landing = wh or Warehouse.isolated(spark), Landing.read(spark, data_dir)
    ingest.create_tables(wh, landing)
    return load_exports(spark, wh, landing.feeds, landing.columns, spark.read.parquet(f"{data_dir}/encoded_exports.parquet"))
