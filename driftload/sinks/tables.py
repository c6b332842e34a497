"""Catalog tables written by the loader, and idempotent commits into them.

Target and dead-letter tables are Parquet catalog tables partitioned by
``commit_id``. A commit replaces its own partition with ``INSERT OVERWRITE
... PARTITION (commit_id = ...)``, so a retried or replayed commit leaves the
table as a single attempt would. A target table that has no ``commit_id``
column gets plain appends.

``Warehouse`` maps the logical names used in feed options (``crm.deltas``)
to catalog identifiers, optionally under a name prefix, so that independent
runs can share one catalog without touching each other's tables.
"""

from __future__ import annotations

import logging
import uuid
from urllib.parse import unquote
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("driftload")

COMMIT = "commit_id"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Partitions that one statement drops.
DROPPED_AT_ONCE = 500


class MissingTableError(RuntimeError):
    """A target table that the loader must not create does not exist."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Warehouse:
    spark: SparkSession
    prefix: str = ""
    location: str | None = None

    @classmethod
    def isolated(cls, spark: SparkSession, location: str | None = None) -> "Warehouse":
        """A warehouse whose databases carry a fresh random prefix."""
        return cls(spark, prefix=f"r{uuid.uuid4().hex[:10]}_", location=location)

    def _parts(self, name: str) -> tuple[str, str]:
        db, _, table = name.rpartition(".")
        return self.prefix + (db or "default"), table

    def ident(self, name: str) -> str:
        db, table = self._parts(name)
        return f"{_quote(db)}.{_quote(table)}"

    def ensure_database(self, name: str) -> None:
        db, _ = self._parts(name)
        where = f" LOCATION '{self.location.rstrip('/')}/{db}.db'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}{where}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.ident(name))

    def require(self, name: str) -> None:
        if not self.exists(name):
            raise MissingTableError(f"target table {name} does not exist; create it before loading")

    def create(self, name: str, columns: Sequence[tuple[str, str]], comment: str = "") -> bool:
        """Create an empty table partitioned by commit; an existing table is left unchanged.

        Returns True when the table was created.
        """
        if self.exists(name):
            return False
        self.ensure_database(name)
        body = ", ".join(f"{_quote(c)} {t}" for c, t in columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.ident(name)} ({body}, {COMMIT} STRING) "
            f"USING parquet PARTITIONED BY ({COMMIT}) COMMENT '{comment.replace(chr(39), '')}'"
        )
        return True

    def drop(self, name: str) -> None:
        """Drop a table that this library made for its own use."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.ident(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.ident(name))

    def data_columns(self, name: str) -> list[str]:
        return [f.name for f in self.table(name).schema.fields if f.name != COMMIT]

    def drop_commits(self, name: str, commits: Iterable[str]) -> None:
        """Drop the partitions of ``commits``, many in one statement."""
        parts = [f"PARTITION ({COMMIT} = '{c}')" for c in sorted(commits)]
        for i in range(0, len(parts), DROPPED_AT_ONCE):
            self.spark.sql(f"ALTER TABLE {self.ident(name)} DROP IF EXISTS {', '.join(parts[i : i + DROPPED_AT_ONCE])}")

    def clear_commit(self, name: str, commit_id: str, rewritten: Collection[str] = ()) -> None:
        """Drop what an earlier attempt of this commit, or of its polls, left in the table.

        Partitions named in ``rewritten`` stay: the coming write replaces them.
        """
        if COMMIT not in self.table(name).columns:
            return
        held = [r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.ident(name)}").collect()]
        own = {v for v in map(unquote, held) if v == commit_id or v.startswith(f"{commit_id}.p")}
        self.drop_commits(name, own.difference(rewritten))

    def replace_commits(self, name: str, rows: DataFrame, commits: Sequence[str]) -> None:
        """Make ``rows``, which carry their ``commit_id``, all that the table holds of ``commits``."""
        self.write_commit(name, rows, "")
        held = {r[COMMIT] for r in rows.select(COMMIT).distinct().collect()}
        self.drop_commits(name, set(commits) - held)

    def write_commit(self, name: str, rows: DataFrame, commit_id: str) -> None:
        """Replace the table's ``commit_id`` partition with ``rows`` (matched by column name).

        Columns of ``rows`` the table does not have are ignored. Rows may carry
        their own ``commit_id`` column, in which case every commit present is
        replaced (dynamic partition overwrite) and ``commit_id`` is unused.
        """
        cols = self.data_columns(name)
        has_commit = COMMIT in self.table(name).columns
        view = f"commit_rows_{uuid.uuid4().hex}"
        if not has_commit:
            rows.select(*cols).write.insertInto(self.ident(name))
            return
        if COMMIT in rows.columns:
            # ``insertInto`` takes no options: without this setting it would replace the whole table.
            conf = rows.sparkSession.conf
            before = conf.get(OVERWRITE_MODE)
            conf.set(OVERWRITE_MODE, "dynamic")
            try:
                # together, a commit's rows make one file, or several if they are many
                rows.select(*cols, COMMIT).hint("rebalance", COMMIT).write.insertInto(self.ident(name), overwrite=True)
            finally:
                conf.set(OVERWRITE_MODE, before)
            return
        # The view lives in the rows' own session, which differs from
        # ``self.spark`` inside a streaming micro-batch.
        session = rows.sparkSession
        rows.select(*cols).createOrReplaceTempView(view)
        try:
            session.sql(
                f"INSERT OVERWRITE TABLE {self.ident(name)} PARTITION ({COMMIT} = '{commit_id}') "
                f"SELECT {', '.join(_quote(c) for c in cols)} FROM {view}"
            )
        finally:
            session.catalog.dropTempView(view)


def write_dead_letters(wh: Warehouse, name: str, rows: DataFrame, commit_id: str) -> None:
    """Append dead letters, creating the two-column table when it is missing."""
    wh.create(name, [("table_row", "STRING"), ("failure_reason", "STRING")], "dead letters")
    wh.write_commit(name, rows.where(F.col("failure_reason").isNotNull() & F.col("table_row").isNotNull()), commit_id)
