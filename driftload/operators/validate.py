"""Validation of stamped rows against target table descriptors.

The target table decides what it accepts: keys match its columns ignoring
case, no key may be unknown or matched twice, required columns must be
present, and every value must convert to its column's type. The first
failing rule names the refusal. Each target's descriptor is tiny (one row per
column) and broadcast to the rows, so the checks are higher-order functions
over two short arrays per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions import types

DEAD_LETTER_COLUMNS = (("table_row", "STRING"), ("failure_reason", "STRING"))


def described_columns(columns: DataFrame) -> DataFrame:
    """Descriptor rows with their Spark type, lower-cased name and required flag."""
    return columns.select(
        "table_name",
        F.col("ordinal").cast("int").alias("ordinal"),
        "column_name",
        "column_type",
        "column_mode",
        types.spark_type(F.col("column_type")).alias("sql_type"),
        (~types.is_required(F.col("column_mode"))).alias("nullable"),
    )


def target_schemas(columns: DataFrame) -> DataFrame:
    """One row per target table: ``cols`` sorted by ordinal."""
    described = described_columns(columns)
    col = F.struct(
        "ordinal",
        F.col("column_name").alias("name"),
        F.lower("column_name").alias("lname"),
        "sql_type",
        (~F.col("nullable")).alias("required"),
    )
    return described.groupBy("table_name").agg(F.sort_array(F.collect_list(col)).alias("cols"))


def _matching(rec: Column, lname: Column) -> Column:
    return F.filter(rec, lambda p: F.lower(p["name"]) == lname)


def refusal(rec: Column, cols: Column) -> Column:
    """First failing rule for a row (array of name/value pairs) against ``cols``, or null."""
    duplicate = F.get(F.filter(cols, lambda c: F.size(_matching(rec, c["lname"])) >= 2), 0)["name"]
    unknown = F.get(
        F.filter(rec, lambda p: ~F.exists(cols, lambda c: c["lname"] == F.lower(p["name"]))), 0
    )["name"]
    missing = F.get(
        F.filter(cols, lambda c: c["required"] & ~F.exists(rec, lambda p: F.lower(p["name"]) == c["lname"])), 0
    )["name"]
    bad = F.get(
        F.filter(
            cols,
            lambda c: F.exists(
                rec,
                lambda p: (F.lower(p["name"]) == c["lname"]) & ~types.converts(p["value"], c["sql_type"]),
            ),
        ),
        0,
    )["name"]
    return F.coalesce(
        F.concat(F.lit("duplicate_column:"), duplicate),
        F.concat(F.lit("unknown_column:"), unknown),
        F.concat(F.lit("missing_required:"), missing),
        F.concat(F.lit("bad_value:"), bad),
    )


def reject_split(rows: DataFrame, columns: DataFrame, record: str = "stamped") -> DataFrame:
    """Adds ``failure_reason`` (null means accepted) for each row against its ``output_table``.

    ``columns`` are the target descriptors, a fixed set of tables with a
    handful of columns each, so they are broadcast.
    """
    schemas = F.broadcast(target_schemas(columns))
    joined = rows.join(schemas, rows["output_table"] == schemas["table_name"], "left").drop("table_name")
    cols = F.coalesce(F.col("cols"), F.array().cast(schemas.schema["cols"].dataType))
    return joined.withColumn("failure_reason", refusal(F.col(record), cols)).drop("cols")


def value_of(rec: Column, column_name: str) -> Column:
    """The value of the pair whose name matches ``column_name`` ignoring case."""
    return F.get(_matching(rec, F.lit(column_name.lower())), 0)["value"]


def target_row(rec: Column, schema: list[tuple[str, str]]) -> list[Column]:
    """Typed columns, in table order, for an accepted row."""
    return [types.convert(value_of(rec, name), sql_type).alias(name) for name, sql_type in schema]


def cast_failures(rows: DataFrame, columns: DataFrame, record: str = "stamped") -> DataFrame:
    """Every (table, column, value) whose value fails a non-STRING column's type."""
    described = F.broadcast(
        described_columns(columns).where(F.col("sql_type") != "STRING").select(
            F.col("table_name"), "column_name", F.lower("column_name").alias("lname"), "sql_type"
        )
    )
    pairs = rows.select("output_table", F.explode(F.col(record)).alias("p")).select(
        "output_table", F.col("p.name").alias("key"), F.col("p.value").alias("value")
    )
    matched = pairs.join(
        described,
        (pairs["output_table"] == described["table_name"]) & (F.lower(pairs["key"]) == described["lname"]),
    )
    failing = matched.where(~types.converts(F.col("value"), F.col("sql_type")))
    return failing.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def descriptor_problems(columns: DataFrame) -> DataFrame:
    """Problems in target descriptors: unknown types, bad modes, clashing names, ordinal gaps."""
    described = described_columns(columns)
    unknown_type = described.where(F.col("sql_type").isNull()).select(
        "table_name", "ordinal", "column_name", F.lit("unknown_type").alias("problem")
    )
    bad_mode = described.where(
        F.col("column_mode").isNotNull() & ~F.upper("column_mode").isin(*types.MODES)
    ).select("table_name", "ordinal", "column_name", F.lit("bad_mode").alias("problem"))
    same_name = Window.partitionBy("table_name", F.lower("column_name")).orderBy("ordinal")
    duplicate = (
        described.withColumn("nth", F.row_number().over(same_name))
        .where(F.col("nth") > 1)
        .select("table_name", "ordinal", "column_name", F.lit("duplicate_name").alias("problem"))
    )
    gaps = (
        described.groupBy("table_name")
        .agg(F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi"), F.count_distinct("ordinal").alias("n"))
        .where((F.col("lo") != 1) | (F.col("hi") != F.col("n")))
        .select(
            "table_name",
            F.lit(None).cast("int").alias("ordinal"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit("ordinal_gap").alias("problem"),
        )
    )
    return unknown_type.unionByName(bad_mode).unionByName(duplicate).unionByName(gaps)


def table_layouts(columns: DataFrame, feeds: DataFrame) -> DataFrame:
    """Columns of every target and dead-letter table as they are created."""
    targets = described_columns(columns).select(
        "table_name", "ordinal", "column_name", F.col("sql_type").alias("data_type"), "nullable"
    )
    dead = feeds.select(F.col("dead_letter_table").alias("table_name")).distinct()
    dl_cols = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("ordinal"), F.lit(n).alias("column_name"), F.lit(t).alias("data_type"))
                for i, (n, t) in enumerate(DEAD_LETTER_COLUMNS)
            ]
        )
    )
    dead_rows = dead.select("table_name", dl_cols.alias("c")).select(
        "table_name", "c.ordinal", "c.column_name", "c.data_type", F.lit(False).alias("nullable")
    )
    return targets.unionByName(dead_rows)
