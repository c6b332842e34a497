"""Target column types: descriptor names, Spark types and value conversion.

A target table is described by rows of ``(table_name, ordinal, column_name,
column_type, column_mode)``. Every value arrives as text and is converted to
the column's type when the row is written; a value that does not convert
refuses the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Descriptor type names (compared ignoring case) and the Spark SQL type each
# one is stored as.
SPARK_TYPE_BY_NAME = {
    "STRING": "STRING",
    "INT64": "BIGINT",
    "INTEGER": "BIGINT",
    "FLOAT64": "DOUBLE",
    "FLOAT": "DOUBLE",
    "NUMERIC": "DECIMAL(38,9)",
    "BOOL": "BOOLEAN",
    "BOOLEAN": "BOOLEAN",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP",
}

# Accepted column modes, compared ignoring case; a missing mode is NULLABLE.
MODES = ("REQUIRED", "NULLABLE")

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def spark_type(type_name: Column) -> Column:
    """Spark SQL type name for a descriptor type name, null when unknown."""
    mapping = F.create_map(*[F.lit(x) for kv in SPARK_TYPE_BY_NAME.items() for x in kv])
    return F.try_element_at(mapping, F.upper(type_name))


def is_required(mode: Column) -> Column:
    return F.coalesce(F.upper(mode) == "REQUIRED", F.lit(False))


def _utc_text(value: Column) -> Column:
    """Timestamp text with an explicit zone; text without one is read as UTC."""
    return F.when(value.rlike(_HAS_ZONE), value).otherwise(F.concat(value, F.lit("Z")))


def converts(value: Column, sql_type: Column) -> Column:
    """True when ``value`` is valid text for the Spark type ``sql_type``.

    Nothing is trimmed, and the empty string converts only to STRING.
    """
    return (
        F.when(sql_type == "STRING", F.lit(True))
        .when(sql_type == "BIGINT", value.rlike(_INT) & value.try_cast("bigint").isNotNull())
        .when(sql_type == "DOUBLE", value.rlike(_DECIMAL) & value.try_cast("double").isNotNull())
        .when(sql_type == "DECIMAL(38,9)", value.rlike(_DECIMAL) & value.try_cast("decimal(38,9)").isNotNull())
        .when(sql_type == "BOOLEAN", F.lower(value).isin("true", "false"))
        .when(sql_type == "DATE", value.rlike(_DATE) & value.try_cast("date").isNotNull())
        .when(sql_type == "TIMESTAMP", value.rlike(_TIMESTAMP) & _utc_text(value).try_cast("timestamp").isNotNull())
        .otherwise(F.lit(False))
    )


def convert(value: Column, sql_type: str) -> Column:
    """Convert text already known to be valid for ``sql_type``."""
    if sql_type == "STRING":
        return value
    if sql_type == "BOOLEAN":
        return F.lower(value) == "true"
    if sql_type == "TIMESTAMP":
        return _utc_text(value).try_cast("timestamp")
    return value.try_cast(sql_type.lower())
