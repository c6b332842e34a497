"""Column expressions for the loader's plain-split CSV dialect.

Everything here returns a ``Column`` built from built-in Spark functions, so
it runs inside whole-stage code generation on the executors. No Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decoded(raw: Column) -> Column:
    """Reinterpret stored line bytes as a string without validating them."""
    return raw.cast("string")


def is_utf8(raw: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(decoded(raw))


def decoded_lossy(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(decoded(raw))


def split_fields(text: Column, delimiter: Column) -> Column:
    """Split a line the way ``java.lang.String.split(regex)`` does.

    The delimiter is a regular expression. Trailing empty strings are
    dropped, so ``"1,"`` gives ``["1"]`` and ``","`` gives ``[]``; an empty
    line gives ``[""]``. Nothing is unquoted or trimmed.
    """
    parts = F.split(text, delimiter, -1)
    last_filled = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, last_filled))


def file_name(path: Column) -> Column:
    """The last '/'-separated segment of an object path, exactly as stored."""
    return F.substring_index(path, "/", -1)


def stem(path: Column) -> Column:
    """The file name up to its last '.', or the whole name when it has none.

    ``x/a.csv`` and ``a.txt`` share stem ``a``; ``a.csv.gz`` has stem
    ``a.csv``; ``.x`` has the empty stem.
    """
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def is_folder(path: Column) -> Column:
    return path.endswith("/")


def object_uri(bucket: Column, path: Column) -> Column:
    """Full identity of an object: ``gs://bucket/path``."""
    return F.concat(F.lit("gs://"), bucket, F.lit("/"), path)


def glob_regex(glob: Column) -> Column:
    """Translate a path glob to an anchored Java regular expression.

    ``*`` and ``?`` stay within one '/' segment and ``**`` crosses segments.
    Every other character is literal.
    """
    escaped = F.regexp_replace(glob, r"([.^$+(){}\[\]|\\])", r"\\$1")
    double = F.regexp_replace(escaped, r"\*\*", "\u0000")
    single = F.regexp_replace(F.regexp_replace(double, r"\*", "[^/]*"), r"\?", "[^/]")
    return F.concat(F.lit("^"), F.regexp_replace(single, "\u0000", ".*"), F.lit("$"))


def reason_kind(reason: Column) -> Column:
    """``'unknown_column:x'`` -> ``'unknown_column'``."""
    return F.substring_index(reason, ":", 1)


def pairs_json(pairs: Column) -> Column:
    """Render an array of (name, value) structs with distinct names as compact JSON.

    Keys keep the array's order and every value is a JSON string; control
    characters use short escapes or upper-case ``\\u00XX`` and all other
    characters are written as-is.
    """
    return F.to_json(F.map_from_entries(pairs))


def pair(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))
