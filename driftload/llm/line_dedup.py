"""Lines repeated across documents, kept in one document only.

Each line becomes a hash with its document and position. The hashes are
range-partitioned and sorted by hash, document and position; one pass over each
partition meets the first document of every line before all others. What comes
back are bitmaps of the lines to keep, a few bytes a document, never text.

A line found in very many documents may fill several partitions. Whoever is
first in a partition is then not first overall, so each partition also reports
its first and last lines; those few rows decide over the documents at its edge.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from driftload.llm.words import blocks
from driftload.session import materialize

#: Rows without an id count as one document after all others.
LAST = (1 << 63) - 1
FOUND = "hash long, chars int, doc long, text_id long, line int, n_lines int"
#: role 0: a line to drop; 1: a line of the partition's first key and document; 2: the partition's last key and its first document
MARKED = FOUND + ", role int"


def _line_hasher(min_chars: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "text_id"))
            for block in blocks(batch.column("text"), folded=True):
                begin, end = block.lines
                first, last = np.searchsorted(block.starts, begin), np.searchsorted(block.starts, end) - 1
                full = np.flatnonzero(last >= first)
                chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                a, b = block.starts[first[full]], block.ends[last[full]]
                long_enough = chars[b] - chars[a] >= min_chars
                full, a, b = full[long_enough], a[long_enough], b[long_enough]
                row_lines = np.searchsorted(begin, block.edges)
                row = np.searchsorted(row_lines, full, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block.hashes(a, b).view(np.int64)),
                        pa.array((chars[b] - chars[a]).astype(np.int32)),
                        pa.array(docs[block.first + row]),
                        pa.array(texts[block.first + row]),
                        pa.array((full - row_lines[row]).astype(np.int32)),
                        pa.array(np.diff(row_lines)[row].astype(np.int32)),
                    ],
                    names=["hash", "chars", "doc", "text_id", "line", "n_lines"],
                )

    return hashed


def _later_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over sorted lines: those whose key an earlier document of this partition holds, and the partition's edges."""
    key = holder = head = tail = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h, n, d = (batch.column(c).to_numpy() for c in ("hash", "chars", "doc"))
        new = np.concatenate(([key != (h[0], n[0])], (h[1:] != h[:-1]) | (n[1:] != n[:-1])))
        group = np.cumsum(new)
        first = np.concatenate(([holder if holder is not None else 0], d[new]))[group]
        if head is None:
            head = (h[0], n[0], d[0])
        edge = (h == head[0]) & (n == head[1]) & (d == head[2])
        key, holder = (h[-1], n[-1]), first[-1]
        role = np.where(edge, 1, 0).astype(np.int32)
        out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(role)], names=[*batch.schema.names, "role"])
        yield out.filter(pa.array(edge | (d != first)))
        tail = (*key, holder)
    if tail:
        yield pa.RecordBatch.from_arrays(
            [pa.array([tail[0]], pa.int64()), pa.array([tail[1]], pa.int32()), pa.array([tail[2]], pa.int64()), pa.array([0], pa.int64()), *(pa.array([x], pa.int32()) for x in (0, 0, 2))],
            names=["hash", "chars", "doc", "text_id", "line", "n_lines", "role"],
        )


@F.pandas_udf(BinaryType())
def _bitmap(lines, n_lines):
    """Compressed bits, one a line, set where the line stays."""
    import pandas as pd

    def packed(dropped, n):
        keep = np.ones(n, bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([packed(x, n) for x, n in zip(lines, n_lines)], dtype=object)


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc, text_id, n_dropped, keep) for the rows of ``docs`` (doc_id, text, ...) that lose lines.

    A line's key is the line without ASCII white space at its ends, A-Z lower-cased.
    Keys of at least ``min_chars`` characters found in two documents or more stay in
    the smallest ``doc_id`` only, with all their lines there. ``keep`` is a zlib-compressed
    bitmap of the row's lines. ``doc`` is the id (null: the largest long; such rows count
    as one last document) and ``text_id`` is ``xxhash64(text)``: rows equal in both
    share one bitmap, and rows that share only the id are one document.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("text_id"), "text")
    lines = materialize(ids.mapInArrow(_line_hasher(min_chars), FOUND), "lines")
    order = ["hash", "chars", "doc"]
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = materialize(placed.mapInArrow(_later_documents, MARKED), "marked")
    # at most one key and document for each partition can have its first holder in an earlier one
    earlier = marked.filter("role = 2").groupBy("hash", "chars").agg(F.min("doc").alias("holder"))
    edge = marked.filter("role = 1").join(earlier, ["hash", "chars"]).filter("doc > holder").select(marked.columns)
    dropped = marked.filter("role = 0").unionByName(edge).select("doc", "text_id", "line", "n_lines").distinct()
    dropped = dropped.groupBy("doc", "text_id").agg(F.collect_list("line").alias("lines"), F.first("n_lines").alias("n"))
    return dropped.select("doc", "text_id", F.size("lines").alias("n_dropped"), _bitmap("lines", "n").alias("keep"))


def _keep_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, keep = batch.schema.get_field_index("text"), batch.column("_keep")
        texts = batch.column(at)
        changed = np.flatnonzero(pc.is_valid(keep).to_numpy(zero_copy_only=False))
        new = []
        for i in changed:
            lines = texts[i].as_py().split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep[i].as_py()), np.uint8), count=len(lines))
            new.append("\n".join([x for x, bit in zip(lines, bits) if bit]))
        if len(changed):
            mask = np.zeros(len(texts), bool)
            mask[changed] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))
        yield batch.set_column(at, batch.schema.field(at), texts).drop_columns(["_keep"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with the lines that ``repeated_line_bitmaps`` keeps, and the columns ``n_lines`` and ``n_dropped``.

    A null text has one empty line and stays null. Columns of those two names are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    maps = materialize(repeated_line_bitmaps(docs, min_chars), "bitmaps")
    maps = maps.select(F.col("doc").alias("_doc"), F.col("text_id").alias("_text"), F.col("n_dropped").cast("long").alias("n_dropped"), F.col("keep").alias("_keep"))
    same = (F.coalesce(docs["doc_id"], F.lit(LAST)) == maps["_doc"]) & (F.xxhash64(docs["text"]) == maps["_text"])
    n_lines = F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")), F.lit(0)) + 1
    marked = docs.withColumn("n_lines", n_lines.cast("long")).join(maps, same, "left").drop("_doc", "_text")
    marked = marked.withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0).cast("long")))
    return marked.mapInArrow(_keep_lines, marked.drop("_keep").schema)
