"""Marked spans of text: the shared frame of operators that find things inside whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: int, end: int>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def spans_of(docs: DataFrame, finder: Callable[[], Callable[[str], Iterable[Span]]]) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; ``finder()`` is called once a task and gives the function of a text."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _ARROW)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, spans {SPANS}")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def joined(kinds: Iterable[str] | None = None) -> Column:
    """``kind:start:end`` of the spans (of some kinds), joined by commas in their order."""
    spans = F.col("spans") if kinds is None else F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
