"""Phrases whose words keep company far more often than chance, per language.

Frequent phrases are found length by length. A phrase can be frequent only if both
phrases one word shorter in it are, so each pass over the texts counts just those,
by their hashes and over the whole corpus. The last pass counts what is left by its
text. Tasks cut their rows into shards of bounded size. In the last pass they add up
the counts of their shards, so that a phrase found all over the corpus is sent once by
each task, not once for each shard.

What a pass found frequent travels as one bitmap of fixed size, set at the hashes. A
phrase that shares a hash or a bit with a frequent one is counted too and falls to the
exact threshold at the end, so clashes cost time, never results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.session import materialize

#: Bits of the candidate bitmap: 16 MB, whatever the corpus.
SLOTS = 1 << 27
#: Bytes of text in a shard; two or three workers share an executor's memory outside the heap.
SHARD_BYTES = 8 << 20
#: Rows sent to Spark at once.
SENT = 50_000
#: Phrases whose counts a task holds from one shard to the next; beyond that they are sent.
HELD = 500_000

#: What a byte is to the splitter: 0 part of a word, 1 blank between words, 2 end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of some texts, the text of each, and how many words follow it within the same piece."""
    ended = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    edges = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = LOWER[np.frombuffer(ended.buffers()[2], np.uint8)[edges[0] : edges[-1]]]
    kind = KIND[data]
    inside = kind == 0
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = turns[0::2], turns[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    row = np.searchsorted(edges - edges[0], starts, "right") - 1
    last = np.flatnonzero(np.diff(np.searchsorted(np.flatnonzero(kind == 2), starts), append=-1))
    places = np.arange(len(starts))
    return words, row, (last[np.searchsorted(last, places)] - places).astype(np.int32)


class Shard:
    """The words of some texts as numbers, with the lengths of the runs in which phrases may lie."""

    def __init__(self, slices: list[pa.RecordBatch]):
        langs = pa.chunked_array([x.column("lang") for x in slices], pa.string()).combine_chunks().dictionary_encode()
        self.langs = langs.dictionary
        lang, words, langs_of, room, first = langs.indices.to_numpy(), [], [], [], 0
        while slices:  # each slice is let go once it is split
            texts = slices.pop(0).column("text")
            found, row, following = _split(texts)
            words.append(found)
            langs_of.append(lang[first + row])
            room.append(following)
            first += len(texts)
        coded = pa.concat_arrays(words).dictionary_encode()
        self.words, self.word = coded.dictionary, coded.indices.to_numpy()
        self.lang, self.room = np.concatenate(langs_of), np.concatenate(room)

    def lang_sizes(self) -> np.ndarray:
        return np.bincount(self.lang, minlength=len(self.langs))

    @cached_property
    def lang_hashes(self) -> np.ndarray:
        return _hashes(self.langs)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return _hashes(self.words)

    def phrases(self, longest: int, keep) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first places, counts) of the phrases that ``keep(first places, length, counts)`` lets pass.

        A phrase is looked at only where both phrases one word shorter have passed.
        """
        at = np.arange(len(self.word), dtype=np.int32)
        code = np.full(len(at) + 1, -1, np.int32)
        key = self.lang.astype(np.int64) * max(1, len(self.words)) + self.word
        for length in range(1, longest + 1):
            first, same, counts = _groups(key)
            good = keep(at[first], length, counts)
            yield length, at[first][good], counts[good]
            passed = good[same]
            at, same = at[passed], same[passed]
            code[:] = -1
            code[at] = same
            longer = (code[at + 1] >= 0) & (self.room[at] >= length)
            at = at[longer]
            key = same[longer].astype(np.int64)
            key *= max(1, len(self.words))
            key += self.word[at + length]

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """A hash of each phrase of ``length`` words at the given places, and of its language."""
        h = self.lang_hashes[self.lang[at]]
        for i in range(length):
            h = _mixed(h) + self.word_hashes[self.word[at + i]]
        return _mixed(h)

    def places(self, length: int, frequent=None) -> np.ndarray:
        """Where phrases of ``length`` words begin; with ``frequent``, only those in which both shorter phrases pass it."""
        at = np.flatnonzero(self.room >= length - 1)
        if frequent is not None:
            for first in (0, 1):
                at = at[frequent(self.hashes(at + first, length - 1))]
        return at

    def spelled(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words at the given places, joined by blanks."""
        parts = [self.words.take(pa.array(self.word[at + i])) for i in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of each distinct value, the number of every element's value, and counts; ``np.unique`` takes twice the memory."""
    order = np.argsort(key, kind="stable")
    held = key[order]
    new = np.ones(len(key), bool)
    np.not_equal(held[1:], held[:-1], out=new[1:])
    del held
    edges = np.flatnonzero(new)
    same = np.empty(len(key), np.int32)
    same[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[edges], same, np.diff(edges, append=len(key))


def _hashes(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array([*values.to_pylist(), ""], object)[:-1], categorize=False)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, int]]:
    """The rows of all batches in slices of about ``size`` bytes of text."""
    for batch in batches:
        total = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = int(total[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(begin, end - begin), int(total[end - 1]) - before
            begin = end


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """The rows of one task in shards of about ``SHARD_BYTES``."""
    held: list[pa.RecordBatch] = []
    total = 0
    for piece, size in _slices(batches, SHARD_BYTES // 8):
        held.append(piece)
        total += size
        if total >= SHARD_BYTES:
            full, held, total = held, [], 0
            yield Shard(full)
    if held:
        yield Shard(held)


def _member(bitmap):
    """Whether the bits of some hashes are set in a broadcast bitmap."""
    bits = np.frombuffer(bitmap.value, np.uint8)

    def member(hashes: np.ndarray) -> np.ndarray:
        slots = hashes % np.uint64(SLOTS)
        return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return member


def _finder(lengths: tuple[int, ...], bitmap=None):
    """Counts each shard's phrases of the given lengths by hash; with ``bitmap``, only those whose shorter phrases are in it."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = bitmap and _member(bitmap)
        for shard in _shards(batches):
            for length in lengths:
                hashes, counts = np.unique(shard.hashes(shard.places(length, frequent), length), return_counts=True)
                for i in range(0, len(hashes), SENT):
                    columns = [pa.array(hashes[i : i + SENT].view(np.int64)), pa.array(counts[i : i + SENT])]
                    yield pa.RecordBatch.from_arrays(columns, names=["hash", "f"])
            del shard  # before the next one is made

    return found


def _summed(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for each phrase in some batches of counts."""
    table = pa.Table.from_batches(held)
    sums = table.group_by(table.column_names[:-1], use_threads=False).aggregate([("f", "sum")])
    return sums.rename_columns(table.column_names).to_batches(SENT)


def _counter(bitmap, known: int, longest: int):
    """Counts a task's phrases by text, up to ``known`` words only those in ``bitmap``; a null phrase counts all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _member(bitmap)
        names = ["lang", "phrase", "length", "f"]
        held: list[pa.RecordBatch] = []
        rows = 0
        for shard in _shards(batches):
            langs = len(shard.langs)
            held.append(pa.RecordBatch.from_arrays([shard.langs, pa.nulls(langs, pa.string()), pa.array(np.zeros(langs, np.int32)), pa.array(shard.lang_sizes())], names=names))

            def candidate(at: np.ndarray, length: int, _) -> np.ndarray:
                return frequent(shard.hashes(at, length)) if length <= known else np.ones(len(at), bool)

            for length, places, counts in shard.phrases(longest, candidate):
                for i in range(0, len(places), SENT):
                    at = places[i : i + SENT]
                    columns = [shard.langs.take(pa.array(shard.lang[at])), shard.spelled(at, length), pa.array(np.full(len(at), length, np.int32)), pa.array(counts[i : i + SENT])]
                    held.append(pa.RecordBatch.from_arrays(columns, names=names))
                    rows += len(at)
                    if rows >= HELD:
                        yield from held
                        held, rows = [], 0
            del shard, candidate  # before the counts are added up
            if held:
                held = _summed(held)
                rows = sum(batch.num_rows for batch in held)
        yield from held

    return counted


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each possible slot, set where a hash falls: ``SLOTS / 8`` bytes, however many rows there are."""
    slot = F.col("hash").bitwiseAND(SLOTS - 1) + 1  # the bitmap functions number positive values from 1
    placed = hashes.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    # dealt by bucket first, so that no task sends nearly empty parts of the whole bitmap
    parts = placed.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    whole = bytearray(SLOTS // 8)
    for r in parts.toLocalIterator():
        begin = (r.bucket - 1) * len(r.bits)
        whole[begin : begin + len(r.bits)] = r.bits
    return np.frombuffer(whole, np.uint8)


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, f) of every phrase found ``support`` times or more, and (lang, n), the words of each language.

    ``docs`` has ``text`` and ``lang``. A-Z are lower-cased. Texts are cut into
    pieces at ``.,;:!?`` and at line ends, pieces into words at blanks and tabs;
    phrases of one to ``longest`` words lie within one piece, and overlapping
    copies each count. Null texts have no words; a null language is ``und``.
    Repeated rows count each time; an empty table gives none.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    context = docs.sparkSession.sparkContext
    bits, bitmap, known = np.zeros(SLOTS // 8, np.uint8), None, max(2, longest - 1)
    for length in range(2, known + 1):
        # most words are frequent, so counting them first would spare few pairs
        lengths = (1, 2) if length == 2 else (length,)
        hashes = texts.mapInArrow(_finder(lengths, bitmap), "hash long, f long").groupBy("hash").agg(F.sum("f").alias("f"))
        bits = bits | _bitmap(hashes.filter(F.col("f") >= support))
        bitmap = context.broadcast(bits.tobytes())
    counts = texts.mapInArrow(_counter(bitmap, known, longest), "lang string, phrase string, length int, f long")
    counts = counts.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f")).filter((F.col("f") >= support) | (F.col("length") == 0))
    counts = materialize(counts, "phrases")
    return counts.filter("length > 0"), counts.filter("length = 0").select("lang", F.col("f").alias("n"))


def _part(begin, length) -> F.Column:
    return F.array_join(F.slice("words", begin, length), " ")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int | None = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of two words or more that chance explains least.

    ``a`` counts the phrase, ``n`` all words of the language. Every cut of a phrase
    into two parts, found ``l`` and ``r`` times, scores ``1000 * a * n / (l * r)``,
    rounded down; a phrase has its lowest score (ties: the earliest cut). A phrase
    that never occurs outside one longer frequent phrase is left out. Ranks go by
    score, then ``a``, both descending, then by the phrase's bytes; ``top`` (None: all)
    limits them. ``frequent_phrases`` says what counts as a phrase.
    """
    found, sizes = frequent_phrases(docs, support, longest)
    several = found.filter("length > 1").withColumn("words", F.split("phrase", " "))
    # A longer phrase as frequent as this one passes through one that is a single word longer.
    ends = F.explode(F.array(_part(F.lit(1), F.col("length") - 1), _part(F.lit(2), F.col("length") - 1)))
    swallowed = several.filter("length > 2").select("lang", ends.alias("phrase"), "f").distinct()
    cuts = several.join(swallowed, ["lang", "phrase", "f"], "left_anti").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "cut", _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    whole = F.expr("CAST(a AS DECIMAL(18, 0)) * 1000 * CAST(n AS DECIMAL(15, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.join(F.broadcast(sizes), "lang").withColumn("score", whole)
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("best")
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(lowest)
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
