"""Remove every byte that lies in a string of 100 bytes which also starts earlier.

All strings of ``LENGTH`` bytes in the corpus are judged, without moving each of them:

1. Every such string picks its *anchor*, the piece of ``PIECE`` bytes in it with the smallest
   hash. Equal strings pick the same anchor, and neighbouring strings mostly share one, so a
   text falls into few stretches of strings with a common anchor.
2. Only stretches whose anchor occurs again anywhere can hold repeats. Of stretches with equal
   bytes, all but the first are repeats as a whole.
3. A string reaches at least ``SIDE`` bytes beyond its anchor on one side. First stretches
   that share their anchor and these bytes, before or after it, with different ones are
   compared string by string.

The order of strings is that of their document's id, then of their start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.words import byte_sums, hash_between, text_bytes, text_slices

LENGTH, PIECE = 100, 40
SIDE = (LENGTH - PIECE) // 2
_CHOICES = LENGTH - PIECE + 1


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text, first start and number of starts of each stretch, and
    32-bit hashes of the bytes before and after its anchor (0 where the text ends there)."""
    n = len(data)
    starts = np.arange(max(0, n - LENGTH + 1))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + LENGTH <= offsets[text + 1]
    if not inside.any():
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 5
    sums = byte_sums(data)
    at = np.arange(n - PIECE + 1)
    pieces = hash_between(sums, at, at + PIECE)
    # the smallest of the next 2, 4, 8 ... pieces; the position in the low bits settles ties
    least, width = (pieces & ~np.uint64((1 << 28) - 1)) | at.astype(np.uint64), 1
    while 2 * width <= _CHOICES:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = _CHOICES - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    anchor = (least[: len(starts)] & np.uint64((1 << 28) - 1)).astype(np.int64)
    starts, text, anchor = starts[inside], text[inside], anchor[inside]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(starts)])
    low = starts[first]
    text, anchor = text[first], anchor[first]
    content, after = hash_between(sums, low, low + count - 1 + LENGTH), anchor + PIECE
    sides = []
    for start, fits in ((anchor - SIDE, anchor - SIDE >= offsets[text]), (after, after + SIDE <= offsets[text + 1])):
        start = np.where(fits, start, 0)
        side = hash_between(sums, start, np.minimum(start + SIDE, n)) >> np.uint64(32) | np.uint64(1)
        sides.append(np.where(fits, side, 0).astype(np.int64))
    return pieces[anchor], content, text, low - offsets[text], count, *sides


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            anchor, content, text, start, count, before, after = stretches(*text_bytes(part["text"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), part["doc_id"].take(pa.array(text)), pa.array(start), pa.array(count), pa.array(before << 32 | after)],
                ["anchor", "content", "doc_id", "start", "count", "sides"],
            )


def _stretch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches."""
    for batch in batches:
        for part in text_slices(batch):
            rows, of = [], []
            for i, (text, listed) in enumerate(zip(part["text"].to_pylist(), part["stretches"].to_pylist())):
                raw = text.encode()
                rows += [(r["anchor"], r["start"], raw[r["start"] : r["start"] + r["count"] - 1 + LENGTH]) for r in listed]
                of += [i] * len(listed)
            anchor, start, data = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), part["doc_id"].take(pa.array(of, pa.int64())), pa.array(start, pa.int64()), pa.array(data, pa.binary())],
                ["anchor", "doc_id", "start", "bytes"],
            )


def _single_repeats(rows: DataFrame) -> DataFrame:
    """Runs of strings in the given stretches that occur earlier in another one.

    Equal strings have one anchor, so one shuffle of the stretches' bytes by anchor serves all
    steps; single strings only exist within a task."""
    hashes = F.transform(F.sequence(F.lit(1), F.length("bytes") - LENGTH + 1), lambda i: F.xxhash64(F.substring("bytes", i, F.lit(LENGTH))))
    strings = rows.repartition("anchor").select("anchor", "doc_id", "start", F.posexplode(hashes).alias("at", "string"))
    earlier = F.row_number().over(Window.partitionBy("anchor", "string").orderBy("doc_id", F.col("start") + F.col("at")))
    again = strings.withColumn("nth", earlier).where("nth > 1")
    run = F.col("at") - F.row_number().over(Window.partitionBy("anchor", "doc_id", "start").orderBy("at"))
    runs = again.withColumn("run", run).groupBy("anchor", "doc_id", "start", "run").agg(F.min("at").alias("at"), F.count("*").alias("count"))
    return runs.select("doc_id", (F.col("start") + F.col("at")).alias("start"), "count")


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            raw = [(t or "").encode() for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(map(len, raw), pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in raw], pa.string())],
                ["doc_id", "n_bytes", "whole_sha256"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the strings that start at the listed places, and digest what is left."""
    for batch in batches:
        for part in text_slices(batch):
            out: list[tuple[int, int, str, bytes]] = []
            for text, repeats in zip(part["text"], part["repeats"]):
                raw = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                low, count = (np.asarray(repeats.values.field(c)) for c in ("start", "count"))
                steps = np.zeros(len(raw) + 1, dtype=np.int64)
                np.add.at(steps, low, 1)
                np.add.at(steps, low + count - 1 + LENGTH, -1)
                gone = np.cumsum(steps)[:-1] > 0
                left = raw[~gone].tobytes()
                out.append((int(gone.sum()), int(np.sum(np.diff(np.r_[False, gone].astype(np.int8)) == 1)), hashlib.sha256(left).hexdigest(), left))
            columns = zip(*out) if out else ((),) * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_removed", "n_spans", "kept_sha256", "kept"]
            )


def repeats_by_document(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id`` and ``repeats``: where strings start that occur earlier too, as runs of
    ``count`` consecutive starts from ``start``. Documents without any are absent."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", "text").where("doc_id is not null")
    rows = named.mapInArrow(_stretch_rows, f"anchor long, content long, doc_id {kind}, start long, count long, sides long")
    again = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = scratch.keep(rows.join(again, "anchor"), "stretches")

    place = F.struct("doc_id", "start")
    contents = found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "count", "sides")).alias("first"))
    contents = scratch.keep(contents, "contents")
    later = found.join(contents, ["anchor", "content"]).where(place > F.struct("first.doc_id", "first.start"))
    before, after = F.shiftrightunsigned("first.sides", 32), F.col("first.sides").bitwiseAND(0xFFFFFFFF)
    sides = contents.select("anchor", "first", F.explode(F.array(before, -after)).alias("side")).where("side <> 0")
    shared = sides.groupBy("anchor", "side").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "side")
    unsure = scratch.keep(sides.join(shared, ["anchor", "side"]).select("anchor", "first.doc_id", "first.start", "first.count").distinct(), "unsure")

    texts = scratch.matching(named, unsure, "doc_id", "texts")
    lists = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("stretches"))
    open_bytes = texts.join(lists, "doc_id").mapInArrow(_stretch_bytes, f"anchor long, doc_id {kind}, start long, bytes binary")
    single = _single_repeats(open_bytes)
    repeats = later.select("doc_id", "start", "count").union(single)
    return scratch.keep(repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("repeats")), "repeats")


def remove_repeated_bytes(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the bytes left, and ``kept``, these bytes, where any were removed.

    ``docs`` needs ``doc_id`` (an integer) and ``text``. A null text is empty. A row without
    ``doc_id`` keeps all its bytes and is compared with nothing. Rows that repeat a ``doc_id``
    should hold one text; it then counts once.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    repeats = repeats_by_document(docs, scratch)
    texts = scratch.matching(docs, repeats, "doc_id", "repeating").dropDuplicates(["doc_id"])
    cut = texts.join(repeats, "doc_id").mapInArrow(_cut, f"doc_id {kind}, n_removed long, n_spans long, kept_sha256 string, kept binary")
    whole = docs.mapInArrow(_whole, f"doc_id {kind}, n_bytes long, whole_sha256 string")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        "kept",
    )
