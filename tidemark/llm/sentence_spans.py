"""Remove passages that other documents already hold, word by word.

A word goes when it lies in a run of ``LENGTH`` words that also starts earlier: in a document
with a smaller id, or earlier in the same one. So a passage of so many words or more is cut
from its first word to its last, wherever sentences end and whatever stands around it.

Runs are hashed and counted over the whole corpus without moving each of them. Every run picks
its *anchor*, the ``PIECE`` words in it with the smallest hash. Equal runs pick equal anchors and
neighbours mostly share one, so a text falls into few stretches of runs with a common anchor.
Of stretches with equal words all but the first are repeats as a whole; single runs are only
compared where an anchor occurs in different stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.scratch import Scratch
from tidemark.llm.words import WordTable, span_hashes, text_slices, word_table

#: Words of a run, and of the piece in it that is its anchor.
LENGTH, PIECE = 20, 8
_CHOICES = LENGTH - PIECE + 1
_PLACE = np.uint64((1 << 28) - 1)


def stretches(words: WordTable) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text, first run's start and number of runs of each stretch."""
    n = len(words.hash)
    starts = np.arange(max(0, n - LENGTH + 1))
    text = words.text_of[: len(starts)]
    inside = starts + LENGTH <= words.first[text + 1]
    if not inside.any():
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    at = np.arange(n - PIECE + 1)
    pieces = span_hashes(words, at, at + PIECE)
    # the smallest of the next 2, 4, 8 ... pieces; the position in the low bits settles ties
    least, width = (pieces & ~_PLACE) | at.astype(np.uint64), 1
    while 2 * width <= _CHOICES:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = _CHOICES - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    starts, text, anchor = starts[inside], text[inside], (least[inside] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[first, len(starts)])
    low, text = starts[first], text[first]
    return pieces[anchor[first]], span_hashes(words, low, low + count - 1 + LENGTH), text, low - words.first[text], count


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            anchor, content, text, start, count = stretches(word_table(part["text"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), part["doc_id"].take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["anchor", "content", "doc_id", "start", "count"],
            )


def _single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and start of each run in the listed stretches."""
    for batch in batches:
        for part in text_slices(batch):
            words, listed = word_table(part["text"]), part["stretches"]
            text = np.repeat(np.arange(len(part)), np.asarray(listed.value_lengths()))
            start, count = (np.asarray(listed.flatten().field(c), dtype=np.int64) for c in ("start", "count"))
            text, start = np.repeat(text, count), np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            low = words.first[text] + start
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(words, low, low + LENGTH).view(np.int64)), part["doc_id"].take(pa.array(text)), pa.array(start.astype(np.int32))],
                ["hash", "doc_id", "start"],
            )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed word ranges, with the white space after them, out of each text."""
    for batch in batches:
        for part in text_slices(batch):
            words = word_table(part["text"])
            texts, removed = part["text"].to_pylist(), []
            for i, ranges in enumerate(part["ranges"]):
                own = slice(words.first[i], words.first[i + 1])
                gone = np.zeros(own.stop - own.start + 1, dtype=bool)
                if ranges.is_valid:
                    steps = np.zeros(len(gone), dtype=np.int64)
                    np.add.at(steps, np.asarray(ranges.values.field("start")), 1)
                    np.add.at(steps, np.asarray(ranges.values.field("end")), -1)
                    gone = np.cumsum(steps) > 0
                removed.append(int(gone.sum()))
                if removed[-1]:
                    raw, edges = texts[i].encode(), np.r_[words.start[own] - words.offsets[i], words.offsets[i + 1] - words.offsets[i]]
                    turns = np.flatnonzero(np.diff(np.r_[True, gone[:-1], True].astype(np.int8)))
                    kept = [raw[edges[a] : edges[b]] for a, b in zip(turns[::2], turns[1::2])]
                    texts[i] = b"".join(kept).decode(errors="replace").rstrip()
            others = [c for c in part.schema.names if c not in ("text", "ranges")]
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in others), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], [*others, "text", "n_removed_words"]
            )


def _later(rows: DataFrame, key: list[str], first: DataFrame, count: str) -> DataFrame:
    """Word ranges of the rows that don't stand where their key occurs ``first``."""
    later = rows.join(first, key).where(F.struct("doc_id", "start") > F.col("first"))
    return later.select("doc_id", "start", F.expr(f"start + {count} - 1 + {LENGTH}").alias("end"))


def remove_repeated_passages(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` cut and ``n_removed_words`` added.

    ``docs`` needs ``doc_id`` (an integer) and ``text``. Null and short texts come back as they
    are, and so do rows without ``doc_id``; rows that repeat a ``doc_id`` are treated as one
    document told twice: what is removed from one is removed from all.
    """
    docs = docs.drop("ranges", "n_removed_words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", "text").where("doc_id is not null")
    rows = named.mapInArrow(_stretch_rows, f"anchor long, content long, doc_id {kind}, start int, count int")
    again = rows.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") < F.max("content")).alias("differs")).where("n > 1")
    found = scratch.keep(rows.join(again.drop("n"), "anchor"), "stretches")
    place = F.min(F.struct("doc_id", "start")).alias("first")
    first = scratch.keep(found.groupBy("anchor", "content", "count", "differs").agg(place), "first")
    whole = _later(found.drop("differs", "count"), ["anchor", "content"], first, "count")

    unsure = first.where("differs").select("first.doc_id", "first.start", "count")
    lists = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("stretches"))
    texts = scratch.matching(named, unsure, "doc_id", "texts")
    runs = scratch.keep(texts.join(lists, "doc_id").mapInArrow(_single_runs, f"hash long, doc_id {kind}, start int"), "runs")
    single = _later(runs, ["hash"], runs.groupBy("hash").agg(place, F.count("*").alias("n")).where("n > 1"), "1")

    ranges = scratch.keep(whole.union(single).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "ranges")
    others = [f for f in docs.schema.fields if f.name not in ("doc_id", "text")]
    schema = StructType([docs.schema["doc_id"], *others, docs.schema["text"], StructField("n_removed_words", LongType())])
    return docs.join(ranges, "doc_id", "left").mapInArrow(_without, schema)
