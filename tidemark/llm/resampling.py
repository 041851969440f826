"""Draw documents so that their words are distributed like those of a target collection.

Importance resampling with hashed features: every run of one or two words falls into one of
``BUCKETS`` buckets by its CRC-32. A bucket's gain is the logarithm of how much commoner it is
in the target than in the documents. A document's weight is the mean gain of its runs, looked up
in an array, and a random number from its id is added, so that taking the highest sums draws
without replacement in proportion to the weights.

Documents are ranked by a radix sort, least significant digit first. Each pass is a stable
counting sort over all rows: it counts each digit in each block of rows, adds the counts up
to where each block's rows of a digit go, and places every row there. So no pass compares rows
across blocks, and the last one leaves every row's rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.words import text_bytes, text_slices

BUCKETS = 10_000
#: Bits of a digit of the radix sort at most, and rows in a block.
DIGIT_BITS, BLOCK_ROWS = 12, 1 << 14
#: Longer words are hashed one by one.
_LONG_WORD = 24

_ALL = np.arange(256)
_LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
_IN_WORD = (_ALL >= 128) | ((_ALL >= 48) & (_ALL <= 57)) | ((_ALL >= 97) & (_ALL <= 122))
_ONES = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


class _Words:
    """Where the words of some texts lie (letters, digits and all that isn't ASCII, A-Z as a-z)."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        self.data = _LOWER[data]
        inside = np.r_[False, _IN_WORD[self.data], False]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        self.start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        self.length = end - self.start
        first = np.searchsorted(self.start, offsets)
        self.counts = np.diff(first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.by_length = np.argsort(-self.length, kind="stable")
        self.longer = np.cumsum(np.bincount(np.minimum(self.length, _LONG_WORD + 1), minlength=_LONG_WORD + 2)[::-1])[::-1]

    def feed(self, register: np.ndarray) -> np.ndarray:
        """CRC registers after the bytes of each word, started from ``register``."""
        register, long = register.copy(), self.by_length[: self.longer[_LONG_WORD + 1]]
        for w in long:
            at, n = self.start[w], self.length[w]
            register[w] = zlib.crc32(self.data[at : at + n], int(register[w] ^ _ONES)) ^ 0xFFFFFFFF
        order = self.by_length[len(long) :]
        states, starts = register[order], self.start[order]
        for k in range(_LONG_WORD):
            n = self.longer[k + 1] - len(long)
            if n <= 0:
                break
            states[:n] = _CRC[(states[:n] ^ self.data[starts[:n] + k]) & 255] ^ (states[:n] >> 8)
        register[order] = states
        return register


def run_buckets(texts: pa.Array, longest: int = 2, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text that each is in, and how many
    words each text has."""
    words = _Words(texts)
    register = words.feed(np.full(len(words.start), _ONES))
    hashes, of = [register ^ _ONES], [words.text]
    for width in range(2, longest + 1):
        # a run goes on from the one that is a word shorter, over a space, into its last word
        spaced = _CRC[(register ^ 32) & 255] ^ (register >> 8)
        before = np.r_[np.zeros(min(1, len(spaced)), np.uint32), spaced[:-1]]
        register = words.feed(before)
        whole = np.zeros(len(register), dtype=bool)
        whole[width - 1 :] = words.text[width - 1 :] == words.text[: len(register) - width + 1]
        hashes.append(register[whole] ^ _ONES)
        of.append(words.text[whole])
    return np.concatenate(hashes) % np.uint32(buckets), np.concatenate(of), words.counts


def bucket_counts(texts: DataFrame, longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``texts`` (column ``text``; null: none) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                total += np.bincount(run_buckets(part["text"], longest, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share of ``target`` over its share of
    ``source``, with one run added to each, rounded down."""
    n, source_runs, target_runs = len(source), int(source.sum()), int(target.sum())
    ratios = [(t + 1.0) * (source_runs + n) / ((s + 1.0) * (target_runs + n)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def luck(doc_id: object, seed: int) -> int:
    """The random part of a document's score, a Gumbel number in thousandths; no id counts as an empty one."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 2, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` (mean gain, rounded down; 0 without
    words) and ``score`` of every row of ``docs``."""
    names = ["n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                bucket, text, words = run_buckets(part["text"], longest, len(gains))
                runs = np.bincount(text, minlength=len(words))
                total = np.bincount(text, weights=gains[bucket], minlength=len(words)).astype(np.int64)
                weight = total // np.maximum(runs, 1)
                scores = weight + np.array([luck(i, seed) for i in part["doc_id"].to_pylist()], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(c, pa.int64()) for c in (words, runs, weight, scores))], ["doc_id", *names])

    schema = docs.select("doc_id").schema
    for name in names:
        schema = schema.add(name, "long")
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def radix_ranks(rows: DataFrame, keys: Sequence[str], scratch: Scratch) -> DataFrame:
    """``rows`` with ``rank``, 1, 2, 3 ... in ascending order of ``keys`` (whole numbers without
    nulls, each spanning less than 2**62). Rows that agree in all keys follow each other."""
    spans = rows.agg(*[f(k).alias(f"{name}_{k}") for k in keys for name, f in (("low", F.min), ("high", F.max))]).first()
    digits = []
    for key in reversed(keys):
        low, high = spans[f"low_{key}"] or 0, spans[f"high_{key}"] or 0
        bits = (high - low).bit_length()
        width = -(-bits // max(1, -(-bits // DIGIT_BITS)))
        value = F.col(key) - F.lit(low)
        digits += [F.shiftright(value, at).bitwiseAND(F.lit((1 << width) - 1)) for at in range(0, bits, width or 1)]
    rows = scratch.keep(rows, "unsorted").withColumn("rank", F.monotonically_increasing_id())
    for digit in digits or [F.lit(0)]:
        rows = scratch.keep(_counting_sort(rows, digit), "sorted")
    return rows.withColumn("rank", F.col("rank") + 1)


def _counting_sort(rows: DataFrame, digit) -> DataFrame:
    """Move all rows to their places by ``digit``; among equal ones the order of ``rank`` stays."""
    columns = rows.columns
    rows = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("rank") / BLOCK_ROWS)})
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # as many rows as a digit has values
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select("_digit", before(Window.orderBy("_digit")).alias("_smaller"))
    starts = counts.withColumn("_earlier", before(Window.partitionBy("_digit").orderBy("_block"))).join(digits, "_digit")
    within = Window.partitionBy("_digit", "_block").orderBy("rank")
    placed = rows.withColumn("_nth", F.row_number().over(within)).join(starts, ["_digit", "_block"])
    return placed.withColumn("rank", F.col("_smaller") + F.col("_earlier") + F.col("_nth") - 1).select(columns)


def draw_documents(
    docs: DataFrame, target: DataFrame, scratch: Scratch, percent: int = 25, least_words: int = 20, longest: int = 2, seed: int = 7
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, a whole number, and ``text``) against the texts of
    ``target`` and rank those drawn: ``percent`` of the ones with ``least_words`` words or more.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, null for rows not
    drawn. Of equal scores the smaller id comes first, and no id after all others. Rows that repeat
    an id count one by one. An empty target weighs all words by how rare they are in ``docs``."""
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = scratch.keep(score_documents(docs, gains, longest, seed), "scored")
    # an id in two halves, as a difference of two ids may not fit into 64 bits
    order = {
        "_falling": -F.col("score"),
        "_no_id": F.col("doc_id").isNull().cast("long"),
        "_upper": F.coalesce(F.shiftright("doc_id", 32), F.lit(0)).cast("long"),
        "_lower": F.coalesce(F.col("doc_id").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0)),
    }
    enough = F.col("n_words") >= least_words
    ranked = radix_ranks(scored.where(enough).withColumns(order), list(order), scratch)
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    out = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(~enough).select(*out, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*out, rank.alias("rank")).unionByName(others)


def drawn_texts(docs: DataFrame, draw: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``draw`` ranks, with their ``rank``."""
    return docs.drop("rank").join(draw.where("rank is not null").select("doc_id", "rank"), "doc_id")
