"""Find benchmark items inside documents by SimHash fingerprints of windows of words.

A fingerprint holds, for each of 64 bits, the majority of the hashes of a window's words.
A passage that is similar enough lacks at most a fifth of the item's five-word shingles. So each
item is looked for by more short windows than it may lack shingles, none of which share a
shingle: one window at least is unchanged, wherever words were edited. Four 16-bit blocks index
the fingerprints: if at most three bits differ, one block is equal, so no window within the
radius is missed. Each candidate is then confirmed by the weighted similarity of shingles over
the item's full length.

Items are taken in blocks of bounded size. Every block is sent to all tasks and compared with
every window of every document there, so documents aren't shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import span_hashes, text_slices, word_table

RADIUS, SIMILARITY, SHINGLE = 3, 0.8, 5
#: Items compared in one pass over the documents.
ITEMS_AT_ONCE = 2000
#: Words whose fingerprints are computed together.
STRETCH = 4096


def fingerprints(hashes: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """For each size, the 64-bit fingerprints of all windows of so many words.

    Votes are summed in stretches that fit into the processor's cache. The sums are bytes
    that wrap alike on both ends of a window, which is exact up to 255 words."""
    prints = {s: np.zeros(max(0, len(hashes) - s + 1), np.uint64) for s in sizes}
    longest = max(sizes, default=1)
    sums = np.zeros((STRETCH + longest, 64), dtype=np.uint8)
    for low in range(0, len(hashes), STRETCH):
        part = hashes[low : low + STRETCH + longest - 1]
        votes = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
        np.cumsum(votes, axis=0, dtype=np.uint8, out=sums[1 : len(part) + 1])
        for s in sizes:
            n = min(STRETCH, len(part) - s + 1)
            if n > 0:
                most = np.packbits(sums[s : s + n] - sums[:n] > s // 2, axis=1)
                prints[s][low : low + n] = most.view(np.uint64).reshape(-1)
    return prints


class ItemIndex:
    """Fingerprints of a block of items: by window size, the prints, their items and offsets."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        table = word_table(pa.array([t for _, t in items], pa.string()), lower=True)
        self.words = [table.hash[a:b] for a, b in zip(table.first[:-1], table.first[1:])]
        self.shingles, self.lost = [], []
        found: dict[int, list[tuple[int, int, int]]] = {}
        for i, words in enumerate(self.words):
            width = min(SHINGLE, len(words))
            n = len(words) - width + 1 if width else 0
            at = table.first[i] + np.arange(n)
            self.shingles.append(span_hashes(table, at, at + width))
            self.lost.append(int(n * (1 - SIMILARITY) + 1e-9))
            if n:
                windows = self.lost[i] + 1
                size = n // windows + width - 1
                prints = fingerprints(words, [size])[size]
                found.setdefault(size, []).extend((int(prints[at]), i, at) for at in (w * n // windows for w in range(windows)))
        self.by_size = {s: (np.array([x[0] for x in v], np.uint64), np.array([x[1:] for x in v])) for s, v in found.items()}
        self.blocks = {}
        for size, (prints, _) in self.by_size.items():
            blocks = prints.view(np.uint16).reshape(-1, 4)
            orders = np.argsort(blocks, axis=0, kind="stable")
            tables = np.zeros((4, 1 << 16), dtype=bool)
            for b in range(4):
                tables[b, blocks[:, b]] = True
            self.blocks[size] = blocks, orders, tables

    def candidates(self, size: int, prints: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Windows within the radius: position, item and the window's place in the item."""
        own, rows = self.by_size[size]
        blocks, orders, tables = self.blocks[size]
        parts = prints.view(np.uint16).reshape(-1, 4)
        seen = set()
        for b in range(4):
            at = np.flatnonzero(tables[b][parts[:, b]])
            ordered = blocks[orders[:, b], b]
            low, high = np.searchsorted(ordered, parts[at, b]), np.searchsorted(ordered, parts[at, b], "right")
            for step in range(int((high - low).max(initial=0))):
                more = low + step < high
                window, row = at[more], orders[low[more] + step, b]
                near = np.bitwise_count(prints[window] ^ own[row]) <= RADIUS
                seen.update(zip(window[near].tolist(), row[near].tolist()))
        for window, row in sorted(seen):
            yield window, int(rows[row][0]), int(rows[row][1])


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two texts' shingles, counted as often as they occur."""
    bags = []
    for words in (a, b):
        width = min(SHINGLE, len(words))
        bags.append(Counter(tuple(words[i : i + width].tolist()) for i in range(len(words) - width + 1)) if width else Counter())
    union = sum((bags[0] | bags[1]).values())
    return sum((bags[0] & bags[1]).values()) / union if union else 0.0


def passages(texts: pa.Array, index: ItemIndex) -> list[tuple[int, int, int, float]]:
    """Text, item, first word and similarity of each item found, once per text and item."""
    table, best, tried = word_table(texts, lower=True), {}, set()
    by_width: dict[int, np.ndarray] = {}
    for size, prints in fingerprints(table.hash, list(index.by_size)).items():
        for window, item, offset in index.candidates(size, prints) if len(prints) else ():
            text = int(np.searchsorted(table.first, window, "right")) - 1
            words, shingles, lost = index.words[item], index.shingles[item], index.lost[item]
            if (item, text, window - offset) in tried:
                continue
            tried.add((item, text, window - offset))
            # words put in or left out before the window move the passage's start
            low, end = max(window - offset - lost, table.first[text]), table.first[text + 1]
            starts = np.arange(low, min(window - offset + lost + 1, end))
            width = min(SHINGLE, len(words))
            if width not in by_width:
                at = np.arange(len(table.hash) - width + 1)
                by_width[width] = span_hashes(table, at, at + width)
            own = by_width[width][low : max(low, min(window - offset + lost + len(words), end) - width + 1)]
            shared = np.r_[0, np.cumsum(np.isin(own, shingles))]
            among = shared[np.minimum(starts - low + len(shingles), len(own))] - shared[np.minimum(starts - low, len(own))]
            for start in starts[among >= len(shingles) - lost].tolist():
                score = weighted_similarity(table.hash[start : min(start + len(words), end)], words)
                first, most = best.get((text, item), (0, 0))
                if score >= SIMILARITY and (score, -start) > (most, -first):
                    best[text, item] = start, score
    return [(text, item, int(start - table.first[text]), score) for (text, item), (start, score) in sorted(best.items())]


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items with a text, in blocks of bounded size, one in the driver at a time."""
    block = []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == ITEMS_AT_ONCE:
            yield ItemIndex(block)
            block = []
    if block:
        yield ItemIndex(block)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it holds: ``doc_id``, ``item_id``,
    ``first_word`` (where the passage starts, counted in words) and ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Null and empty
    texts hold nothing and are found nowhere; repeated rows are each reported.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word long, similarity double"

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    found = passages(part["text"], index)
                    columns = [part["doc_id"].take(pa.array([x[0] for x in found], pa.int64())), pa.array([index.ids[x[1]] for x in found])]
                    if found:
                        yield pa.RecordBatch.from_arrays([*columns, pa.array([x[2] for x in found]), pa.array([x[3] for x in found])], ["doc_id", "item_id", "first_word", "similarity"])

        return docs.mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(benchmark):
        found = found.union(search(index))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark item."""
    for index in item_blocks(benchmark):

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    clean = np.ones(len(part), dtype=bool)
                    clean[[x[0] for x in passages(part["text"], index)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
