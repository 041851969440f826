"""Near-copies of documents, found with SetSketch registers and confirmed exactly.

A document is the set of its distinct runs of ``width`` words. Its sketch holds, for each
of many hash functions, the smallest exponential value of the set on an exponentially
spaced, truncated scale of one byte. Such registers merge by taking the larger one, and
two sets agree in a register about as often as they share elements.

1. One pass over the texts gives each document its set's size, a 128-bit identity of the
   set and its registers. Equal sets form a class, represented by its smallest id.
2. Bands of registers are bucket keys. Two sets at the threshold miss each other in all
   bands with a probability under 1e-5.
3. In each bucket all members are paired with its most central one only, never with each
   other. The likelihood of the registers under both known set sizes drops pairs that
   can't reach the threshold; the rest is confirmed on the full sets.
4. Where these links leave the members paired with one centre in several components, the
   members are compared across components in blocks, on their full sets, so that no chain of
   links is lost where the centre misses a member.
5. Components of the confirmed links give each document the smallest id it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.components import components
from tidemark.llm.scratch import Scratch
from tidemark.llm.words import distinct_per_text, mix, shingles, text_slices, word_table

#: Registers per band and bands: at a similarity of 0.8 all bands miss with p = 8e-6.
ROWS, BANDS = 7, 50
#: Base of the register scale, and the step that a value of 1 falls on.
SCALE, ZERO_STEP = 1.08, 20
#: A pair is dropped unread only if its registers are e**16 times likelier below the threshold.
LOG_ODDS = 16.0
#: Text compared at once when crowds are searched for links between components.
BLOCK_BYTES = 1 << 19

_FACTORS = np.random.default_rng(7).integers(1, 1 << 31, ROWS * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def registers(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers (one row per set) of non-empty sets lying end to end."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(_FACTORS), len(bounds) - 1), dtype=np.uint32)
    turned = np.empty_like(short)
    for i, factor in enumerate(_FACTORS):
        np.multiply(short, factor, out=turned)
        np.minimum.reduceat(turned, bounds[:-1], out=least[i])
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32)
    return np.clip(np.floor(ZERO_STEP - np.log(exponential) / np.log(SCALE)), 0, 255).astype(np.uint8)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            values, bounds = distinct_per_text(*shingles(word_table(part["text"], lower=True), width), len(part))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            found = np.zeros((2, len(part)), dtype=np.uint64)
            sketch = np.full(len(part), None, dtype=object)
            if len(full):
                starts = np.r_[bounds[full], len(values)]
                found[0, full] = np.add.reduceat(values, starts[:-1])
                found[1, full] = np.add.reduceat(mix(values + np.uint64(1)), starts[:-1])
                sketch[full] = [row.tobytes() for row in registers(values, starts)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), *(pa.array(x.view(np.int64)) for x in found), pa.array(sketch, pa.binary())],
                ["doc_id", "n", "set_a", "set_b", "registers"],
            )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each set and band; the key holds the band's number and its registers."""
    for batch in batches:
        if not len(batch):
            continue
        rows = np.frombuffer(b"".join(batch["registers"].to_pylist()), dtype=np.uint8).reshape(len(batch), BANDS, ROWS)
        keys = np.zeros((len(batch), BANDS, 8), dtype=np.uint8)
        keys[:, :, :ROWS], keys[:, :, 7] = rows, np.arange(BANDS)
        ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), ids], ["band", "doc_id"])


def log_likelihood(above, below, equal, size_a, size_b, similarity):
    """Of register comparisons, given both set sizes and their Jaccard similarity."""
    share_a = size_a / (size_a + size_b)
    step = lambda x: -np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)
    p, q = step(share_a - (1 - share_a) * similarity), step(1 - share_a - share_a * similarity)
    safe = lambda x: np.log(np.maximum(x, 1e-9))
    return above * safe(p) + below * safe(q) + equal * safe(1 - p - q)


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose registers allow a similarity of ``threshold`` or more."""
    for batch in batches:
        if not len(batch):
            continue
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint8).reshape(len(batch), -1) for c in ("registers_a", "registers_b"))
        sizes = [np.asarray(batch[c], dtype=float) for c in ("n_a", "n_b")]
        seen = [(a > b).sum(1), (a < b).sum(1), (a == b).sum(1)]
        most = np.minimum(*sizes) / np.maximum(*sizes)
        fits = lambda lo: np.max([log_likelihood(*seen, *sizes, np.minimum(j, most)) for j in np.linspace(lo, 1, 26)], axis=0)
        keep = fits(threshold) >= fits(0.0) - LOG_ODDS
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets have the similarity asked for."""
    for batch in batches:
        for part in text_slices(batch, "text_a"):
            sets = [distinct_per_text(*shingles(word_table(part[c], lower=True), width), len(part)) for c in ("text_a", "text_b")]
            sizes = [np.diff(bounds) for _, bounds in sets]
            both = np.concatenate([v for v, _ in sets])
            of = np.concatenate([np.repeat(np.arange(len(part)), n) for n in sizes])
            common = sizes[0] + sizes[1] - np.diff(distinct_per_text(both, of, len(part))[1])
            keep = (100 * common >= percent * (sizes[0] + sizes[1] - common)) & (common > 0)
            yield part.select(["a", "b"]).filter(pa.array(keep))


def _crossing(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between members of two blocks that are in different components so far: for each
    member of the first block one link to each component, which is all that joining needs."""
    for batch in batches:
        for row in range(len(batch)):
            ids, parts, sets = [], [], []
            for side in ("left", "right"):
                block = batch[side][row].values
                ids.append(block.field("doc_id"))
                parts.append(np.asarray(block.field("part")))
                sets.append(distinct_per_text(*shingles(word_table(block.field("text"), lower=True), width), len(block)))
            (mine, at), (theirs, bounds) = sets
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(theirs, kind="stable")
            theirs, owner = theirs[order], owner[order]
            found: list[tuple[int, int]] = []
            for i, part in enumerate(parts[0]):
                own = mine[at[i] : at[i + 1]]
                lo, hi = np.searchsorted(theirs, own), np.searchsorted(theirs, own, "right")
                hits = np.repeat(lo - np.r_[0, np.cumsum(hi - lo)[:-1]], hi - lo) + np.arange((hi - lo).sum())
                common = np.bincount(owner[hits], minlength=len(sizes))
                linked = np.flatnonzero((common > 0) & (100 * common >= percent * (len(own) + sizes - common)) & (parts[1] != part))
                found += [(i, linked[k]) for k in np.unique(parts[1][linked], return_index=True)[1]]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([ids[0].take(pa.array(pairs[:, 0])), ids[1].take(pa.array(pairs[:, 1]))], ["a", "b"])


def _blocks(crowd: DataFrame, scratch: Scratch) -> DataFrame:
    """Deal the members of each crowd to blocks of about ``BLOCK_BYTES`` of text: ``centre``,
    ``own``, ``block``, ``bytes`` and ``members``. A component larger than a block has blocks of
    its own and is named in ``own``; smaller ones share blocks, where ``own`` is null."""
    length = F.coalesce(F.length("text"), F.lit(0)) + 1
    parts = crowd.groupBy("centre", "part").agg(F.sum(length).alias("size"))
    parts = parts.withColumn("own", F.when(F.col("size") > BLOCK_BYTES, F.col("part")))
    sizes = parts.groupBy("centre", F.col("own").alias("of")).agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("blocks"))
    parts = parts.join(sizes.withColumnRenamed("centre", "by"), F.expr("centre = by and own <=> of")).select("centre", "part", "own", "blocks")
    dealt = crowd.join(parts, ["centre", "part"]).withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
    members = F.collect_list(F.struct("doc_id", "part", "text")).alias("members")
    return scratch.keep(dealt.groupBy("centre", "own", "block").agg(F.sum(length).alias("bytes"), members), "blocks")


def _meetings(blocks: DataFrame) -> DataFrame:
    """Which blocks of a crowd to compare, as ``small`` and ``large`` by their bytes: all pairs
    but those within one large component."""
    number = F.struct("bytes", "own", "block")
    groups = blocks.select("centre", "own").distinct()
    pairs = groups.withColumnRenamed("own", "own_a").join(groups.withColumnRenamed("own", "own_b"), "centre")
    pairs = pairs.where("own_a is null or own_a < own_b")
    for side in "ab":
        numbers = blocks.select(F.col("centre").alias("by"), F.col("own").alias("of"), number.alias(side))
        pairs = pairs.join(numbers, F.expr(f"centre = by and own_{side} <=> of")).drop("by", "of")
    return pairs.where("own_b is not null or a.block <= b.block").selectExpr("centre", "least(a, b) small", "greatest(a, b) large")


def _links_between_parts(crowd: DataFrame, kind: str, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """Compare the members of each crowd across components, block by block, so that neither
    pairs nor a whole crowd meet in one row.

    Blocks of one large component are never compared with each other: where a few strangers
    stand in a crowd, only they are compared with the rest, and the work grows with the
    crowd. Which blocks meet is worked out from their numbers; the texts follow, the smaller
    block's first, as it may meet very many."""
    blocks = _blocks(crowd, scratch)
    meetings = _meetings(blocks)
    for side, name in (("small", "left"), ("large", "right")):
        texts = blocks.select("centre", F.struct("own", "block").alias("of"), F.col("members").alias(name)).withColumnRenamed("centre", "by")
        same = F.expr(f"centre = by and {side}.own <=> of.own and {side}.block = of.block")
        meetings = meetings.join(texts, same).drop("by", "of")
    return meetings.select("left", "right").mapInArrow(lambda x: _crossing(x, width, percent), f"a {kind}, b {kind}")


def near_copy_groups(docs: DataFrame, scratch: Scratch, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that a chain of near-copies connects.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` (size of the document's set) and ``component_id`` (smallest
    ``doc_id`` reachable over links of similarity ``percent`` / 100 or more). Null, empty and
    blank texts have an empty set and stand alone; a row without ``doc_id`` has a null
    component; rows that repeat a ``doc_id`` each get a row, all in one component.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    pair = f"a {kind}, b {kind}"
    sketches = scratch.keep(
        docs.mapInArrow(
            lambda x: _sketches(x, width), f"doc_id {kind}, n long, set_a long, set_b long, registers binary"
        ),
        "sketches",
    )
    named = sketches.where("n > 0 and doc_id is not null")
    sets = scratch.keep(
        named.groupBy("n", "set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")),
        "sets",
    )

    bands = sets.select("doc_id", "registers").mapInArrow(_bands, f"band long, doc_id {kind}")
    crowds = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    crowded = scratch.keep(bands.join(crowds, "band"), "crowded")
    texts = scratch.matching(docs, crowded, "doc_id", "texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("registers").alias(f"registers_{c}"))
        words = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
        sized = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        likely = scratch.keep(sized.mapInArrow(lambda x: _likely(x, percent / 100), pair), f"{name}-likely")
        full = likely.join(words("b"), "b").join(words("a"), "a").select("a", "b", "text_a", "text_b")
        return scratch.keep(full.mapInArrow(lambda x: _confirmed(x, width, percent), pair), name)

    weights = crowded.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = crowded.join(weights, "doc_id").groupBy("band").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("a"))
    stars = crowded.join(centres, "band").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    stars = scratch.keep(stars, "pairs")
    links = confirmed(stars, "stars")

    parts = components(links, scratch)
    crowd = stars.union(stars.select("a", "a")).distinct().toDF("centre", "doc_id")
    crowd = crowd.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "centre", "doc_id", F.coalesce("component", "doc_id").alias("part")
    )
    mixed = crowd.groupBy("centre").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    open_rows = scratch.keep(crowd.join(mixed.select("centre"), "centre", "left_semi").join(texts, "doc_id"), "open")
    more = scratch.keep(_links_between_parts(open_rows, kind, width, percent, scratch), "rest")

    parts = components(links.union(more), scratch)
    classes = sets.select("n", "set_a", "set_b", F.col("doc_id").alias("least")).join(
        parts.withColumnRenamed("node", "least"), "least", "left"
    )
    classes = classes.select("n", "set_a", "set_b", F.coalesce("component", "least").alias("component_id"))
    return sketches.join(classes, ["n", "set_a", "set_b"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
