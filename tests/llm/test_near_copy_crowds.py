"""Crowds of near-copies in several components. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.llm import near_copies
from tidemark.llm.scratch import Scratch


def _crowd(rng: random.Random) -> list[tuple[int, int, str]]:
    """One large component, a second one, and strangers of which some link across."""
    base = [f"w{i}" for i in range(100)]
    near = lambda words, k: [f"x{rng.random()}" if i in set(rng.sample(range(100), k)) else w for i, w in enumerate(words)]
    texts = [(1, near(base, 1)) for _ in range(40)]
    other = base[:60] + [f"v{i}" for i in range(40)]
    texts += [(50, near(other, 1)) for _ in range(20)]
    texts += [(100 + i, base[:50] + [f"u{i}-{k}" for k in range(50)]) for i in range(3)]
    texts += [(200, texts[5][1][:97] + ["a", "b", "c"]), (201, texts[45][1][:97] + ["d", "e", "f"])]
    return [(i, part, " ".join(words)) for i, (part, words) in enumerate(texts)]


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)}


def test_links_between_components_equal_brute_force_and_large_ones_skip_themselves(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 2000)
    rows = _crowd(random.Random(4))
    sets = {i: _shingles(text) for i, _, text in rows}
    parts = {i: part for i, part, _ in rows}
    linked = {
        frozenset((parts[a], parts[b])) for a in sets for b in sets
        if parts[a] != parts[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    assert linked == {frozenset((1, 200)), frozenset((50, 201))}
    crowd = spark.createDataFrame([(7, *row) for row in rows], "centre long, doc_id long, part long, text string")
    scratch = Scratch(spark, "t")
    links = near_copies._links_between_parts(crowd, "bigint", 2, 80, scratch).collect()
    assert {frozenset((parts[r.a], parts[r.b])) for r in links} == linked

    blocks = near_copies._blocks(crowd, scratch)
    assert {r.own: r.n for r in blocks.groupBy("own").agg(F.sum(F.size("members")).alias("n")).collect()} == {1: 40, 50: 20, None: 5}
    meetings = near_copies._meetings(blocks).collect()
    assert all(r.small.own is None or r.small.own != r.large.own for r in meetings)
    assert len(meetings) == len({(r.small, r.large) for r in meetings})
