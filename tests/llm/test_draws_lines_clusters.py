"""Resampling, frequent lines and clusters on small tables built here, against plain Python
statements of their results. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import centroids, line_index, resampling
from tidemark.llm.scratch import Scratch

DOCS = "doc_id long, text string, n_lines string, rank string, score string"


def _docs(spark, texts, ids=None):
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in zip(ids, texts)], DOCS).repartition(5)


def _odd_texts(n: int, seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeXYé1", k=rng.randint(1, 6))) for _ in range(60)] + ["x" * 40, "日本語" * 20]
    texts = [rng.choice([" ", "-", "\n", "  "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    return [None, "", " \n ", "one", "\x00a b\x7f", "A-b", *texts, texts[0], texts[0]]


def _draw(docs, target, percent=25, seed=7):
    """The draw in plain Python, from the definition of its scores."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def runs(text):
        words = word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = Counter(b for _, x in docs for b in runs(x)[1]), Counter(b for x in target for b in runs(x)[1])
    total_s, total_t, out, enough = sum(s.values()), sum(t.values()), {}, []
    for i, text in docs:
        n, found = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        enough += [(-score, i)] if n >= 20 else []
    for rank, (_, i) in enumerate(sorted(enough)[: len(enough) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("spread", [1, -7, (1 << 62) // 200])
def test_draw_equals_plain_python(spark, spread):
    texts, target = _odd_texts(200), _odd_texts(20, seed=3)[:30]
    ids = [(i - 100) * spread for i in range(len(texts))]
    draw = resampling.draw_documents(_docs(spark, texts, ids), _docs(spark, target), Scratch(spark, "draw"))
    assert draw.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in draw.collect()} == _draw(list(zip(ids, texts)), target)
    drawn = resampling.drawn_texts(_docs(spark, texts, ids), draw)
    assert drawn.count() == draw.where("rank is not null").count() > 0


def test_draw_from_empty_tables_and_repeated_or_missing_ids(spark):
    none = _docs(spark, [])
    assert resampling.draw_documents(none, none, Scratch(spark, "draw")).collect() == []
    long = "word " * 30
    draw = resampling.draw_documents(_docs(spark, [long] * 8, [None, None, 5, 5, 5, 1, 2, 3]), none, Scratch(spark, "draw"), percent=100)
    rows = draw.orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 9)) and Counter(r.doc_id for r in rows)[5] == 3


def test_radix_sort_ranks_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 16)
    rng = random.Random(1)
    rows = [(rng.randint(-5000, 5000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    ranked = resampling.radix_ranks(df, ["a", "b"], Scratch(spark, "sort")).collect()
    assert {r["rank"]: (r.a, r.b) for r in ranked} == dict(enumerate(sorted(rows), 1))


def _kept(texts, least, min_chars=1):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line) if len(line) >= min_chars else None

    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k is not None)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if key(x) is None or held[key(x)] < least]
        out.append((None if t is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def _line_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    lines = ["", " ", "Menu", " menu\t", "MENU", "É", "é", "\x85x", "x", "a\rb"] + [f"line {i}" for i in range(40)]
    return [None, "", "\n", *("\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(n))]


def _rows(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


@pytest.mark.parametrize("filter_bytes", [line_index.FILTER_BYTES, 0])
def test_frequent_lines_go_and_come_back(spark, filter_bytes):
    first, second = _line_texts(40, 1), _line_texts(60, 2)
    index = line_index.LineIndex(spark, Scratch(spark, "lines").root, min_documents=5)
    assert index.apply("first", added=_docs(spark, first)) and not index.apply("first", added=_docs(spark, first))
    drop = lambda texts: _rows(index.drop_lines(_docs(spark, texts), filter_bytes))
    alone = drop(first)
    assert alone == dict(enumerate(_kept(first, 5)))
    index.apply("second", added=_docs(spark, second))
    assert drop(first + second) == dict(enumerate(_kept(first + second, 5)))
    index.apply("second taken back", removed=_docs(spark, second))
    assert drop(first) == alone


def test_lines_without_an_index_or_documents_stay(spark):
    index = line_index.LineIndex(spark, Scratch(spark, "lines").root)
    assert _rows(index.drop_lines(_docs(spark, ["a\nb", None]))) == {0: ("a\nb", 2, 0), 1: (None, 1, 0)}
    index.apply("none", added=_docs(spark, []))
    assert index.drop_lines(_docs(spark, [])).collect() == [] and index.frequent_lines().collect() == []


def test_marks_can_be_added_and_removed():
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, (6000, 2), dtype=np.int64)
    marks = line_index.CuckooFilter.for_keys(4000)
    assert marks.add(keys[:3000]) and marks.add(keys[3000:4000]) and marks.has(keys[:4000]).all()
    assert not marks.has(keys[4000:]).any()
    marks.remove(keys[:2000])
    assert marks.has(keys[2000:4000]).all() and not marks.has(keys[:2000]).any()
    full = line_index.CuckooFilter.for_keys(10)
    before = full.marks.copy()
    assert not full.add(keys) and (full.marks == before).all()


def _clusters(rows, k, rounds):
    grid = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))
    middle = [grid[i] for i in sorted(grid, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        own = {n: [v for v in grid.values() if near(v)[1] == n] for n in range(len(middle))}
        middle = [[sum(c) // len(own[n]) for c in zip(*own[n])] if own[n] else m for n, m in enumerate(middle)]
    return {i: near(v)[::-1] for i, v in grid.items()}, middle


@pytest.mark.parametrize("kind", ["spread", "few values", "one point", "a line"])
def test_clusters_equal_plain_python(spark, kind):
    rng = random.Random(4)
    value = {"spread": lambda: rng.gauss(0, 1), "few values": lambda: float(rng.random() < 0.1), "one point": lambda: 0.5, "a line": lambda: 0.0}[kind]
    rows = [(i, [value() for _ in range(64)]) for i in range(300)]
    if kind == "a line":
        rows = [(i, [float(i % 40)] * 64) for i, _ in rows]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [math.nan] * 64), (905, [math.inf] * 64)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = centroids.cluster_vectors(df, Scratch(spark, "clusters"))
    expected, middle = _clusters(rows, 16, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == expected
    assert found.centroids.tolist() == middle


def test_clusters_of_few_vectors_or_none(spark):
    schema = "vec_id long, embedding array<float>"
    none = centroids.cluster_vectors(spark.createDataFrame([], schema), Scratch(spark, "clusters"))
    assert none.members.columns == ["vec_id", "cluster", "distance"] and none.members.count() == 0
    few = centroids.cluster_vectors(spark.createDataFrame([(1, [1.0] * 64), (1, [2.0] * 64), (None, [9.0] * 64)], schema), Scratch(spark, "clusters"))
    assert few.members.agg(F.sum("distance")).first()[0] == 0 and few.members.count() == 3


def test_bounds_hold():
    rng = np.random.default_rng(2)
    points = rng.integers(-40, 40, (200, 64))
    simplex = centroids.Simplex(points[:16])
    apexes = simplex.apexes(points)
    assert apexes.shape == (200, centroids.PIVOTS)
    for i in range(0, 200, 7):
        true = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        flat = ((apexes[:, :-1] - apexes[i, :-1]) ** 2).sum(axis=1)
        assert (np.sqrt(flat + (apexes[:, -1] - apexes[i, -1]) ** 2) <= true + 1e-3).all()
        assert (np.sqrt(flat + (apexes[:, -1] + apexes[i, -1]) ** 2) >= true - 1e-3).all()
