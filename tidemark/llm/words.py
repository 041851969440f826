"""Words of whole texts as NumPy arrays, computed for many texts at once inside a task.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). A
``WordTable`` holds, for the texts of one Arrow slice, where each word lies and a 64-bit
hash of it, so that operators work on whole columns of words instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone, whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[: n + 1]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``SLICE_BYTES`` bytes."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(sizes)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each starts (one more for the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def byte_sums(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Running sums from which ``hash_between`` gives the hash of any stretch of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(_BASE, len(data))[:-1], out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``start`` up to ``end``, the same wherever a stretch lies."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


@dataclass
class WordTable:
    """Words of a slice of texts: byte ``start`` and ``end``, ``hash``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the position of its text in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def word_table(texts: pa.Array, lower: bool = False) -> WordTable:
    """Find and hash the words of ``texts`` (null: no words). ``lower`` makes A-Z equal a-z."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word never runs into the next text
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = hash_between(byte_sums(data, _LOWER_CODES if lower else _BYTE_CODES), start, end)
    return WordTable(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def span_hashes(words: WordTable, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of words ``start`` up to ``end``, the same wherever the span lies."""
    sums = np.zeros(len(words.hash) + 1, dtype=np.uint64)
    np.cumsum(words.hash * powers(_BASE, len(words.hash))[:-1], out=sums[1:])
    return hash_between(sums, start, end)


def shingles(words: WordTable, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie in one text, and each run's text.

    A text with fewer words, but at least one, gives its whole sequence as one run."""
    h, text, n = words.hash, words.text_of, len(words.hash)
    out = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for k in range(width):
        out = mix(out + h[k : n - width + 1 + k] + np.uint64(k))
    whole = text[: len(out)] == text[width - 1 :]
    found, of = out[whole], text[: len(out)][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        alone = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            at = words.first[short] + k
            has = k < words.counts[short]
            alone[has] = mix(alone[has] + h[at[has]] + np.uint64(k))
        found, of = np.r_[found, mix(alone + np.uint64(width))], np.r_[of, short]
        order = np.argsort(of, kind="stable")
        found, of = found[order], of[order]
    return found, of


def distinct_per_text(values: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values once, ordered by text and value, and the bounds of each text."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(n + 1))
