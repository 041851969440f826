"""Quality rules, with lines that recur over a source's documents taken out first.

Each document's lines are normalised (words in lower case, white space ignored), hashed and
counted once per document and source; documents with the same lines count as one, so copies
of an article aren't taken for a template. Lines that stand in more than ``LINE_SHARE`` of a
source's documents are template text. A document whose other lines hold too few words, or
too small a part of its words, is depleted and rejected, as is one that fails the base rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.words import byte_sums, hash_between, shingles, span_hashes, text_slices, word_table

MIN_WORDS = 50
#: Highest share of words in repeated three-word windows, in percent.
REPEATED_PERCENT = 50
#: A line in more than this share of a source's documents, and in so many at least, is removed.
LINE_SHARE, LINE_DOCUMENTS = 0.10, 5
#: A document is depleted if less than this share of its words remains.
LEFT_SHARE = 0.3

_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = 1


def _seen_before(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks entries whose value already stands earlier in the same text."""
    order = np.lexsort((np.arange(len(values)), values, text))
    same = np.zeros(len(values), dtype=bool)
    same[1:] = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    out = np.zeros(len(values), dtype=bool)
    out[order] = same
    return out


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            n, words = len(part), word_table(part["text"])
            data, counts, text = words.data, words.counts, words.text_of
            per_text = lambda steps: np.diff(np.r_[0, np.cumsum(steps)][words.offsets])
            letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            word_chars = np.bincount(text, letters[words.end] - letters[words.start], n).astype(np.int64)

            # lines with a word: their bytes, and the words they hold
            opens = np.unique(np.r_[words.offsets[:-1], np.flatnonzero(data == 10) + 1])
            closes = np.r_[opens[1:], len(data)]
            held = np.searchsorted(words.start, np.r_[opens, len(data)])
            full = np.flatnonzero(np.diff(held) > 0)
            opens, closes, low, high = opens[full], closes[full], held[full], held[full + 1]
            closes = closes - (data[closes - 1] == 10)
            line_text = text[low]
            again = _seen_before(line_text, hash_between(byte_sums(data), opens, closes))

            grams, of = shingles(words, 3)
            whole = counts[of] >= 3
            grams, of = grams[whole], of[whole]
            at = np.arange(len(grams)) + 2 * (np.cumsum(counts >= 3) - 1)[of] if len(grams) else np.zeros(0, np.int64)
            at = at + np.cumsum(np.where(counts < 3, counts, 0))[of]
            twice = _seen_before(of, grams) | _seen_before(of[::-1], grams[::-1])[::-1]
            covered = np.zeros(len(words.hash), dtype=np.int64)
            for k in range(3):
                covered[at[twice] + k] = 1

            normal = span_hashes(word_table(part["text"], lower=True), low, high)
            bounds = pa.array(np.searchsorted(line_text, np.arange(n + 1)).astype(np.int32))
            columns = {
                "doc_id": part["doc_id"],
                "source": part["source"],
                "n_words": pa.array(counts),
                "word_chars": pa.array(word_chars),
                "n_symbols": pa.array(per_text(_SYMBOLS[data])),
                "n_dup_lines": pa.array(np.bincount(line_text[again], minlength=n)),
                "n_repeat_words": pa.array(np.bincount(text, covered, n).astype(np.int64)),
                "line_hashes": pa.ListArray.from_arrays(bounds, pa.array(normal.view(np.int64))),
                "line_words": pa.ListArray.from_arrays(bounds, pa.array(high - low)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def judge_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in three-word
    windows that the text holds twice), ``base_failed``, ``n_template_words`` and ``kept``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. A null text has no words and fails; null
    sources form one source; rows that repeat a ``doc_id`` are judged by their own text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "source", "text").mapInArrow(
        _measures,
        f"doc_id {kind}, source {docs.schema['source'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, line_hashes array<long>, line_words array<long>",
    )
    rows = scratch.keep(rows.withColumns({"of": F.xxhash64("source"), "row": F.monotonically_increasing_id()}), "measures")
    looks = rows.select("of", F.xxhash64("line_hashes").alias("look"), "line_hashes").dropDuplicates(["of", "look"])
    lines = looks.select("of", F.explode(F.array_distinct("line_hashes")).alias("line"))
    common = lines.groupBy("of", "line").agg(F.count("*").alias("n")).where(F.col("n") >= LINE_DOCUMENTS)
    sizes = looks.groupBy("of").agg(F.count("*").alias("documents"))
    template = scratch.keep(common.join(sizes, "of").where(F.col("n") > LINE_SHARE * F.col("documents")).select("of", "line"), "template")

    held = rows.select("row", "of", F.explode(F.arrays_zip("line_hashes", "line_words")).alias("x"))
    held = held.select("row", "of", F.col("x.line_hashes").alias("line"), F.col("x.line_words").alias("words"))
    gone = held.join(template, ["of", "line"]).groupBy("row").agg(F.sum("words").alias("n_template_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    judged = rows.drop("line_hashes", "line_words", "of", "source").join(gone, "row", "left").drop("row")
    judged = judged.withColumns({"n_template_words": F.coalesce("n_template_words", F.lit(0)), "base_failed": failed})
    left = F.col("n_words") - F.col("n_template_words")
    return judged.withColumn("kept", ~F.col("base_failed") & (left >= LEFT_SHARE * F.col("n_words")) & (left > 0))
