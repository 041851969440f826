"""Token totals by source, language and tokenizer, kept current by signed changes.

A store is a folder with a ledger and totals. A batch of changes inserts, revises or deletes
documents. For each document it names, the batch takes back what the ledger holds for it (a
negative row) and adds its new count (a positive row). Both are appended, with their sums as
the batch's change of the totals. Totals are sums over these small tables, and no text is
counted twice. A batch counts only once its totals are written, which Spark does in one last
step; applying it again changes nothing, and a stopped one can be repeated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.words import text_slices
from tidemark.sources.fs import exists, list_dirs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")
_loaded: dict[str, tiktoken.Encoding] = {}


class Tokenizer:
    """A byte-level BPE from a ``.tiktoken`` rank file, sent to tasks as the file's content."""

    def __init__(self, path: str):
        self.version, self.ranks = Path(path).stem, Path(path).read_bytes()

    def counts(self, texts: list[str]) -> list[int]:
        if self.version not in _loaded:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
            _loaded[self.version] = tiktoken.Encoding(self.version, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return [len(x) for x in _loaded[self.version].encode_ordinary_batch(texts, num_threads=1)]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``docs`` without ``text`` and with ``tokens``, the number of its tokens (null text: 0)."""
    kept = [c for c in docs.columns if c not in ("text", "tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts = tokenizer.counts([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(counts, pa.int64())], [*kept, "tokens"])

    docs = docs.select(*kept, "text")
    return docs.mapInArrow(run, docs.drop("text").schema.add("tokens", "long"))


class TokenTotals:
    """The store in ``root``, a folder that every executor reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def batches(self) -> list[str]:
        """Names of the batches that count, those whose totals are complete."""
        return [b for b in list_dirs(self.spark, f"{self.root}/totals") if exists(self.spark, f"{self.root}/totals/{b}/_SUCCESS")]

    def apply(self, batch: str, changes: DataFrame, tokenizer: Tokenizer) -> bool:
        """Apply ``changes`` under the name ``batch``; False if that was done before.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and may have ``deleted``. A row
        inserts its document or replaces what was counted for it; a deleted one only takes that
        back. Rows that repeat a ``doc_id`` within a batch add up, as do rows without one, which
        can't be revised later."""
        if batch in self.batches():
            return False
        deleted = F.coalesce(F.col("deleted"), F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        rows = changes.select("doc_id", "source", "lang", "text", deleted.alias("gone"))
        ledger = count_tokens(rows.where("not gone").drop("gone"), tokenizer)
        ledger = ledger.select("doc_id", "source", "lang", F.lit(tokenizer.version).alias("tokenizer"), "tokens", F.lit(1).cast("long").alias("documents"))
        if before := self.batches():
            old = self.spark.read.parquet(*(f"{self.root}/ledger/{b}" for b in before))
            old = old.where(F.col("tokenizer") == tokenizer.version).join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
            old = old.groupBy("doc_id", *KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
            taken_back = old.where("documents <> 0 or tokens <> 0").withColumns({c: -F.col(c) for c in ("tokens", "documents")})
            ledger = ledger.unionByName(taken_back)
        path = f"{self.root}/ledger/{batch}"
        ledger.write.mode("overwrite").parquet(path)
        changed = self.spark.read.schema(ledger.schema).parquet(path)
        sums = changed.groupBy(*KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
        sums.write.mode("overwrite").parquet(f"{self.root}/totals/{batch}")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``tokens`` and ``documents`` after all batches."""
        parts = [f"{self.root}/totals/{b}" for b in self.batches()]
        if not parts:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, tokens long, documents long")
        sums = self.spark.read.parquet(*parts).groupBy(*KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
        return sums.where("documents <> 0 or tokens <> 0")
