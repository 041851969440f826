"""Find lines that many documents hold, and drop them; documents can be added and taken back.

The index is a folder. For each batch of documents it keeps an exact table of signed counts: for
each line, how many documents with it were added less those removed. Sums over the batches are
the lines' reference counts. Lines that enough documents hold are frequent. Cuckoo filters, in 64
shards by the line's hash, hold a mark of every frequent line. A batch changes
only the marks of lines that became frequent or ceased to be, so removing documents undoes what
adding them did, and no text is read again. A shard whose filter fills up gets a new one, twice as
large, from the exact table.

Texts are searched with the filters. What they find is confirmed with the exact table. Filters
that are too large to send to every task are left aside, and lines meet the exact table in a join.

A line's key is the line without white space at its ends and with A-Z in lower case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidemark.llm.words import mix, text_slices
from tidemark.sources.fs import exists, list_dirs

SHARD_BITS = 6
#: Share of a filter's places in use from which it is made anew.
FULL = 0.8
#: Filters larger than this in all aren't sent to the tasks.
FILTER_BYTES = 128 << 20
_SPACE = " \t\n\v\f\r"
_KEY = "high long, low long"
_FILTER = "shard int, marks binary"


def line_key(line: str, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line's key; None for one of fewer than ``min_chars`` characters."""
    key = line.strip(_SPACE)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def _keys(hashes: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)


class CuckooFilter:
    """Marks of keys in buckets of four; each key has two buckets where its mark may lie."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, int(n / 3).bit_length()), 4), dtype=np.uint32))

    @classmethod
    def load(cls, raw: bytes) -> CuckooFilter:
        return cls(np.frombuffer(raw, dtype=np.uint32).reshape(-1, 4).copy())

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = np.maximum(keys[:, 1].astype(np.uint64) & np.uint64(0xFFFFFFFF), 1).astype(np.uint32)
        return mark, (keys[:, 0].astype(np.uint64) & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        mark, at = self._places(keys)
        return ((self.marks[at] == mark[:, None]) | (self.marks[self._other(mark, at)] == mark[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys that it doesn't hold; False, and nothing is added, if they don't fit in."""
        before, pick = self.marks.copy(), np.random.default_rng(len(keys))
        mark, at = self._places(keys)
        for _ in range(500):
            if not len(mark):
                return True
            order = np.argsort(at, kind="stable")
            mark, at = mark[order], at[order]
            nth, free = np.arange(len(at)) - np.searchsorted(at, at), self.marks[at] == 0
            room = free.sum(axis=1)
            fits = nth < room
            column = (free.cumsum(axis=1) == nth[:, None] + 1).argmax(axis=1)
            self.marks[at[fits], column[fits]] = mark[fits]
            # of those left, one in each bucket takes the place of a mark there; all then try their other bucket
            evicts = (nth == room)[~fits]
            mark, at = mark[~fits], at[~fits]
            seats = at[evicts], pick.integers(0, 4, int(evicts.sum()))
            self.marks[seats], mark[evicts] = mark[evicts], self.marks[seats]
            at = self._other(mark, at)
        self.marks = before
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take one mark away for each key; all must be there."""
        mark, at = self._places(keys)
        while len(mark):
            # keys that agree in mark and buckets go one after another
            _, first = np.unique(np.stack([mark.astype(np.int64), np.minimum(at, self._other(mark, at))]), axis=1, return_index=True)
            one, here = mark[first], at[first]
            here = np.where((self.marks[here] == one[:, None]).any(axis=1), here, self._other(one, here))
            self.marks[here, (self.marks[here] == one[:, None]).argmax(axis=1)] = 0
            mark, at = np.delete(mark, first), np.delete(at, first)


class LineIndex:
    """The index in ``root``, a folder that every executor reaches. One writer at a time.

    Lines of at least ``min_chars`` characters that ``min_documents`` documents or more hold are
    frequent. Each row counts as a document; a null text has no lines to count."""

    def __init__(self, spark: SparkSession, root: str, min_documents: int = 10, min_chars: int = 1):
        self.spark, self.root, self.min_documents, self.min_chars = spark, root.rstrip("/"), min_documents, min_chars

    def batches(self) -> list[str]:
        """Names of the batches that count, those whose filters are complete, in order."""
        done = [b for b in list_dirs(self.spark, f"{self.root}/filters") if exists(self.spark, f"{self.root}/filters/{b}/_SUCCESS")]
        return [b.split("-", 1)[1] for b in sorted(done)]

    def _path(self, kind: str, batches: list[str], nth: int = -1) -> str:
        return f"{self.root}/{kind}/{range(len(batches))[nth]:06d}-{batches[nth]}"

    def _counted(self, docs: DataFrame) -> DataFrame:
        """Each line's key and in how many rows of ``docs`` it is, added up within tasks first."""
        least = self.min_chars

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: Counter[bytes] = Counter()
                for text in batch["text"]:
                    found.update({k for line in (text.as_py() or "").split("\n") if (k := line_key(line, least))})
                keys = _keys(found)
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(found.values(), pa.int64())], ["high", "low", "n"])

        return docs.select("text").mapInArrow(count, f"{_KEY}, n long")

    def apply(self, batch: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> bool:
        """Add documents to the index and take others back, under the name ``batch``; False if
        that was done before. A stopped batch can be repeated. ``removed`` must hold the texts as added."""
        before = self.batches()
        if batch in before:
            return False
        batches = [*before, batch]
        changes = [self._counted(df).withColumn("n", F.col("n") * sign) for df, sign in ((added, 1), (removed, -1)) if df is not None]
        change = changes[0] if len(changes) == 1 else changes[0].unionByName(changes[1])
        change = change.groupBy("high", "low").agg(F.sum("n").alias("n")).where("n <> 0")
        change.write.mode("overwrite").parquet(self._path("counts", batches))
        # lines that are frequent now or were so before, with their shard
        now = self._counts(batches[-1:], len(before)).withColumn("changed", F.col("n"))
        if before:
            now = now.unionByName(self._counts(before).withColumn("changed", F.lit(0).cast("long")))
        now = now.groupBy("high", "low").agg(F.sum("n").alias("n"), F.sum("changed").alias("changed"))
        is_now, was = F.col("n") >= self.min_documents, F.col("n") - F.col("changed") >= self.min_documents
        shard = F.shiftrightunsigned("high", 64 - SHARD_BITS).cast("int")
        frequent = now.where(is_now | was).select(shard.alias("shard"), "high", "low", "n", is_now.alias("is_now"), was.alias("was"))
        frequent.write.mode("overwrite").parquet(self._path("frequent", batches))
        frequent = self.spark.read.schema(frequent.schema).parquet(self._path("frequent", batches))
        old = self.spark.createDataFrame([], _FILTER)
        if before:
            old = self.spark.read.schema(_FILTER).parquet(self._path("filters", before))
        seats = {r.shard: r.seats for r in old.select("shard", (F.length("marks") / 4).alias("seats")).collect()}
        wanted = frequent.where("is_now").groupBy("shard").count().collect()
        anew = [r.shard for r in wanted if r["count"] > FULL * seats.get(r.shard, 0)]
        whole = F.col("shard").isin(anew)
        moved = frequent.where(F.when(whole, F.col("is_now")).otherwise(F.col("is_now") != F.col("was")))
        moved = moved.select("shard", "high", "low", F.col("is_now").alias("enters"))
        filters = moved.groupBy("shard").cogroup(old.where(~whole).groupBy("shard")).applyInArrow(_changed_filter, _FILTER)
        filters.write.mode("overwrite").parquet(self._path("filters", batches))
        return True

    def _counts(self, batches: list[str], first: int = 0) -> DataFrame:
        paths = [f"{self.root}/counts/{first + i:06d}-{b}" for i, b in enumerate(batches)]
        return self.spark.read.schema(f"{_KEY}, n long").parquet(*paths)

    def frequent_lines(self) -> DataFrame:
        """Keys (``high``, ``low``) and exact reference counts ``n`` of the frequent lines."""
        batches = self.batches()
        if not batches:
            return self.spark.createDataFrame([], f"{_KEY}, n long")
        return self.spark.read.parquet(self._path("frequent", batches)).where("is_now").select("high", "low", "n")

    def drop_lines(self, docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
        """``docs`` without frequent lines in ``text``, and with ``n_lines``, the lines each had, and
        ``n_dropped``. Columns of these names are replaced. A null text stays null, as one line."""
        batches = self.batches()
        docs, least = docs.drop("n_lines", "n_dropped"), self.min_chars
        schema = StructType(list(docs.schema)).add("n_lines", "long").add("n_dropped", "long")
        filters = self.spark.read.parquet(self._path("filters", batches)) if batches else None
        size = filters.agg(F.sum(F.length("marks"))).first()[0] or 0 if batches else 0
        if size > filter_bytes:
            return self._drop_by_join(docs, schema)
        shards = {r.shard: CuckooFilter.load(r.marks) for r in filters.collect()} if batches else {}
        sent = self.spark.sparkContext.broadcast(shards)

        def probe(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: set[bytes] = set()
            for batch in rows:
                for part in text_slices(batch):
                    lines = {k for t in part["text"] for line in (t.as_py() or "").split("\n") if (k := line_key(line, least))} - found
                    found |= _marked(sent.value, lines)
            keys = _keys(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["high", "low"])

        # about one in 500 million other lines has the mark of a frequent one
        wrong = docs.select("text").mapInArrow(probe, _KEY).distinct().join(self.frequent_lines(), ["high", "low"], "left_anti") if shards else None
        known = {np.array([r.high, r.low]).tobytes() for r in wrong.collect()} if shards else set()

        def drop(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for part in text_slices(batch):
                    lines = {k for t in part["text"] for line in (t.as_py() or "").split("\n") if (k := line_key(line, least))}
                    gone = _marked(sent.value, lines) - known
                    yield _without(part, lambda _: gone, least, schema.names)

        return docs.mapInArrow(drop, schema)

    def _drop_by_join(self, docs: DataFrame, schema) -> DataFrame:
        """The same, by joins alone: the lines of each distinct text meet the exact table."""
        least = self.min_chars

        def lines(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for part in text_slices(batch):
                    of = [(i, k) for i, t in enumerate(part["text"]) for k in {line_key(x, least) for x in (t.as_py() or "").split("\n")} if k]
                    keys = _keys(k for _, k in of)
                    yield pa.RecordBatch.from_arrays([part["_text"].take(pa.array([i for i, _ in of], pa.int64())), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["_text", "high", "low"])

        docs = docs.withColumn("_text", F.xxhash64("text"))
        held = docs.select("_text", "text").mapInArrow(lines, f"_text long, {_KEY}").join(self.frequent_lines(), ["high", "low"], "left_semi")
        gone = held.distinct().groupBy("_text").agg(F.collect_list("high").alias("_high"), F.collect_list("low").alias("_low"))

        def drop(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for part in text_slices(batch):
                    keys = [{np.array(k).tobytes() for k in zip(h or [], l or [])} for h, l in zip(part["_high"].to_pylist(), part["_low"].to_pylist())]
                    yield _without(part, keys.__getitem__, least, schema.names)

        return docs.join(gone, "_text", "left").mapInArrow(drop, schema)


def _changed_filter(moved: pa.Table, old: pa.Table) -> pa.Table:
    """The filter of one shard after some of its lines became frequent or ceased to be; without
    an old one, a new one of its frequent lines."""
    shard = (moved if moved.num_rows else old)["shard"][0].as_py()
    keys, enters = np.stack([moved["high"].to_numpy(), moved["low"].to_numpy()], axis=1), moved["enters"].to_numpy().astype(bool)
    marks = CuckooFilter.load(old["marks"][0].as_py()) if old.num_rows else CuckooFilter.for_keys(2 * len(keys))
    marks.remove(keys[~enters])
    if not marks.add(keys[enters]):
        raise RuntimeError(f"the marks of {int(enters.sum())} lines don't fit into shard {shard}")
    return pa.table({"shard": pa.array([shard], pa.int32()), "marks": pa.array([marks.marks.tobytes()], pa.binary())})


def _marked(shards: dict[int, CuckooFilter], lines: set[bytes]) -> set[bytes]:
    """The lines whose mark is in the filters."""
    hashes = list(lines)
    keys = _keys(hashes)
    of, found = keys[:, 0].astype(np.uint64) >> np.uint64(64 - SHARD_BITS), np.zeros(len(keys), dtype=bool)
    for shard in shards:
        at = np.flatnonzero(of == shard)
        found[at] = shards[shard].has(keys[at])
    return {hashes[i] for i in np.flatnonzero(found)}


def _without(part: pa.RecordBatch, gone_of, least: int, names: list[str]) -> pa.RecordBatch:
    """The batch's texts without the lines that ``gone_of`` gives for each row."""
    texts, had, dropped = [], [], []
    for i, text in enumerate(part["text"]):
        lines, gone = (text.as_py() or "").split("\n"), gone_of(i)
        kept = [line for line in lines if line_key(line, least) not in gone]
        texts.append("\n".join(kept) if text.is_valid else None)
        had.append(len(lines))
        dropped.append(len(lines) - len(kept))
    new = {"text": pa.array(texts, part.schema.field("text").type), "n_lines": pa.array(had, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
    return pa.RecordBatch.from_arrays([new[n] if n in new else part[n] for n in names], names)
