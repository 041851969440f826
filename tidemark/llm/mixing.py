"""Mix sources to target shares of words, in a fixed order that interleaves them evenly.

The mix is a sequence of slots of ``BLOCK_WORDS`` words. Slot ``i`` stands at the fractional
part of ``i`` times the golden ratio; the source whose stretch of the cumulative target
weights holds that point fills the slot, so any stretch of the mix is close to the target
shares. A source's documents lie end to end in a shuffled order, repeated as often as its
target needs, and are cut into blocks of equal length; its ``r``-th slot takes its ``r``-th
block. All of it is DataFrame operations: ranks and positions come from sums over chunks of
bounded size plus running totals of those chunks, so that one large source needs no task of
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.scratch import Scratch

BLOCK_WORDS = 64
#: Slots, or documents on average, that are ranked together in one task.
CHUNK = 1 << 15
#: Cells of the unit interval in which slots look up their source.
CELLS = 1 << 12
GOLDEN = 0.6180339887498949
_MAX_REPEATS = 3
#: Partitions that the text of the mix is put together in at most.
_MOST_STRETCHES = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of bytes other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """A row per source: ``source_no`` (rank by code point, null last), ``source_size``, ``target``.

    Sources weigh ``weights`` in turn and share all words; none gets more than three times its
    own words, and what is cut off is shared again by weight until no source is above."""
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    every = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(every) - 1).withColumns(
        {"weight": F.get(cycle, F.col("source_no") % len(weights)), "cap": F.col("source_size") * float(_MAX_REPEATS)}
    )
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, onward = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    sources = sources.withColumn("level", level).withColumn("capped", F.col("cap") < F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.coalesce(shared, F.lit(0.0))))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _running(rows: DataFrame, key: str, chunk: str, value: Column) -> DataFrame:
    """For each key and chunk, the total of ``value`` over the key's earlier chunks."""
    sums = rows.groupBy(key, chunk).agg(value.alias("sum"))
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(key, chunk, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"))


def mix_sources(docs: DataFrame, scratch: Scratch, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents. ``docs`` needs ``doc_id``, ``source`` and ``text``.

    Returns two tables. The first has a row per document: ``doc_id``, ``source``, ``size`` (words;
    0 for a null text), ``source_no``, ``source_size``, ``target`` (words of its source in the
    mix), ``start`` (its place in its source) and ``text_hash``. The second has a row for each piece
    of the mix: ``slot``, ``place`` (its first word in the slot), ``source_no``, ``start``, ``doc_id``
    and ``text_hash`` of the document, and ``first_word`` and ``words`` taken from it there. Null
    sources form one source; repeated rows are documents of their own; texts without words take
    no part. The same input gives the same mix again.
    """
    sized = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")), "sizes")
    sources = scratch.keep(source_targets(sized, weights), "sources")
    n_docs, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    order = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.join(sources.withColumnRenamed("source", "name"), F.expr("source <=> name")).drop("name")
    placed = placed.withColumns({"order": order, "chunk": F.shiftright(order, 24) % F.lit(n_docs // CHUNK + 1)})
    so_far = Window.partitionBy("source_no", "chunk").orderBy("order", "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("inside", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
    laid = inside.join(_running(placed, "source_no", "chunk", F.sum("size")), ["source_no", "chunk"])
    laid = scratch.keep(
        laid.select("doc_id", "source", "size", "source_no", "source_size", "target", (F.col("inside") + F.col("earlier")).alias("start"), "text_hash"),
        "laid",
    )

    reach = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    stretches = sources.select("source_no", (F.sum("target").over(reach) / float(max(words, 1))).alias("high"), (F.col("target") / float(max(words, 1))).alias("share"))
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1))
    stretches = stretches.where("share > 0").withColumn("low", F.greatest(F.col("high") - F.col("share"), F.lit(0.0)))
    stretches = stretches.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    slots = docs.sparkSession.range(-(-words // BLOCK_WORDS)).withColumnRenamed("id", "slot")
    slots = slots.withColumn("point", (F.col("slot") * GOLDEN) % 1.0).withColumn("cell", cell(F.col("point")))
    slots = slots.join(stretches, "cell").where("point >= low and point < high")
    slots = slots.select("source_no", "slot", F.floor(F.col("slot") / CHUNK).alias("chunk"))
    rank = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    ranked = slots.withColumn("inside", rank).join(_running(slots, "source_no", "chunk", F.count("*")), ["source_no", "chunk"])
    ranked = ranked.select("source_no", "slot", (F.col("inside") + F.col("earlier")).alias("block"))

    turns = laid.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(_MAX_REPEATS - 1))))
    turns = turns.withColumn("low", F.col("start") + F.col("turn") * F.col("source_size")).withColumn(
        "high", F.least(F.col("low") + F.col("size"), F.round("target").cast("long"))
    )
    blocks = turns.where("low < high").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("low") / BLOCK_WORDS), F.floor((F.col("high") - 1) / BLOCK_WORDS)))
    )
    begin = F.greatest("low", F.col("block") * BLOCK_WORDS)
    part = {"words": F.least("high", (F.col("block") + 1) * BLOCK_WORDS) - begin, "first_word": begin - F.col("low"), "place": begin - F.col("block") * BLOCK_WORDS}
    pieces = blocks.withColumns(part).join(ranked, ["source_no", "block"])
    return laid, pieces.select("slot", "place", "source_no", "start", "doc_id", "text_hash", "first_word", "words")


def mixed_text(docs: DataFrame, scratch: Scratch, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """The mix itself: a row per ``slot`` with its ``text`` and the ``pieces`` it is made of (``place``
    in the slot, ``doc_id``, ``first_word`` in the document, ``words``). Rows are in order of slot,
    within and across the partitions, so files written from them are too.

    White space between a piece's words is kept; pieces of a slot are joined by a line's end."""
    laid, pieces = mix_sources(docs, scratch, weights)
    slots = -(-(laid.agg(F.sum("size")).first()[0] or 0) // BLOCK_WORDS)
    stretch = max(CHUNK, -(-slots // _MOST_STRETCHES))
    key = [F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash"]
    lists = pieces.groupBy(*key).agg(F.collect_list(F.struct("slot", "place", "doc_id", "first_word", "words")).alias("pieces"))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).select(*key, "text").join(lists, ["id", "text_hash"])
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]++[\x20\x09-\x0D]*+)"), F.lit(1))
    # the inner array is a variable of the outer function, so that a text is split only once
    cut = lambda split: F.transform("pieces", lambda p: p.withField("text", F.rtrim(F.array_join(F.slice(split, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), ""))))
    # rows that are alike share their pieces, which are then cut from each of them
    found = texts.select(F.explode(F.flatten(F.transform(F.array(words), cut))).alias("p")).select("p.*")
    # texts move once to where their slots are put together, each partition a stretch of the mix
    found = found.withColumn("stretch", F.floor(F.col("slot") / stretch).cast("int")).repartitionById(slots // stretch + 1, "stretch")
    piece = F.struct("place", "doc_id", "first_word", "words", "text")
    whole = found.groupBy("stretch", "slot").agg(F.array_sort(F.collect_set(piece)).alias("pieces")).sortWithinPartitions("slot")
    return whole.select("slot", F.array_join("pieces.text", "\n").alias("text"), F.transform("pieces", lambda p: p.dropFields("text")).alias("pieces"))


def words_taken(docs: DataFrame, scratch: Scratch, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words that
    the mix takes from it with repeats counted (at most three times its size)."""
    laid, pieces = mix_sources(docs, scratch, weights)
    taken = pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    rows = laid.where("size > 0").join(taken, ["source_no", "start"], "left").unionByName(
        laid.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    )
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
