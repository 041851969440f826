"""Each operator applied with its production settings to its whole table in ``tables_dir``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import centroids, decontaminate, line_frequency, line_index, mixing, near_copies, page_text, repeated_bytes, resampling, sentence_spans, token_totals, toxicity, warc
from tidemark.llm.scratch import Scratch

TOKENIZER = "byte_bpe_50k.tiktoken"
ARCHIVE_DATE = "2026-03-01T00:00:00Z"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with sources weighing 5, 2, 1 in turn takes."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"), Scratch(spark, "mix"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document already holds."""
    return sentence_spans.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"), Scratch(spark, "spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = page_text.extract_text(_table(spark, tables_dir, "pages"), Scratch(spark, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return line_frequency.judge_documents(_table(spark, tables_dir, "documents"), Scratch(spark, "lines"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles; the first is kept."""
    groups = near_copies.near_copy_groups(_table(spark, tables_dir, "documents"), Scratch(spark, "near"), width=2)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return decontaminate.find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the documents, by a hash of their id, is held out:
    their labels are never used, so that they show how well the score does."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out), Scratch(spark, "toxicity"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    scratch = Scratch(spark, "warc")
    folder = scratch.root if "://" in scratch.root or scratch.root.startswith("file:") else f"file://{scratch.root}"
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/files", scratch, ARCHIVE_DATE)
    return warc.read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def corpus_token_totals(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer. ``tokenizer`` is a rank
    file; by default the one named ``TOKENIZER`` in the folder TOKENIZER_DIR."""
    store = token_totals.TokenTotals(spark, Scratch(spark, "tokens").root)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    store.apply("documents", _table(spark, tables_dir, "documents"), token_totals.Tokenizer(path))
    return store.totals()


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that each document loses when every repeated string of 100 bytes is removed."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, tables_dir, "documents"), Scratch(spark, "bytes")).drop("kept")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by how much its words are like those of the benchmark; a quarter of
    those with 20 words or more is drawn, and ranked."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return resampling.draw_documents(docs, target, Scratch(spark, "resampling"))


def documents_without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses when lines that ten documents hold go from all of them,
    and a digest of what is left."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    index = line_index.LineIndex(spark, Scratch(spark, "lines").root)
    index.apply("documents", added=docs)
    left = F.sha2(F.coalesce("text", F.lit("")), 256)
    return index.drop_lines(docs).select("doc_id", "n_lines", "n_dropped", left.alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its squared distance to the centroid, the sums of
    these distances, and a digest of the centroid."""
    found = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"), Scratch(spark, "clusters"))
    sums = {r.cluster: r.inertia for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    rows = [(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
