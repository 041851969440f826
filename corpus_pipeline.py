"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame that is written as Parquet before the next step reads it. All but the last return
the columns of the documents table; the last gives the text of the mix, slot by slot. ``run`` applies them all to the documents of a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import decontaminate, mixing, near_copies, sentence_spans, toxicity
from tidemark.llm.scratch import Scratch

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, Scratch(spark, "toxicity"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-copies."""
    scratch = Scratch(spark, "near")
    groups = near_copies.near_copy_groups(docs, scratch)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(scratch.keep(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents stay, with what is left of them."""
    left = sentence_spans.remove_repeated_passages(docs, Scratch(spark, "spans"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the documents: repeat, cut and interleave their texts."""
    return mixing.mixed_text(docs, Scratch(spark, "mix"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared folder."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir), name)
    return docs
