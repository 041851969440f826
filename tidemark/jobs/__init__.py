"""Runnable jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the landing lines tables
``play_lines.parquet`` and ``user_lines.parquet`` and the stored tables
``user_dimension.parquet`` and ``play_bronze.parquet``. Jobs that write take a fresh
folder under the cluster's shared ``spark.checkpoint.dir`` and return what they read
back, so the result reflects storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Logical landing root written into ``source_file`` for rows built from lines tables.
LANDING_ROOT = "/landing/raw"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "play_lines")


def user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_lines")


def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_dimension")


def play_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "play_bronze")
