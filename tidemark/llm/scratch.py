"""Intermediate tables in the cluster's shared folder.

Writing a table cuts lineage and survives the loss of executors. Each job takes a new
folder under the one ``spark.checkpoint.dir`` names; the tables stay there, as the result
returned may still read them, and go with the cluster's own clean-up of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.workspace import run_folder


class Scratch:
    """A new shared folder for one run of the job ``name``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.tables = spark, run_folder(spark, name), 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as Parquet and return it as read back."""
        self.tables += 1
        path = f"{self.root}/{self.tables:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def matching(self, rows: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
        """The rows whose ``key`` (an integer) occurs in ``ids``, written once.

        Spark first drops most other rows with a Bloom filter of a fixed 8 MB, so that long
        texts that aren't asked for aren't shuffled; the join itself stays exact."""
        wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t", "numBits": "67108864", "expectedNumItems": "4000000"}
        wanted = {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in wanted.items()}
        before = {k: self.spark.conf.get(k, None) for k in wanted}
        ids = self.keep(ids.select(key).distinct(), f"{name}-ids")
        try:
            for k, v in wanted.items():
                self.spark.conf.set(k, v)
            # Spark builds the filter only from a side that has a condition on it
            return self.keep(rows.join(ids.where(F.col(key) >= -(1 << 63)), key, "left_semi"), name)
        finally:
            for k, v in before.items():
                self.spark.conf.unset(k) if v is None else self.spark.conf.set(k, v)
