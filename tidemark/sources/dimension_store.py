"""Versioned storage of a type-2 dimension.

Each replacement writes a complete new version folder ``<root>/v<nnnnnn>-<tag>/`` and
never touches the folder being read, so a failure mid-write leaves the previous version
readable and complete. Readers take the highest-numbered folder with Spark's
``_SUCCESS`` marker; an unfinished write has none and is ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import feeds
from tidemark.functions.time import conform
from tidemark.sources import fs

_VERSION = re.compile(r"^v(\d{6})-(.*)$")


class DimensionStore:
    """A dimension kept as successive complete versions under one root."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType = feeds.DIMENSION_STORED_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[tuple[int, str, str]]:
        """Complete versions as ``(number, tag, path)``, oldest first."""
        found = []
        for name in fs.list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            path = f"{self.root}/{name}"
            if m and fs.exists(self.spark, f"{path}/_SUCCESS"):
                found.append((int(m.group(1)), m.group(2), path))
        return sorted(found)

    def latest(self) -> tuple[int, str, str] | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame:
        """The latest complete version, or an empty dimension on the first run."""
        return read_or_empty(self.spark, self.latest_path(), self.schema)

    def clear(self, keep: str | None = None) -> None:
        """Empty all versions but that in the folder ``keep``, unfinished ones included, so that what
        they held can't be read any more."""
        for name in fs.list_dirs(self.spark, self.root):
            if _VERSION.match(name) and f"{self.root}/{name}" != keep:
                self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.root}/{name}")

    def latest_path(self) -> str | None:
        last = self.latest()
        return last[2] if last else None

    def applied(self) -> dict[str, str]:
        """The drop days that the latest complete version holds, in order, each with the state of
        its data that was applied."""
        last = self.latest()
        return json.loads(fs.read_text(self.spark, self._lineage(last[2])) or "{}") if last else {}

    def _lineage(self, version: str) -> str:
        return f"{self.root}/_days/{version.rsplit('/', 1)[1]}.json"

    def write(self, df: DataFrame, tag: str = "", days: Mapping[str, str] | None = None) -> str:
        """Store ``df`` as a new version; returns its path.

        ``days`` are the drop days it holds, with the state of each one's data; by default those
        of the version before. They are stored first, so a complete version always knows its
        days; ``base`` starts anew."""
        if days is None:
            days = {} if tag == "base" else self.applied()
        last = self.latest()
        # also skip numbers of unfinished versions so a retry never reuses their folder
        taken = [int(m.group(1)) for m in map(_VERSION.match, fs.list_dirs(self.spark, self.root)) if m]
        number = max([last[0] if last else 0] + taken) + 1
        path = f"{self.root}/v{number:06d}-{tag or 'x'}"
        conformed = conform(df, self.schema)
        fs.write_text(self.spark, self._lineage(path), json.dumps(dict(days), sort_keys=True))
        conformed.write.mode("errorifexists").parquet(path)
        return path


def read_or_empty(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """Read a stored dimension, or an empty typed frame when it does not exist yet.

    Existence is decided by the storage the path names (through Spark's file system),
    not by the driver's local disk."""
    if path is None or not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
