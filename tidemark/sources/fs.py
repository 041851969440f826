"""Storage listing through Spark's Hadoop file system, so that paths on any store the
cluster can reach (HDFS, object stores, local) resolve the same way."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isFile())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names of all files below ``path``. Spark gives every file that it writes a
    new name, so a table's folder that was written again has another one."""
    fs, jpath = _fs_and_path(spark, path)
    files, names = fs.listFiles(jpath, True), []
    while files.hasNext():
        names.append(files.next().getPath().toUri().getPath())
    return hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file without a Spark job."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file, empty if there is none."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return ""
    source = fs.open(jpath)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a file or folder a new path, which must not exist yet."""
    fs, source = _fs_and_path(spark, path)
    _, target = _fs_and_path(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} can't become {to}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the caller wrote earlier in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
