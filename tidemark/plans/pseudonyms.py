"""Copies of plays and user history that name nobody, for development and tests.

Keys are HMAC-SHA-256 of the exact id text under a secret: equal ids get equal keys in every
table and run with that secret, and without it no key can be computed from its id. The copy
doesn't hold the secret. The query plan holds what is derived from it, so guard the logs of the run
like the secret itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources import tables

BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` in lower-case hex; NULL stays NULL."""
    if not secret:
        raise ValueError("an empty secret protects nobody")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pad = lambda mask: F.unhex(F.lit(bytes(b ^ mask for b in key).hex()))
    inner = F.sha2(F.concat(pad(0x36), text.cast("binary")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)


def with_keys(rows: DataFrame, secret: str, ids: dict[str, str], without: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with each column of ``ids`` replaced, in its place, by its key under the new name."""
    return rows.select(*[keyed_hash(F.col(c), secret).alias(ids[c]) if c in ids else F.col(c) for c in rows.columns if c not in without])


def copy_pseudonymised(clean: DataFrame, history: DataFrame, root: str, secret: str) -> tuple[DataFrame, DataFrame]:
    """Store clean plays and the user dimension in ``root`` under keys instead of ids, without
    e-mail addresses. Returns both as stored."""
    spark = clean.sparkSession
    plays = with_keys(clean, secret, {"user_id": "user_key", "device_id": "device_key"})
    users = with_keys(history, secret, {"user_id": "user_key"}, without=("email",))
    tables.replace_days(plays, f"{root}/plays")
    users.write.parquet(f"{root}/user_history")
    return tables.read_table(spark, f"{root}/plays", plays.schema), tables.read_table(spark, f"{root}/user_history", users.schema)
