"""Streaming maintenance of the users type-2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans import users
from tidemark.sources import tables
from tidemark.streaming.plays import run_to_end, write_batch_days

DAY = "snapshot_date"


def maintain_history(
    lines: DataFrame, landing_root: str, t: users.UserTables, base_dimension: DataFrame, checkpoint: str
) -> None:
    """Apply users extracts to the dimension as they arrive, one drop at a time.

    Micro-batches only store raw rows, as a drop's files may be spread over several of them.
    Once everything that has arrived is stored, the drops are applied in day order; a late or
    repeated one rebuilds the history. The dimension knows which raw files it was made from, so
    rows that an earlier run stored but never applied are applied now."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch_days(users.raw_rows(batch, landing_root), t.raw_root, batch_id)

    q = (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    users.catch_up(t, base_dimension)
