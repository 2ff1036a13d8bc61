"""Joining a stream against a table that is re-read on a schedule.

The table (rules, targets, limits) changes outside the stream. Each
micro-batch joins against the copy loaded most recently; a copy older than
the refresh interval is replaced by a fresh read before the batch joins. A
copy is kept in memory between batches and is broadcast only after a count
proves it small.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from streamfold.operators.joins import broadcast_if_small


class RefreshingTable:
    """A table loaded by ``load()`` and re-loaded once ``every_s`` seconds have passed."""

    def __init__(self, load: Callable[[], DataFrame], every_s: float,
                 clock: Callable[[], float] = time.monotonic) -> None:
        self.load = load
        self.every_s = every_s
        self.clock = clock
        self.loaded_at: float | None = None
        self.loads = 0
        self._table: DataFrame | None = None

    def current(self) -> DataFrame:
        now = self.clock()
        if self._table is None or self.loaded_at is None or now - self.loaded_at >= self.every_s:
            fresh = self.load().persist()
            fresh.count()
            if self._table is not None:
                self._table.unpersist()
            self._table, self.loaded_at = fresh, now
            self.loads += 1
        return self._table


def refreshing_join(stream: DataFrame, table: RefreshingTable, on: Sequence[str],
                    path: str, checkpoint: str, how: str = "inner",
                    finish: Callable[[DataFrame], DataFrame] | None = None,
                    fmt: str = "parquet") -> DataStreamWriter:
    """A writer joining each micro-batch with the current copy of ``table`` and storing the result.

    ``finish`` shapes the joined rows (filters, derived columns). Rows go to
    ``<path>/batch_id=<n>`` with overwrite, so a re-run batch replaces its rows.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(broadcast_if_small(table.current()), list(on), how)
        if finish is not None:
            joined = finish(joined)
        joined.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")

    return (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(store))
