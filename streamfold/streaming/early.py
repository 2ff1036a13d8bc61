"""Early window results: partial counts emitted at processing-time intervals before a window closes.

The windowed aggregate runs in update mode under a processing-time trigger:
every ``every`` the counts of the windows that changed since the last firing
are emitted, long before the watermark closes the window; the last emission
of a window is its final count. Each firing is stored under its batch id, so
a re-run batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def windowed_updates(stream: DataFrame, keys: Sequence[str], ts: str, size: str, delay: str,
                     aggs: Sequence[Column]) -> DataFrame:
    """Tumbling-window aggregates of ``stream`` on the timestamp column ``ts`` with a watermark."""
    d = stream.withWatermark(ts, delay)
    g = d.groupBy(F.window(ts, size).alias("__w"), *keys).agg(*aggs)
    rest = [c for c in g.columns if c != "__w"]
    return g.select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *rest)


def emit_early(updates: DataFrame, path: str, checkpoint: str, every: str | None,
               fmt: str = "parquet") -> DataStreamWriter:
    """A writer storing each firing's updated windows, stamped with ``batch_id`` and ``emitted_at``.

    ``every`` is the processing-time interval between firings (``None`` leaves
    the trigger to the caller). Rows go to ``<path>/batch_id=<n>`` with
    overwrite, so the folder reads back as one table with a ``batch_id``
    column and a re-run batch replaces its own rows.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("emitted_at", F.current_timestamp())
         .write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}"))

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    if every:
        writer = writer.trigger(processingTime=every)
    return writer


def final_counts(emitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last emitted row of every window and key: the complete result once the stream caught up."""
    latest = F.max_by(F.struct(*[c for c in emitted.columns if c not in ("window_start", "window_end", *keys)]),
                      F.col("batch_id"))
    return (emitted.groupBy("window_start", "window_end", *keys).agg(latest.alias("__r"))
            .select("window_start", "window_end", *keys, "__r.*"))
