"""Running a streaming query until it has caught up with its input."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (needed by ``transformWithState``), unless a provider is set.

    RocksDB keeps state on local disk; with changelog checkpointing (turned
    on here unless set) each checkpoint uploads only the batch's changes, so
    state larger than executor memory is saved every batch and recovers
    after a lost executor.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, None) is None:
        spark.conf.set(changelog, "true")


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has read all input.

    The input is taken in as many micro-batches as the source's rate limits
    ask for (``maxFilesPerTrigger``), and the query stops by itself.
    """
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not catch up in {timeout_s}s")
    if query.exception():
        raise query.exception()
    return query


def run_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait until a running query (any trigger) has processed all input so far, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def batches_run(query: StreamingQuery) -> int:
    """Micro-batches that read input in the query's recent progress."""
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
