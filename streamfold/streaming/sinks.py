"""Sinks: exactly-once folder tables, day-partitioned appends and batched loads with dead letters.

``write_once`` uses the file sink, which records the files of each
micro-batch in a log under the output folder together with the checkpoint.
A batch that is re-run after a failure or restart replaces its own files, and
readers of the folder see only committed files, so every record is written
exactly once.

``bulk_write`` sends rows to an external store in batches from the
executors, retrying failed batches; what still fails after the last retry
comes back as rows, which one write saves to a dead-letter folder.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from streamfold.sources.stores import arrow_uri

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_once(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
               fmt: str = "parquet") -> DataStreamWriter:
    """A writer that appends a stream to the folder table at ``path`` exactly once.

    Start it with any trigger; restarting from the same ``checkpoint`` resumes
    after the last committed batch.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def read_folder_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by ``write_once``: committed files only, partition columns as written."""
    return spark.read.format(fmt).load(path)


def day_partition(ts_ms: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """The UTC day of an epoch-millisecond column as text, the partition value of daily tables."""
    col = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.date_format(F.timestamp_millis(col), fmt)


def append_daily(stream: DataFrame, ts_ms: str, path: str, checkpoint: str,
                 day_col: str = "dt", writers: int = 8) -> DataStreamWriter:
    """Append a stream to a folder table partitioned by the UTC day of ``ts_ms``.

    Rows with a null time land in the table format's null partition. Each
    micro-batch writes at most ``writers`` files per day it touches: a day's
    rows are dealt over that many tasks, as a live batch is mostly one day.
    """
    d = stream.withColumn(day_col, day_partition(ts_ms))
    share = F.pmod(F.xxhash64(ts_ms), F.lit(writers))
    return write_once(d.repartition(day_col, share), path, checkpoint, partition_by=[day_col])


# ------------------------------------------------------------------ bulk loads

FAILED_FIELDS = [StructField("batch_key", StringType()), StructField("attempts", IntegerType()),
                 StructField("error", StringType())]


def batch_key(pdf: pd.DataFrame, key_col: str) -> str:
    """A stable name for a batch: the same rows give the same key on every retry and re-run."""
    keys = "\n".join(pdf[key_col].astype(str).tolist())
    return f"{hashlib.sha256(keys.encode('utf-8')).hexdigest()}-{len(pdf)}"


def bulk_write(df: DataFrame, send: Callable[[str, pd.DataFrame], None], key_col: str,
               batch_size: int = 2000, retries: int = 3, backoff_s: float = 0.5) -> DataFrame:
    """Send ``df`` to an external store in batches of at most ``batch_size`` rows.

    If ``send`` has a ``max_request_bytes`` and tells the ``row_bytes`` of a
    frame, a batch also ends before the row that would pass that size; only a
    row that is over it alone is refused.

    ``send(batch_key, rows)`` runs on the executors and raises on failure; a
    failed batch is retried ``retries`` more times with doubling back-off. The
    result holds the rows of batches that failed every attempt, with
    ``batch_key``, ``attempts`` and the last ``error``. Nothing is sent until
    the result is evaluated, and each evaluation sends again, so evaluate it
    once, e.g. by writing it to the dead-letter folder with
    ``save_dead_letters``. Batch keys are stable, so a store that writes
    each batch under its key stays free of duplicates when a task is retried.
    """
    schema = StructType(df.schema.fields + FAILED_FIELDS)

    def load(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = pd.DataFrame()
        for part in parts:
            pending = pd.concat([pending, part], ignore_index=True) if len(pending) else part
            ends = _request_ends(pending, send, batch_size)
            for start, end in zip([0, *ends], ends):
                failed = _send_with_retries(pending.iloc[start:end], send, key_col, retries, backoff_s)
                if failed is not None:
                    yield failed
            pending = pending.iloc[ends[-1] if ends else 0:].reset_index(drop=True)
        if len(pending):
            failed = _send_with_retries(pending, send, key_col, retries, backoff_s)
            if failed is not None:
                yield failed

    return df.mapInPandas(load, schema)


def _request_ends(rows: pd.DataFrame, send, batch_size: int) -> list[int]:
    """Where full requests end; the rows after the last end still wait for more."""
    most = getattr(send, "max_request_bytes", None)
    sizes = send.row_bytes(rows) if most else [0] * len(rows)
    ends, start, held = [], 0, 0
    for i, size in enumerate(sizes):
        if i > start and (i - start == batch_size or most and held + size > most):
            ends.append(i)
            start, held = i, 0
        held += size
    if len(rows) - start == batch_size:
        ends.append(len(rows))
    return ends


def _send_with_retries(batch: pd.DataFrame, send, key_col: str, retries: int,
                       backoff_s: float) -> pd.DataFrame | None:
    key = batch_key(batch, key_col)
    error = ""
    for attempt in range(retries + 1):
        try:
            send(key, batch)
            return None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"[:1000]
            if attempt < retries:
                time.sleep(backoff_s * (2 ** attempt))
    out = batch.copy()
    out["batch_key"] = key
    out["attempts"] = retries + 1
    out["error"] = error
    return out


def save_dead_letters(failed: DataFrame, path: str) -> None:
    """Evaluate a ``bulk_write`` result once and keep its rows in ``path`` (JSON lines)."""
    failed.write.mode("errorifexists").json(path)


class RequestTooLarge(Exception):
    """The store refused a request above its size limit."""


class FolderStore:
    """A store that keeps each accepted request as one JSON-lines file named by its batch key.

    A request is bulk-index text: per row an action line naming the index
    (and the document id, when ``id_col`` is given), then the document.
    ``path`` may be any file system URI that Arrow opens (local, HDFS, object
    stores). A request larger than ``max_request_bytes`` is refused, as bulk
    APIs refuse oversized requests. Writing under the batch key makes a
    retried request replace its earlier copy.
    """

    def __init__(self, path: str, max_request_bytes: int = 5 * 1024 * 1024, payload_col: str = "document",
                 index_col: str | None = "index", id_col: str | None = None) -> None:
        self.path, self.max_request_bytes = path, max_request_bytes
        self.payload_col, self.index_col, self.id_col = payload_col, index_col, id_col

    def _entries(self, batch: pd.DataFrame) -> list[bytes]:
        none = [None] * len(batch)
        indexes = batch[self.index_col].tolist() if self.index_col else none
        ids = batch[self.id_col].tolist() if self.id_col else none
        entries = []
        for index, doc_id, payload in zip(indexes, ids, batch[self.payload_col].tolist()):
            action = {k: v for k, v in (("_index", index), ("_id", doc_id)) if v is not None}
            document = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
            entries.append(f"{json.dumps({'index': action}, ensure_ascii=False)}\n{document}\n".encode("utf-8"))
        return entries

    def row_bytes(self, batch: pd.DataFrame) -> list[int]:
        """Bytes that each row adds to a request."""
        return [len(entry) for entry in self._entries(batch)]

    def __call__(self, key: str, batch: pd.DataFrame) -> None:
        from pyarrow import fs as pafs

        body = b"".join(self._entries(batch))
        if len(body) > self.max_request_bytes:
            raise RequestTooLarge(f"request of {len(body)} bytes is over the {self.max_request_bytes}-byte limit")
        filesystem, root = pafs.FileSystem.from_uri(arrow_uri(self.path))
        filesystem.create_dir(root, recursive=True)
        with filesystem.open_output_stream(f"{root}/{key}.ndjson") as out:
            out.write(body)


# ------------------------------------------------------------ result tables of streaming aggregates

def store_updates(updates: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> DataStreamWriter:
    """A writer keeping an update-mode aggregate as a result table, exactly once.

    Each micro-batch's changed rows are written to ``<path>/batch_id=<n>``
    with overwrite, so a batch re-run after a failure or restart replaces its
    own rows and nothing is counted twice; ``latest_rows`` reads the table as
    it stands. Start it with any trigger.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")

    return (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(store))


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], fmt: str = "parquet",
                drop: Sequence[str] = ("batch_id", "emitted_at")) -> DataFrame:
    """The current result table kept by ``store_updates``: per key, the row of the latest batch."""
    stored = spark.read.format(fmt).load(path)
    values = [c for c in stored.columns if c not in (*keys, *drop)]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id"))
    return stored.groupBy(*keys).agg(latest.alias("__r")).select(*keys, "__r.*")
