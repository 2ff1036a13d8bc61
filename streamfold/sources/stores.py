"""External stores read by a parallel scan over key ranges, or asked for one key at a time.

A wide-column store (HBase, Cassandra and the like) is read split by split:
each key range becomes one input partition of a Python data source, and
the user's ``fetch(start, end)`` runs on an executor and returns that range
as Arrow record batches. Ranges are half-open ``[start, end)``; ``None``
means unbounded. Cells come back as (row key, family, qualifier, value,
version) and ``cells_to_rows`` turns them into typed rows.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def arrow_uri(path: str) -> str:
    """Hadoop-style ``file:/x`` paths as the ``file:///x`` URIs Arrow expects."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


@dataclass
class KeyedFolder:
    """A store that answers for one key at a time: the rows of each key lie as JSON lines in a folder of their own.

    It suits small tables of few keys. ``path`` may be any file system URI that Arrow opens.
    """

    path: str

    @classmethod
    def write(cls, rows: DataFrame, key: str, path: str) -> KeyedFolder:
        rows.withColumn("of", F.md5(F.col(key).cast("binary"))).repartition("of").write.partitionBy("of").json(path)
        return cls(path)

    def __call__(self, key: str) -> list[dict]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(arrow_uri(self.path))
        folder = pafs.FileSelector(f"{root}/of={hashlib.md5(key.encode()).hexdigest()}", allow_not_found=True)
        found = []
        for file in filesystem.get_file_info(folder):
            if file.base_name.startswith("part-"):
                with filesystem.open_input_stream(file.path) as lines:
                    found += [json.loads(line) for line in lines.read().splitlines()]
        return found


@dataclass
class KeyRange(InputPartition):
    """One split of a scan: keys from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: str | None
    end: str | None


def scan_key_ranges(spark: SparkSession, splits: Sequence[tuple[str | None, str | None]],
                    fetch: Callable[[str | None, str | None], Iterator[pa.RecordBatch]],
                    schema: str) -> DataFrame:
    """A DataFrame over an external store, one partition per key range in ``splits``.

    ``fetch`` must be picklable; it is shipped to the executors with the
    data source and called once per split.
    """
    ranges = [KeyRange(s, e) for s, e in splits]
    source_name = f"keyrange_{uuid.uuid4().hex[:12]}"

    class RangeReader(DataSourceReader):
        def partitions(self):
            return ranges

        def read(self, partition: KeyRange):
            yield from fetch(partition.start, partition.end)

    class RangeSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return schema

        def reader(self, schema) -> DataSourceReader:
            return RangeReader()

    spark.dataSource.register(RangeSource)
    return spark.read.format(source_name).load()


def cells_to_rows(cells: DataFrame, key: str, columns: dict[str, str], family: str | None = None,
                  key_type: str = "string") -> DataFrame:
    """Typed rows from cells: per row key, each qualifier's newest value cast to its declared type.

    ``columns`` maps qualifier to Spark type; a missing cell gives null. The
    grouping is one shuffle on the row key with partial aggregation.
    """
    d = cells if family is None else cells.filter(F.col("family") == family)
    picks = [F.max_by(F.when(F.col("qualifier") == q, F.col("value")),
                      F.when(F.col("qualifier") == q, F.col("version"))).alias(q) for q in columns]
    rows = d.groupBy(key).agg(*picks)
    return rows.select(F.col(key).cast(key_type).alias(key),
                       *[F.col(q).try_cast(t).alias(q) if t != "string" else F.col(q) for q, t in columns.items()])
