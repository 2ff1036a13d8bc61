"""Joins: size-checked broadcasts, window joins, rule versions, lookups, semi and anti joins."""

from __future__ import annotations

import concurrent.futures as futures
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DEFAULT_BROADCAST_ROWS = 100_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    One job counts the rows (stopping past ``max_rows``) and sums the bytes
    of the rows as JSON text (a measure of their in-memory size); the frame
    is broadcast only when both are within bounds. Otherwise it is returned
    unmarked and the planner chooses a shuffled join.
    """
    capped = df.limit(max_rows + 1)
    measured = capped.select(F.count(F.lit(1)).alias("n"),
                             F.sum(F.length(F.to_json(F.struct(*[capped[c] for c in capped.columns])))).alias("b")).first()
    rows, size = measured["n"], measured["b"] or 0
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                right_ts: str, size: str) -> DataFrame:
    """Inner join of rows with equal keys in the same tumbling window; all pairs.

    Both sides carry ``window_start``; the join key is (keys, window_start),
    which spreads a busy key over its windows.
    """
    lw = left.withColumn("window_start", F.window(left_ts, size).start)
    rw = right.withColumn("window_start", F.window(right_ts, size).start)
    return lw.join(rw, [*keys, "window_start"])


def versions_with_validity(versions: DataFrame, key: str, since: str,
                           until: str = "valid_until") -> DataFrame:
    """Each version holds from ``since`` (inclusive) to the next version of its key."""
    distinct = versions.dropDuplicates()
    w = Window.partitionBy(key).orderBy(since)
    return distinct.withColumn(until, F.lead(since).over(w))


def asof_versions(events: DataFrame, versions: DataFrame, on: Sequence[str], event_ts: Column,
                  since: str, until: str = "valid_until") -> DataFrame:
    """Each event with every version (per key of the version table) holding at its time.

    ``versions`` must already carry its validity range (``versions_with_validity``);
    it is broadcast when its size is proven small.
    """
    v = broadcast_if_small(versions)
    cond = [events[c] == v[c] for c in on]
    cond.append(v[since] <= event_ts)
    cond.append(v[until].isNull() | (event_ts < v[until]))
    return events.join(v, cond)


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str], negate: bool = False) -> DataFrame:
    """EXISTS (``negate=False``) or NOT EXISTS as a left semi or anti join."""
    return left.join(right, list(on), "left_anti" if negate else "left_semi")


def lookup_join(df: DataFrame, key: str, fetch: Callable[[object], list[dict]],
                result_schema: StructType | str, concurrency: int = 8,
                timeout_s: float = 10.0) -> DataFrame:
    """Look up each distinct key in an external store with bounded concurrency.

    ``fetch(key)`` returns a list of dicts matching ``result_schema`` (which
    must include ``key``); each task runs at most ``concurrency`` requests at
    once. A lookup that takes longer than ``timeout_s`` (or fails) is reported
    as a row with ``lookup_error`` set; the task neither waits for it nor
    for the pool at the end. Keys are looked up once each and joined back;
    no match gives no row.
    """
    schema = result_schema if isinstance(result_schema, StructType) else StructType.fromDDL(result_schema)
    out_schema = StructType([*schema.fields, StructField("lookup_error", StringType())])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = futures.ThreadPoolExecutor(max_workers=concurrency)
        try:
            for batch in batches:
                keys = batch[key].tolist()
                jobs = {k: pool.submit(fetch, k) for k in keys}
                rows = []
                for k, job in jobs.items():
                    try:
                        for hit in job.result(timeout=timeout_s) or []:
                            rows.append({**{n: hit.get(n) for n in names}, "lookup_error": None})
                    except futures.TimeoutError:
                        job.cancel()
                        rows.append({**{n: None for n in names}, key: k, "lookup_error": "timeout"})
                    except Exception as exc:
                        rows.append({**{n: None for n in names}, key: k,
                                     "lookup_error": f"{type(exc).__name__}: {exc}"[:500]})
                yield pd.DataFrame(rows, columns=[*names, "lookup_error"])
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    found = df.select(key).dropna().distinct().mapInPandas(run, out_schema)
    return df.join(found, key)
