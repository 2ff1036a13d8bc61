"""Event-time windows: tumbling, sliding, session, count and nested windows.

All take an event-time column of ``TimestampType``; windows are aligned to the
epoch and are half-open ``[start, end)``. The same code runs on batch and
streaming DataFrames; on streams, distinct counts use ``size(collect_set())``
because exact distinct aggregates are not supported there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.scan import neighbor_row, running_aggregate


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def distinct_count(df: DataFrame, col: str) -> Column:
    """Exact count of distinct non-null values, in a form valid for ``df``."""
    if df.isStreaming:
        return F.size(F.collect_set(col))
    return F.count_distinct(col)


def _windowed(df: DataFrame, window: Column, keys: Sequence[str], aggs: Sequence[Column],
              start: str, end: str) -> DataFrame:
    grouped = df.groupBy(window.alias("__w"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "__w"]
    return grouped.select(F.col("__w.start").alias(start), F.col("__w.end").alias(end), *rest)


def tumbling(df: DataFrame, keys: Sequence[str], ts: str, size: str, aggs: Sequence[Column],
             start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Fixed windows of ``size`` per key."""
    return _windowed(df, F.window(ts, size), keys, aggs, start, end)


def sliding(df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str,
            aggs: Sequence[Column], start: str = "window_start",
            end: str = "window_end") -> DataFrame:
    """Overlapping windows of ``size`` starting every ``slide``."""
    return _windowed(df, F.window(ts, size, slide), keys, aggs, start, end)


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: str, aggs: Sequence[Column],
             start: str = "session_start", end: str = "session_end") -> DataFrame:
    """Sessions closed by ``gap`` of inactivity; rows exactly ``gap`` apart share one.

    The end is the last row's time plus ``gap``.
    """
    return _windowed(df, F.session_window(ts, gap), keys, aggs, start, end)


def ordered_sessions(df: DataFrame, keys: Sequence[str], ts_ms: str, gap_ms: int, aggs: Sequence[Column],
                     chunk_ms: int, start: str = "session_start", end: str = "session_end") -> DataFrame:
    """The sessions of ``sessions`` for a batch table, with a busy key's rows spread over chunks of ``chunk_ms``.

    A row more than ``gap_ms`` after the key's previous one opens a session;
    the number of sessions opened so far tells which one a row belongs to.
    """
    chunk = F.floor(F.col(ts_ms) / chunk_ms)
    near = neighbor_row(df, keys, [ts_ms], chunk, [ts_ms], prefix="__prev_")
    opens = near.withColumn("__opens", F.when(F.col(ts_ms) - F.col(f"__prev_{ts_ms}") <= gap_ms, 0).otherwise(1))
    # Of rows at the same time, the one that opens a session comes first.
    numbered = running_aggregate(opens, keys, [ts_ms, F.desc("__opens")], F.col("__opens"), "__session", chunk=chunk)
    return (numbered.groupBy(*keys, "__session")
            .agg(event_time(F.min(ts_ms)).alias(start), event_time(F.max(ts_ms) + gap_ms).alias(end), *aggs)
            .drop("__session"))


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 value: str, size: int, slide: int, out: str = "amount_sum",
                 number: str = "row_number", chunk: Column | None = None) -> DataFrame:
    """Every ``slide``-th row per key emits the sum of the last ``size`` values, as ``(*keys, number, out)``.

    Rows after the last multiple of ``slide`` emit nothing. Rows are numbered
    per key (see ``running_aggregate`` for ``chunk``), and each is sent to the
    windows that it counts in, so a busy key's rows don't gather in one task.
    """
    numbered = running_aggregate(df, keys, order, F.lit(1).cast("bigint"), "__n", chunk=chunk)
    first = (F.ceil(F.col("__n") / slide) * slide).cast("bigint")
    last = F.col("__n") + size - 1
    ends = F.when(first <= last, F.sequence(first, F.greatest(first, last), F.lit(slide).cast("bigint")))
    return (numbered.select(*keys, value, "__n", F.explode(ends).alias(number))
            .groupBy(*keys, number).agg(F.sum(value).alias(out), F.max("__n").alias("__n"))
            .filter(F.col("__n") == F.col(number)).drop("__n"))


def rewindow(df: DataFrame, keys: Sequence[str], start_col: str, size: str,
             aggs: Sequence[Column], start: str, end: str) -> DataFrame:
    """Windows over earlier window results, placed by each result's start."""
    return _windowed(df, F.window(start_col, size), keys, aggs, start, end)


def window_values(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                  order: Sequence[str], value: str, start: str = "window_start",
                  end: str = "window_end") -> DataFrame:
    """All rows of each window handed over as one ordered array, with the window bounds.

    ``n`` counts every row, ``values`` holds the non-null values sorted by ``order``.
    """
    entry = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"))
    grouped = tumbling(df, keys, ts, size, [
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), entry))).alias("__rows"),
    ], start, end)
    return (grouped.withColumn("values", F.transform("__rows", lambda r: r["__v"]))
            .drop("__rows"))
