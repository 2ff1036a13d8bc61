"""Keyed state with event-time timers, and reading a job's saved state as a table.

``InactivitySpans`` is user logic for ``transformWithStateInPandas``: per key
it keeps the spans of activity that are still open and closes a span with an
event-time timer once the watermark shows that no row can extend it. It
keeps spans, not rows, so its state per key stays small however many rows a
key has; rows of one micro-batch are folded chunk by chunk.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

SPAN_SCHEMA = "first_ms long, last_ms long, events long"


def chunk_spans(ts: np.ndarray, gap_ms: int) -> list[tuple[int, int, int]]:
    """Spans of sorted times: a new span starts where the step to the next time exceeds ``gap_ms``."""
    if len(ts) == 0:
        return []
    ts = np.sort(ts.astype(np.int64))
    cuts = np.flatnonzero(np.diff(ts) > gap_ms) + 1
    starts = np.concatenate([[0], cuts])
    ends = np.concatenate([cuts, [len(ts)]])
    return [(int(ts[s]), int(ts[e - 1]), int(e - s)) for s, e in zip(starts, ends)]


def merge_spans(spans: list[tuple[int, int, int]], gap_ms: int) -> list[tuple[int, int, int]]:
    """Merge spans that lie within ``gap_ms`` of each other (rows exactly ``gap_ms`` apart join)."""
    merged: list[list[int]] = []
    for first, last, n in sorted(spans):
        if merged and first <= merged[-1][1] + gap_ms:
            merged[-1][1] = max(merged[-1][1], last)
            merged[-1][2] += n
        else:
            merged.append([first, last, n])
    return [tuple(m) for m in merged]


class InactivitySpans(StatefulProcessor):
    """Per key, activity spans closed after ``gap_ms`` of event-time silence.

    Output, once per closed span: the key columns, ``span_start`` and
    ``span_end`` (first and last event time, epoch ms), ``events`` and
    ``closed_at`` (last event time plus the gap). A span closes when the
    watermark passes ``closed_at``; rows are merged exactly as session windows
    merge them. Rows behind the watermark are dropped by the engine before
    they reach this logic.
    """

    def __init__(self, key_cols: list[str], ts_col: str, gap_ms: int) -> None:
        self.key_cols = list(key_cols)
        self.ts_col = ts_col
        self.gap_ms = int(gap_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getListState("spans", SPAN_SCHEMA)

    def _stored(self) -> list[tuple[int, int, int]]:
        return [tuple(int(v) for v in s) for s in self.spans.get()] if self.spans.exists() else []

    def _out(self, key, spans) -> pd.DataFrame:
        data = {c: [key[i]] * len(spans) for i, c in enumerate(self.key_cols)}
        data["span_start"] = [s[0] for s in spans]
        data["span_end"] = [s[1] for s in spans]
        data["events"] = [s[2] for s in spans]
        data["closed_at"] = [s[1] + self.gap_ms for s in spans]
        return pd.DataFrame(data)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        spans = self._stored()
        for pdf in rows:
            spans = merge_spans(spans + chunk_spans(pdf[self.ts_col].to_numpy(), self.gap_ms), self.gap_ms)
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        for _, last, _ in spans:
            self.handle.registerTimer(last + self.gap_ms + 1)
        self.spans.put(spans)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        spans = self._stored()
        closed = [s for s in spans if s[1] + self.gap_ms + 1 <= due]
        still_open = [s for s in spans if s[1] + self.gap_ms + 1 > due]
        if still_open:
            self.spans.put(still_open)
        else:
            self.spans.clear()
        if closed:
            yield self._out(key, closed)

    def close(self) -> None:
        pass


def _merge_by_key(spans: pd.DataFrame, gap_ms: int) -> pd.DataFrame:
    """What ``merge_spans`` does, for the spans of many keys at once; ``spans`` has the key columns before its last three."""
    keys = list(spans.columns[:-3])
    spans = spans.assign(__key=spans.groupby(keys, dropna=False, sort=False).ngroup()).sort_values(["__key", "span_start"], ignore_index=True)
    key = spans["__key"]
    seen = spans.groupby("__key")["span_end"].cummax().shift(fill_value=0)
    span = ((key != key.shift()) | (spans["span_start"] > seen + gap_ms)).cumsum()
    merged = spans.groupby(span).agg({"span_start": "min", "span_end": "max", "events": "sum"})
    return pd.concat([spans.loc[~span.duplicated(), keys].reset_index(drop=True), merged.reset_index(drop=True)], axis=1)


def _group_state_spans(keys: list[str], ts_col: str, gap_ms: int):
    """The same span logic for ``applyInPandasWithState``: the open spans of a group of keys live in its state row,
    and one event-time timeout per group is set to the earliest deadline of these spans."""
    columns = [*keys, "span_start", "span_end", "events"]

    def step(group, pdfs, state):
        spans = pd.DataFrame(dict(zip(columns, state.get if state.exists else [[]] * len(columns))))
        spans = spans.astype(dict.fromkeys(keys, "object") | dict.fromkeys(columns[-3:], "int64"))
        if not state.hasTimedOut:
            for pdf in pdfs:
                rows = pdf[keys].assign(span_start=pdf[ts_col], span_end=pdf[ts_col], events=1)
                spans = _merge_by_key(pd.concat([spans, rows], ignore_index=True) if len(spans) else rows, gap_ms)
        closed_at = spans["span_end"] + gap_ms
        is_closed = closed_at < state.getCurrentWatermarkMs()
        still_open = spans[~is_closed]
        if len(still_open):
            state.update(tuple(still_open[c].tolist() for c in columns))
            state.setTimeoutTimestamp(int(closed_at[~is_closed].min()))
        else:
            state.remove()
        if is_closed.any():
            yield spans[is_closed].assign(closed_at=closed_at)

    return step


def inactivity_spans(stream: DataFrame, keys: list[str], ts_ms: str, gap_ms: int,
                     delay: str, engine: str = "group_state", groups: int = 256) -> DataFrame:
    """Closed activity spans per key, computed with keyed state and event-time timers.

    ``stream`` carries epoch-millisecond times in ``ts_ms``; the watermark
    trails the largest time seen by ``delay``. ``engine="group_state"`` deals
    the keys over ``groups`` and keeps the spans in ``applyInPandasWithState``
    state, so Python is called once per group and batch, however many keys there
    are; a checkpoint belongs to one number of groups. ``engine="processor"`` runs the
    ``InactivitySpans`` processor under ``transformWithStateInPandas``, with
    list state and one timer per span, which needs the RocksDB state store.
    """
    d = (stream.filter(F.col(ts_ms).isNotNull())
         .withColumn("__event_time", F.timestamp_millis(ts_ms))
         .withWatermark("__event_time", delay)
         .select(*keys, ts_ms, "__event_time"))
    key_types = ", ".join(f"{k} {d.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, span_start long, span_end long, events long, closed_at long"
    if engine == "processor":
        return d.groupBy(*keys).transformWithStateInPandas(
            InactivitySpans(keys, ts_ms, gap_ms), schema, "append", "EventTime")
    names = [f"__key{i}" for i in range(len(keys))]  # keys travel as text, which keeps nulls and long numbers as they are
    grouped = d.select(F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("__group"), ts_ms, "__event_time",
                       *[F.col(k).cast("string").alias(n) for k, n in zip(keys, names)]).groupBy("__group")
    state_schema = ", ".join([*[f"{n} array<string>" for n in names], "firsts array<long>, lasts array<long>, counts array<long>"])
    spans = grouped.applyInPandasWithState(
        _group_state_spans(names, ts_ms, gap_ms), ", ".join([*[f"{n} string" for n in names], "span_start long, span_end long, events long, closed_at long"]),
        state_schema, "append", "EventTimeTimeout")
    return spans.select(*[F.col(n).cast(d.schema[k].dataType).alias(k) for k, n in zip(keys, names)],
                        "span_start", "span_end", "events", "closed_at")


def read_state(spark: SparkSession, checkpoint: str, operator_id: int = 0,
               state_var: str | None = None) -> DataFrame:
    """A streaming job's saved state, read from its checkpoint as a table of keys and values.

    ``state_var`` names a state variable of a ``transformWithState`` operator;
    aggregations and deduplications need none.
    """
    reader = spark.read.format("statestore").option("operatorId", str(operator_id))
    if state_var:
        reader = reader.option("stateVarName", state_var)
    return reader.load(checkpoint)


def _burst_step(key_cols: list[str], ts_col: str, tie_col: str, span_ms: int, threshold: int):
    """Per key: buffer rows until the watermark passes them, then fold them in order into spans."""

    def step(key, pdfs, state):
        buf_ts: list[int] = []
        buf_tie: list[str] = []
        start, count = None, 0
        if state.exists:
            buf_ts, buf_tie, start, count = state.get
            buf_ts, buf_tie = list(buf_ts or []), list(buf_tie or [])
        if not state.hasTimedOut:
            for pdf in pdfs:
                buf_ts.extend(int(t) for t in pdf[ts_col])
                buf_tie.extend(str(t) for t in pdf[tie_col])
        watermark = state.getCurrentWatermarkMs()
        ready = sorted((t, k) for t, k in zip(buf_ts, buf_tie) if t < watermark)
        waiting = [(t, k) for t, k in zip(buf_ts, buf_tie) if t >= watermark]
        alerts = []
        for t, _ in ready:
            if start is None or t >= start + span_ms:
                start, count = t, 1
            else:
                count += 1
            if count == threshold:
                alerts.append((start, t))
        if waiting:
            state.update(([t for t, _ in waiting], [k for _, k in waiting], start, count))
            state.setTimeoutTimestamp(min(t for t, _ in waiting))
        elif start is not None and start + span_ms > watermark:
            state.update(([], [], start, count))
            state.setTimeoutTimestamp(start + span_ms)
        else:
            state.remove()
        if alerts:
            data = {c: [key[i]] * len(alerts) for i, c in enumerate(key_cols)}
            data["span_start"] = [a[0] for a in alerts]
            data["alert_ms"] = [a[1] for a in alerts]
            yield pd.DataFrame(data)

    return step


def span_alerts(stream: DataFrame, keys: list[str], ts_ms: str, tie: str, span_ms: int, threshold: int,
                delay: str) -> DataFrame:
    """Per key, one alert at exactly the ``threshold``-th row of each self-anchored span, on event time.

    The first row at ``t0`` opens ``[t0, t0 + span_ms)``; the next row at or
    after its end opens a new span. Rows are buffered per key until the
    watermark (``delay`` behind the latest event time) passes them, then
    folded in ``(ts_ms, tie)`` order, so arrival order does not matter; a
    span's state is dropped once the watermark passes its end. Output: the
    key columns, ``span_start`` and ``alert_ms`` (epoch ms).
    """
    d = (stream.filter(F.col(ts_ms).isNotNull())
         .withColumn("__event_time", F.timestamp_millis(ts_ms))
         .withWatermark("__event_time", delay)
         .select(*keys, ts_ms, F.col(tie).cast("string").alias(tie), "__event_time"))
    key_types = ", ".join(f"{k} {d.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, span_start long, alert_ms long"
    state_schema = "buf_ts array<long>, buf_tie array<string>, span_start long, span_count int"
    return d.groupBy(*keys).applyInPandasWithState(
        _burst_step(list(keys), ts_ms, tie, span_ms, threshold), schema, state_schema, "append",
        "EventTimeTimeout")


def _silence_step(key_cols: list[str], ts_col: str, every_ms: int, limit: int):
    """Per key: readings wait for the watermark; silence after the last one raises timed alerts."""

    def step(key, pdfs, state):
        buf_ts, buf_cpu, buf_mem = [], [], []
        last, cpu, mem, sent = None, None, None, 0
        if state.exists:
            buf_ts, buf_cpu, buf_mem, last, cpu, mem, sent = state.get
            buf_ts, buf_cpu, buf_mem = list(buf_ts or []), list(buf_cpu or []), list(buf_mem or [])
        if not state.hasTimedOut:
            for pdf in pdfs:
                buf_ts.extend(int(t) for t in pdf[ts_col])
                buf_cpu.extend(None if pd.isna(v) else float(v) for v in pdf["cpu"])
                buf_mem.extend(None if pd.isna(v) else float(v) for v in pdf["mem"])
        watermark = state.getCurrentWatermarkMs()
        ready: dict[int, list] = {}
        waiting = []
        for t, c, m in zip(buf_ts, buf_cpu, buf_mem):
            if t < watermark:
                at = ready.setdefault(t, [None, None])
                at[0] = c if at[0] is None or (c is not None and c > at[0]) else at[0]
                at[1] = m if at[1] is None or (m is not None and m > at[1]) else at[1]
            else:
                waiting.append((t, c, m))
        out = []

        def outages_before(end):
            nonlocal sent
            while last is not None and sent < limit and last + (sent + 1) * every_ms < end:
                sent += 1
                out.append(("outage", last + sent * every_ms, sent, last, cpu, mem))

        for t in sorted(ready):
            if last is not None:
                outages_before(t)
                if sent >= 1:
                    out.append(("recovery", t, None, last, cpu, mem))
            c, m = ready[t]
            last, sent = t, 0
            cpu = c if c is not None else cpu
            mem = m if m is not None else mem
        outages_before(watermark)
        due = [t for t, _, _ in waiting]
        if last is not None and sent < limit:
            due.append(last + (sent + 1) * every_ms)
        state.update(([w[0] for w in waiting], [w[1] for w in waiting], [w[2] for w in waiting],
                      last, cpu, mem, sent))
        if due:
            state.setTimeoutTimestamp(min(due))
        if out:
            data = {c: [key[i]] * len(out) for i, c in enumerate(key_cols)}
            for j, name in enumerate(["kind", "alert_ms", "k", "last_ms", "cpu_used", "mem_used"]):
                data[name] = [o[j] for o in out]
            frame = pd.DataFrame(data)
            frame["k"] = frame["k"].astype("Int32")
            yield frame

    return step


def silence_alerts(stream: DataFrame, keys: list[str], ts_ms: str, every_ms: int, limit: int,
                   delay: str) -> DataFrame:
    """Per key, alerts every ``every_ms`` of event-time silence (at most ``limit`` per gap) and a recovery.

    ``stream`` holds ``keys``, ``ts_ms`` and the gauges ``cpu`` and ``mem``.
    Readings are folded in time order once the watermark passes them; the
    latest non-null gauges at or before the last reading ride along. Output:
    the key columns, ``kind`` (outage or recovery), ``alert_ms``, ``k`` (null
    for a recovery), ``last_ms``, ``cpu_used`` and ``mem_used``.
    """
    d = (stream.filter(F.col(ts_ms).isNotNull())
         .withColumn("__event_time", F.timestamp_millis(ts_ms))
         .withWatermark("__event_time", delay)
         .select(*keys, ts_ms, F.col("cpu").cast("double"), F.col("mem").cast("double"), "__event_time"))
    key_types = ", ".join(f"{k} {d.schema[k].dataType.simpleString()}" for k in keys)
    schema = (f"{key_types}, kind string, alert_ms long, k int, last_ms long, cpu_used double, "
              "mem_used double")
    state_schema = ("buf_ts array<long>, buf_cpu array<double>, buf_mem array<double>, last_ms long, "
                    "cpu double, mem double, sent int")
    return d.groupBy(*keys).applyInPandasWithState(
        _silence_step(list(keys), ts_ms, every_ms, limit), schema, state_schema, "append", "EventTimeTimeout")


# ------------------------------------------------------------ rows released in event-time order

ORDERED_STATE = "buf_ts array<long>, buf_tie array<string>, buf_row array<string>, mark long, count long"


def _tie_order(text: str, names: list[str]) -> tuple:
    """Typed sort key of a JSON tie record; nulls (omitted members) sort first."""
    values = json.loads(text)
    return tuple((0, 0) if values.get(n) is None else (1, values[n]) for n in names)


def _ordered_step(key_cols: list[str], ts_col: str, tie_col: str, fold: str, ttl_ms: int, tie_names: list[str]):
    """Per key: rows wait until the watermark passes them, then are folded in (time, tie) order.

    ``fold="first_within"`` keeps a row when no row was kept in the last
    ``ttl_ms`` (the kept row's time is the mark); ``fold="running_count"``
    emits every row with the count of rows so far.
    """

    def step(key, pdfs, state):
        buf_ts, buf_tie, buf_row, mark, count = [], [], [], None, 0
        if state.exists:
            buf_ts, buf_tie, buf_row, mark, count = state.get
            buf_ts, buf_tie, buf_row = list(buf_ts or []), list(buf_tie or []), list(buf_row or [])
            count = count or 0
        if not state.hasTimedOut:
            for pdf in pdfs:
                buf_ts.extend(int(t) for t in pdf[ts_col])
                buf_tie.extend(pdf[tie_col].astype(str))
                buf_row.extend(pdf["__row"])
        watermark = state.getCurrentWatermarkMs()
        rows = list(zip(buf_ts, buf_tie, buf_row))
        ready = sorted((r for r in rows if r[0] < watermark), key=lambda r: (r[0], _tie_order(r[1], tie_names)))
        waiting = [r for r in rows if r[0] >= watermark]
        out_rows, out_counts = [], []
        for t, _, row in ready:
            if fold == "first_within":
                if mark is None or t >= mark + ttl_ms:
                    mark = t
                    out_rows.append(row)
            else:
                count += 1
                out_rows.append(row)
                out_counts.append(count)
        if waiting:
            state.update(([r[0] for r in waiting], [r[1] for r in waiting], [r[2] for r in waiting], mark, count))
            state.setTimeoutTimestamp(min(r[0] for r in waiting))
        elif fold == "first_within" and mark is not None and mark + ttl_ms > watermark:
            state.update(([], [], [], mark, count))
            state.setTimeoutTimestamp(mark + ttl_ms)
        elif fold == "first_within":
            state.remove()
        else:
            state.update(([], [], [], mark, count))
        if out_rows:
            data = {c: [key[i]] * len(out_rows) for i, c in enumerate(key_cols)}
            data["__row"] = out_rows
            data["__count"] = out_counts if fold != "first_within" else [None] * len(out_rows)
            frame = pd.DataFrame(data)
            frame["__count"] = frame["__count"].astype("Int64")
            yield frame

    return step


def _ordered(stream: DataFrame, keys: list[str], ts_ms: str, tie: list[str], delay: str, fold: str,
             ttl_ms: int) -> DataFrame:
    cols = stream.columns
    d = (stream.filter(F.col(ts_ms).isNotNull())
         .withColumn("__event_time", F.timestamp_millis(ts_ms))
         .withWatermark("__event_time", delay)
         .select(*keys, ts_ms, F.to_json(F.struct(*[F.col(c) for c in tie])).alias("__tie"),
                 F.to_json(F.struct(*[F.col(c) for c in cols])).alias("__row"), "__event_time"))
    key_types = ", ".join(f"{k} {d.schema[k].dataType.simpleString()}" for k in keys)
    out = d.groupBy(*keys).applyInPandasWithState(
        _ordered_step(list(keys), ts_ms, "__tie", fold, ttl_ms, list(tie)), f"{key_types}, __row string, __count long",
        ORDERED_STATE, "append", "EventTimeTimeout")
    row_type = stream.select(F.struct(*[F.col(c) for c in cols]).alias("r")).schema["r"].dataType
    return out.select(F.from_json("__row", row_type).alias("__r"), "__count").select("__r.*", "__count")


def first_within(stream: DataFrame, keys: list[str], ts_ms: str, tie: list[str], ttl_ms: int,
                 delay: str) -> DataFrame:
    """Per key, the rows kept by a time-to-live memory, released in event-time order.

    The first row is kept and remembered for ``ttl_ms`` of event time; rows
    before the memory runs out are dropped and do not extend it. Rows wait
    in state until the watermark (``delay`` behind the latest time) passes
    them, so ``(ts_ms, *tie)`` order decides, not arrival; a key's memory
    leaves state once the watermark passes its end.
    """
    return _ordered(stream, keys, ts_ms, tie, delay, "first_within", ttl_ms).drop("__count")


def running_counts(stream: DataFrame, keys: list[str], ts_ms: str, tie: list[str], delay: str,
                   out: str = "count") -> DataFrame:
    """Every row with the number of rows of its key so far in ``(ts_ms, *tie)`` order, this one included.

    Rows wait in state until the watermark passes them and are then counted
    in order, so a restarted stream continues exactly where it stopped.
    """
    return _ordered(stream, keys, ts_ms, tie, delay, "running_count", 0).withColumnRenamed("__count", out)
