"""Long strings that occur more than once in a corpus, found by sorting suffixes with hash comparisons."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.work import saved

#: Bytes of one text worked on at a time, and bytes whose suffixes are sorted together.
BLOCK, SORTED = 1 << 20, 1 << 21
#: Different surroundings of one anchor that are sorted together; more are split, and their parts joined by digest.
TOGETHER = 2000

_LOW = np.uint64((1 << 24) - 1)
_CODES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)


@lru_cache
def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + SORTED + 4096, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, from which the hash of any part follows at once."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(self.BASE)[:len(data)], out=self.sums[1:])
        self.inverse = _powers(pow(self.BASE, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        raw = (self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts]
        raw ^= raw >> np.uint64(32)
        return raw * np.uint64(0xD6E8FEB86659FD93)


def anchored(data: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Group the windows of ``length`` bytes by their anchor, the ``core`` bytes of least hash inside.

    Equal windows have equal anchors at equal places. Returns for each run of
    windows with one anchor: its first start, its number of windows, how far the
    anchor is from that start, and the hashes of the anchor and of all bytes
    that the windows cover.
    """
    hashes = PrefixHashes(data)
    cores = hashes(np.arange(len(data) - core + 1), core)
    least, span, width = (cores & ~_LOW) | np.arange(len(cores), dtype=np.uint64), 1, length - core + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & _LOW).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    windows = np.diff(starts, append=len(anchor))
    return starts, windows, anchor[starts] - starts, cores[anchor[starts]], hashes(starts, windows + length - 1)


def suffix_order(hashes: PrefixHashes, data: np.ndarray, places: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes at ``places`` within each group, by their first ``length`` bytes.

    ``group`` ascends. A bottom-up merge sort on all groups at once: each
    suffix finds its place in the neighbouring run by binary search. Two
    suffixes are compared in a logarithmic number of steps, as a binary search
    over hashes of their beginnings finds how far they agree.
    """
    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        agree, step = np.zeros(len(a), np.int64), 1 << (length.bit_length() - 1)
        while step:
            more = np.flatnonzero(agree + step <= length)
            same = hashes(a[more], agree[more] + step) == hashes(b[more], agree[more] + step)
            agree[more[same]] += step
            step >>= 1
        end = agree == length
        at = np.minimum(agree, length - 1)
        return np.where(end, ties, data[a + at] < data[b + at])

    order = np.arange(len(places))
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - first
    run = 1
    while run < size.max(initial=1):
        rank = np.arange(len(places)) - first
        own = rank // run
        low = first + np.minimum((own ^ 1) * run, size)
        high = first + np.minimum(((own ^ 1) + 1) * run, size)
        at, end = low.copy(), high.copy()
        while len(todo := np.flatnonzero(at < end)):
            middle = (at[todo] + end[todo]) // 2
            left = before(places[order[middle]], places[order[todo]], own[todo] % 2 == 1)
            at[todo[left]] = middle[left] + 1
            end[todo[~left]] = middle[~left]
        moved = np.empty_like(order)
        moved[first + np.minimum(own, own ^ 1) * run + rank % run + at - low] = order
        order, run = moved, 2 * run
    return order


def _repeated_windows(segments: list[bytes], groups: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For all windows of the segments: segment number, start inside it, and whether another one is equal.

    Windows are compared with those of their group whose anchor is equally far from their start.
    """
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(segments)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    places = (np.cumsum(sizes) - sizes)[owner] + inside
    key = groups[owner] * (1 << 12) + (offsets[owner] - inside)
    by_key = np.argsort(key, kind="stable")
    owner, inside, places, key = owner[by_key], inside[by_key], places[by_key], key[by_key]
    hashes = PrefixHashes(data)
    order = suffix_order(hashes, data, places, key, length)
    owner, inside, places = owner[order], inside[order], places[order]
    whole = hashes(places, length)
    near = np.flatnonzero((key[1:] == key[:-1]) & (whole[1:] == whole[:-1]))
    views, equal = sliding_window_view(data, length), np.zeros(len(places), bool)
    for at in range(0, len(near), 1 << 14):  # equal hashes are checked against the bytes
        some = near[at:at + (1 << 14)]
        some = some[(views[places[some]] == views[places[some + 1]]).all(axis=1)]
        equal[some] = equal[some + 1] = True
    return owner, inside, equal


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, core: int = 64,
                   together: int = TOGETHER) -> DataFrame:
    """Take out of each text every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings don't cross texts, may overlap, may repeat
    within one text, and are judged on the input. Returns one row per row of
    ``docs``: ``key``, ``n_bytes``, ``spans`` (start and end of each removed
    run) and ``kept`` (the remaining bytes, which may begin or end inside a
    character).

    All strings that share an anchor, a short part chosen by hash, form a
    segment. Anchors that occur once are done with. Segments that are equal
    repeat as a whole; of those that differ around a shared anchor, one each is
    sent to a task that sorts their suffixes, where equal strings become
    neighbours. If an anchor has more than ``together`` surroundings they are
    sorted in parts, and strings are matched across parts by 128-bit digest.

    A null text is an empty one. Repeated rows are texts of their own, so they
    repeat each other. An empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "print", F.xxhash64("id", "text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["print", "start", "windows", "offset", "anchor", "segment"]
        for batch in batches:
            found = []
            for of, body in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                data = np.frombuffer(body.as_buffer(), np.uint8)
                for at in range(0, len(data) - length + 1, BLOCK):
                    starts, *rest = anchored(data[at:at + BLOCK + length - 1], length, core)
                    found.append([np.full(len(starts), of), starts + at, *rest])
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)

    segments = saved(texts.select("print", "text").mapInArrow(
        find, "print bigint, start bigint, windows bigint, offset bigint, anchor bigint, segment bigint"), "segments")
    again = segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    segments = saved(segments.join(again, "anchor", "left_semi"), "repeated-anchors")
    kinds = saved(segments.groupBy("anchor", "segment")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("print", "start", "windows", "offset")).alias("at")), "kinds")
    varied = (kinds.groupBy("anchor").count().filter("count > 1")
              .select("anchor", F.ceil(F.col("count") / together).cast("int").alias("parts")))
    wanted = (kinds.join(varied, "anchor").withColumn("part", F.pmod("segment", F.col("parts")))
              .groupBy(F.col("at.print").alias("print"))
              .agg(F.collect_list(F.struct("anchor", "segment", "parts", "part", "at.start", "at.windows", "at.offset")).alias("wanted")))
    body = F.col("text").cast("binary")
    cut = (texts.select("print", "text").join(wanted, "print").select(F.inline(F.transform("wanted", lambda w: F.struct(
        w["anchor"], w["segment"], w["parts"], w["part"], w["offset"],
        F.substring(body, (w["start"] + 1).cast("int"), (w["windows"] + length - 1).cast("int")).alias("body"))))))

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            yield _ranges(rows, length)

    ranges = saved(cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "segment").mapInPandas(
        sort, "anchor bigint, segment bigint, low int, high int, digest binary"), "ranges")
    apart = ranges.filter("digest is not null")
    across = apart.join(apart.groupBy("digest").count().filter("count > 1"), "digest", "left_semi").filter("low >= 0")
    whole = kinds.filter("copies > 1").select("anchor", "segment", F.lit(0).alias("low"),
                                              (F.col("at.windows") + length - 1).cast("int").alias("high"))
    removed = (ranges.filter("digest is null").drop("digest").unionByName(across.drop("digest")).unionByName(whole)
               .groupBy("anchor", "segment").agg(F.collect_set(F.struct("low", "high")).alias("ranges")))
    spans = (segments.join(removed, ["anchor", "segment"])
             .select("print", F.transform("ranges", lambda r: F.struct((F.col("start") + r["low"]).alias("low"),
                                                                       (F.col("start") + r["high"]).alias("high"))).alias("ranges"))
             .groupBy("print").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for body, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data = body.as_py()
                marks = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    flat = found.values.flatten()
                    np.add.at(marks, flat[0].to_numpy(), 1)
                    np.add.at(marks, flat[1].to_numpy(), -1)
                gone = np.cumsum(marks) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                spans.append(edges.tolist())
                kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                                              pa.array(kept, pa.binary()),
                                              pc.binary_length(batch.column(1).cast(pa.binary())).cast(pa.int64())],
                                             ["id", "spans", "kept", "n_bytes"])

    kind = docs.schema[key].dataType.simpleString()
    return (texts.join(spans, "print", "left").select("id", "text", "ranges")
            .mapInArrow(keep, f"id {kind}, spans array<array<bigint>>, kept binary, n_bytes bigint")
            .select(F.col("id").alias(key), "n_bytes", "spans", "kept"))


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames of bounded size that end where an anchor, or one part of it, ends."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True)
        while True:
            size = held["body"].map(len).cumsum().to_numpy()
            names = held[["anchor", "part"]].to_numpy()
            ends = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
            ends = ends[size[ends - 1] >= SORTED // 4]
            if not len(ends):
                break
            yield held[:ends[0]]
            held = held[ends[0]:].reset_index(drop=True)
    if len(held):
        yield held


def _ranges(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated ranges of each segment.

    For anchors sorted in parts, also the digest of each string that is still
    alone, and of each repeated one with ``low`` -1, for the other parts to match.
    """
    rows = rows.drop_duplicates(["anchor", "segment"], ignore_index=True)
    bodies = list(map(bytes, rows["body"]))
    groups = rows.groupby(["anchor", "part"], sort=False).ngroup().to_numpy()
    owner, inside, equal = _repeated_windows(bodies, groups, rows["offset"].to_numpy(), length)
    order = np.lexsort((inside, owner))
    owner, inside, equal = owner[order], inside[order], equal[order]
    of, low = owner[equal], inside[equal]
    breaks = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(low, prepend=-2) != 1))
    last = np.append(breaks[1:], len(of))[:len(breaks)] - 1
    found = pd.DataFrame({"of": of[breaks], "low": low[breaks], "high": low[last] + length, "digest": None})
    parted = rows["parts"].to_numpy()[owner] > 1
    digests = pd.DataFrame({"of": owner[parted], "part": rows["part"].to_numpy()[owner[parted]], "low": np.where(equal, -1, inside)[parted], "high": inside[parted] + length,
                            "digest": [xxhash.xxh3_128_digest(bodies[o][i:i + length])
                                       for o, i in zip(owner[parted].tolist(), inside[parted].tolist())]})
    found = pd.concat([found, digests.drop_duplicates(["part", "digest"])], ignore_index=True)
    return rows[["anchor", "segment"]].take(found["of"]).reset_index(drop=True).join(found[["low", "high", "digest"]])
