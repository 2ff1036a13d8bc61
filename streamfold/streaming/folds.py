"""Stream jobs whose state is a set of tables that each micro-batch turns into the next ones.

All work on a batch is DataFrame code, so a hot key spreads over tasks, and what
has to be remembered between batches is written beside the results. A batch that
runs again after a failure or restart starts from the same tables and replaces
its own output, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamfold.operators.scan import running_aggregate
from streamfold.operators.watermarks import running_event_max

Tables = dict[str, DataFrame]


def fold_batches(stream: DataFrame, state: dict[str, str], step: Callable[[DataFrame, Tables, int], tuple[Tables, Tables]],
                 path: str, checkpoint: str) -> DataStreamWriter:
    """A writer that calls ``step(batch, tables, batch_id)`` for every micro-batch of ``stream``.

    ``state`` names the tables to remember and their schemas; they start empty.
    ``step`` returns output tables and the next state, both by name. Outputs go to
    ``<path>/<name>/batch_id=<n>``, the state that batch ``n`` leaves to ``<path>/<name>/batch_id=<n + 1>``.
    """
    root = path.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = {name: spark.read.schema(schema).parquet(f"{root}/{name}/batch_id={batch_id}") if batch_id
                  else spark.createDataFrame([], schema) for name, schema in state.items()}
        batch = batch.persist()
        try:
            outputs, after = step(batch, before, batch_id)
            for name, table in outputs.items():
                table.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
            for name, schema in state.items():
                columns = spark.createDataFrame([], schema).columns
                after[name].select(*columns).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id + 1}")
        finally:
            batch.unpersist()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)


def read_fold(spark: SparkSession, path: str, name: str, last: bool = False) -> DataFrame:
    """A table kept by ``fold_batches`` with the ``batch_id`` of each row; only the newest batch if ``last``."""
    table = spark.read.parquet(f"{path.rstrip('/')}/{name}")
    if not last:
        return table
    files = spark.read.format("binaryFile").load(f"{path.rstrip('/')}/{name}")  # an empty table has a file as well
    return table.filter(F.col("batch_id") == files.agg(F.max("batch_id")).first()[0])


# ------------------------------------------------------------ window counts under the watermarks of source partitions

COUNTS = "window_start long, first_views long, late_views long"


def window_counts(stream: DataFrame, partitions: int, size_ms: int, delay_ms: int, lateness_ms: int, path: str, checkpoint: str,
                  early: bool = False, ts: str = "timestamp") -> DataStreamWriter:
    """Count rows per tumbling window, judged by the watermark of the source partition they come from.

    A row is on time while its window ends after the largest time that its
    partition showed before, less ``delay_ms``; then it is late for
    ``lateness_ms``, and after that too late. The job's own clock is the least of
    these watermarks once all ``partitions`` of the topic have been read. A
    window's counts are published (table ``published``) when the clock passes its end and again whenever
    late rows change them; with ``early``, every batch publishes what it changed. The window leaves the
    state (``open``) when no partition can add to it any more. Rows that come too late are counted in ``too_late``.
    """
    stream = stream.select("kafka_partition", "kafka_offset", ts)  # a batch is kept while it is counted

    def step(batch: DataFrame, state: Tables, batch_id: int) -> tuple[Tables, Tables]:
        before = state["partitions"].agg(F.count("top"), F.min("top")).first()
        ahead = (running_event_max(batch.select("kafka_partition", "kafka_offset", ts), F.col(ts), "__before", include_current=False)
                 .join(F.broadcast(state["partitions"]), "kafka_partition", "left"))
        end = F.col("window_start") + size_ms
        left = end - (F.greatest("__before", "top") - delay_ms)  # time until the window ends for this partition
        on_time, late = F.coalesce(left > 0, F.lit(True)), F.coalesce((left <= 0) & (left > -lateness_ms), F.lit(False))
        counts = (ahead.withColumn("window_start", F.col(ts) - F.pmod(ts, F.lit(size_ms)))
                  .groupBy("window_start").agg(F.count_if(on_time).alias("first_views"), F.count_if(late).alias("late_views"),
                                               F.count_if(~on_time & ~late).alias("rows")).persist())
        added = counts.filter("first_views + late_views > 0").drop("rows").withColumn("changed", F.lit(True))
        totals = (state["open"].withColumn("changed", F.lit(False)).unionByName(added).groupBy("window_start")
                  .agg(F.sum("first_views").alias("first_views"), F.sum("late_views").alias("late_views"), F.max("changed").alias("changed")))
        tops = (state["partitions"].unionByName(batch.select("kafka_partition", F.col(ts).alias("top")))
                .groupBy("kafka_partition").agg(F.max("top").alias("top")))
        now = tops.agg(F.count("top"), F.min("top")).first()
        clock, was = (least - delay_ms if read >= partitions else None for read, least in (now, before))
        ended = F.lit(False) if clock is None else end <= clock
        is_new = F.lit(True) if was is None else end > was
        published = totals.filter(F.col("changed") if early else ended & (F.col("changed") | is_new)).drop("changed")
        still_open = totals if clock is None else totals.filter(end + lateness_ms > clock)
        return ({"published": published, "too_late": counts.filter("rows > 0").select("window_start", "rows")},
                {"open": still_open, "partitions": tops})

    return fold_batches(stream, {"open": COUNTS, "partitions": "kafka_partition int, top long"}, step, path, checkpoint)


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """The last count of each window that ``window_counts`` has seen, those still open included, and its rows that came too late."""
    every = read_fold(spark, path, "published").unionByName(read_fold(spark, path, "open", last=True))
    newest = F.max_by(F.struct("first_views", "late_views"), F.col("batch_id"))
    late = read_fold(spark, path, "too_late").groupBy("window_start").agg(F.sum("rows").alias("late_rows"))
    zero = F.lit(0).cast("bigint")
    return (every.groupBy("window_start").agg(newest.alias("c")).join(late, "window_start", "full")
            .select("window_start", *[F.coalesce(c, zero).alias(c.split(".")[-1]) for c in ("c.first_views", "c.late_views", "late_rows")]))


# ------------------------------------------------------------ means of readings that move on in time

MEANS = "host string, metric_name string, window_start long, total double, valued long, readings long"


def forward_means(stream: DataFrame, size_ms: int, path: str, checkpoint: str, chunk_offsets: int = 1 << 20) -> DataStreamWriter:
    """Mean reading per host, metric and tumbling window, of readings newer than all that their host sent before.

    As a host's kept readings only move forward, its own newest one tells which
    of its windows can still grow. So a host that lags keeps all its rows, and a
    silent host or partition holds nothing back: every batch publishes the windows that it changed.
    """
    def step(batch: DataFrame, state: Tables, batch_id: int) -> tuple[Tables, Tables]:
        ahead = running_aggregate(batch, ["host"], ["kafka_partition", "kafka_offset"], F.col("timestamp"), "__before", agg="max",
                                  chunk=F.struct("kafka_partition", F.floor(F.col("kafka_offset") / chunk_offsets)), include_current=False)
        kept = (ahead.join(state["hosts"], "host", "left")
                .filter(F.coalesce(F.col("timestamp") > F.greatest("__before", "top"), F.lit(True))))
        added = (kept.groupBy("host", "metric_name", (F.col("timestamp") - F.pmod("timestamp", F.lit(size_ms))).alias("window_start"))
                 .agg(F.sum("value").alias("total"), F.count("value").alias("valued"), F.count(F.lit(1)).alias("readings"))
                 .withColumn("changed", F.lit(True)))
        totals = (state["open"].withColumn("changed", F.lit(False)).unionByName(added).groupBy("host", "metric_name", "window_start")
                  .agg(*[F.sum(c).alias(c) for c in ("total", "valued", "readings")], F.max("changed").alias("changed")).persist())
        tops = (state["hosts"].unionByName(batch.select("host", F.col("timestamp").alias("top")))
                .groupBy("host").agg(F.max("top").alias("top")))
        still_open = totals.join(tops, "host").filter(F.col("window_start") + size_ms > F.col("top"))
        return {"published": totals.filter("changed").drop("changed")}, {"open": still_open, "hosts": tops}

    return fold_batches(stream, {"open": MEANS, "hosts": "host string, top long"}, step, path, checkpoint)


def read_means(spark: SparkSession, path: str) -> DataFrame:
    """The last published mean and number of readings of each host, metric and window."""
    newest = F.max_by(F.struct("total", "valued", "readings"), F.col("batch_id")).alias("m")
    mean = F.when(F.col("m.valued") > 0, F.col("m.total") / F.col("m.valued"))
    return (read_fold(spark, path, "published").groupBy("host", "metric_name", "window_start").agg(newest)
            .select("host", "metric_name", "window_start", mean.alias("avg_value"), F.col("m.readings").alias("readings")))


# ------------------------------------------------------------ results that late rows correct

def corrected(stream: DataFrame, key: str, slot: Column, reach: int, part: Column, compute: Callable[[DataFrame], DataFrame],
              result: str, path: str, checkpoint: str, ts: str = "timestamp",
              pack: Callable[[DataFrame], DataFrame] | None = None) -> DataStreamWriter:
    """Keep what ``compute`` derives from all rows so far right, whenever a row arrives.

    ``slot`` numbers the rows of a key by time, and a row can change results of
    its own slot and of ``reach`` slots before. A batch stores its rows, reads back
    those that the touched slots depend on, and writes the results of these
    slots anew; ``read_corrected`` takes each slot's newest ones. ``part`` is computed
    from ``key`` and ``slot`` and divides the stored rows, so that a batch reads only parts it touches.
    ``pack`` may shrink a batch to the rows that are stored and that ``compute`` gets.

    ``compute`` returns ``result`` columns: the key, ``slot``, ``due`` and others. A row with a ``due`` time (ms)
    waits in the state (``waiting``) and is published only when the newest event time reaches it.
    """
    root = path.rstrip("/")

    def step(batch: DataFrame, state: Tables, batch_id: int) -> tuple[Tables, Tables]:
        spark = batch.sparkSession
        rows = (pack(batch) if pack else batch).withColumn("slot", slot).withColumn("part", part.cast("bigint"))
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{root}/rows/batch_id={batch_id}")
        steps = F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("step")
        touched = rows.select(key, "slot", steps).select(key, (F.col("slot") - F.col("step")).alias("slot")).distinct().persist()
        needed = (touched.select(key, "slot", steps).select(key, (F.col("slot") + F.col("step")).alias("slot")).distinct()
                  .withColumn("part", part.cast("bigint")))
        parts = [r["part"] for r in needed.select("part").distinct().collect()]
        stored = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, batch_id int").parquet(f"{root}/rows")
        history = (stored.filter((F.col("batch_id") <= batch_id) & F.col("part").isin(parts)).drop("part", "batch_id")
                   .join(needed.drop("part"), [key, "slot"], "left_semi"))
        clock = state["clock"].unionByName(batch.select(F.col(ts).alias("now"))).agg(F.max("now").alias("now"))
        now = clock.first()["now"] or 0
        found = (compute(history).join(touched, [key, "slot"], "left_semi")
                 .unionByName(state["waiting"].join(touched, [key, "slot"], "left_anti"))).persist()
        is_due = F.coalesce(F.col("due") <= now, F.lit(True))
        return {"published": found.filter(is_due), "touched": touched}, {"waiting": found.filter(~is_due), "clock": clock}

    return fold_batches(stream, {"waiting": result, "clock": "now long"}, step, path, checkpoint)


def read_corrected(spark: SparkSession, path: str, key: str, waiting: bool = False) -> DataFrame:
    """The results kept by ``corrected`` as they stand; with ``waiting`` also those whose time hasn't come."""
    every = read_fold(spark, path, "published")
    if waiting:
        every = every.unionByName(read_fold(spark, path, "waiting", last=True))
    newest = read_fold(spark, path, "touched").groupBy(key, "slot").agg(F.max("batch_id").alias("since"))
    return every.join(newest, [key, "slot"]).filter(F.col("batch_id") >= F.col("since")).drop("slot", "due", "batch_id", "since")
