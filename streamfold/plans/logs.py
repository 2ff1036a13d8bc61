"""Log jobs: word counts, parsing, normalization, triage, routing, bursts and indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.logs import SHIPPED_HEAD, extract_fields, level_in, triage_filter
from streamfold.functions.text import fold_lines, is_blank, last_token, word_tokens
from streamfold.functions.times import parse_times
from streamfold.operators.scan import neighbor_row, running_aggregate
from streamfold.operators.sequences import with_first_later
from streamfold.operators.windows import event_time, tumbling
from streamfold.session import scratch_dir
from streamfold.sources.files import read_routes, write_routes
from streamfold.sources.tables import read_table
from streamfold.streaming.sinks import bulk_write, FolderStore, save_dead_letters
from streamfold.streaming.state import span_alerts

ERROR_LEVELS = ("ERROR", "FATAL")


def _app(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


# ------------------------------------------------------------------ words

def word_counts_of(logs: DataFrame) -> DataFrame:
    """Occurrences of each lower-case word token; works on batch and streaming frames."""
    return (logs.select(F.explode(word_tokens(F.col("message"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each word over all application log messages."""
    return word_counts_of(_app(spark, data_dir))


WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(lower(message), '[^a-z0-9_]+')) AS word FROM app_logs)
SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word
"""


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its 1-based position in the message."""
    return (_app(spark, data_dir).select("log_id", F.posexplode(word_tokens(F.col("message"))).alias("p", "token"))
            .select("log_id", (F.col("p") + 1).cast("int").alias("pos"), "token"))


TOKENIZE_MESSAGES_SQL = """
WITH t AS (SELECT log_id, list_filter(regexp_split_to_array(lower(message), '[^a-z0-9_]+'), lambda x: x <> '') AS toks
           FROM app_logs)
SELECT log_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""


# ------------------------------------------------------------ shipped logs

def normalize_shipped(shipped: DataFrame) -> DataFrame:
    """Shipper envelopes to log events; lines without a time and level head are routed to rejects."""
    src = F.col("source")
    kind = (F.when(src.contains("middleware"), "MIDDLEWARE").when(src.contains("app"), "APP")
            .when(src.contains("docker"), "DOCKER").otherwise("MACHINE"))
    msg = F.col("message")
    head_time = F.try_to_timestamp(F.regexp_extract(msg, SHIPPED_HEAD, 1), F.lit("yyyy-MM-dd HH:mm:ss"))
    ok = msg.rlike(SHIPPED_HEAD) & head_time.isNotNull()
    tags = F.create_map(F.lit("host_name"), F.try_element_at("host", F.lit("name")),
                        F.lit("kafka_topic"), F.try_element_at("metadata", F.lit("topic")),
                        F.lit("source"), src)
    return shipped.select(F.when(ok, "ok").otherwise("reject").alias("route"), kind.alias("type"),
                          F.when(ok, F.unix_millis(head_time)).alias("event_ms"),
                          F.when(ok, F.regexp_extract(msg, SHIPPED_HEAD, 2)).alias("level"),
                          msg.alias("message"), tags.alias("tags"))


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped envelopes as typed log events; unparsable lines go to their own reject output.

    One write puts events and rejects in separate outputs (by route); both
    are returned, read back.
    """
    events = normalize_shipped(read_table(spark, data_dir, "shipped_logs"))
    path = scratch_dir(spark, "log-events")
    write_routes(events, "route", path)
    return read_routes(spark, path, events, "route")


NORMALIZE_LOGS_SQL = r"""
WITH h AS (
  SELECT *, regexp_extract(message, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+)(\s|$)', 1) AS head,
         regexp_extract(message, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+)(\s|$)', 2) AS lvl
  FROM shipped_logs
), t AS (SELECT *, try_strptime(head, '%Y-%m-%d %H:%M:%S') AS ht FROM h)
SELECT CASE WHEN ht IS NOT NULL THEN 'ok' ELSE 'reject' END AS route,
       CASE WHEN contains(source, 'middleware') THEN 'MIDDLEWARE' WHEN contains(source, 'app') THEN 'APP'
            WHEN contains(source, 'docker') THEN 'DOCKER' ELSE 'MACHINE' END AS type,
       CASE WHEN ht IS NOT NULL THEN epoch_ms(ht) END AS event_ms,
       CASE WHEN ht IS NOT NULL THEN lvl END AS level, message,
       MAP {'host_name': host['name'], 'kafka_topic': metadata['topic'], 'source': source} AS tags
FROM t
"""


def union_log_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application logs and normalized shipped logs as one log stream, duplicates kept."""
    app = _app(spark, data_dir).select(F.lit("app").alias("origin"), "level",
                                       F.col("timestamp").alias("event_ms"), "message")
    shipped = normalize_logs(spark, data_dir).filter(F.col("route") == "ok").select(
        F.lit("shipped").alias("origin"), "level", "event_ms", "message")
    return app.unionByName(shipped)


UNION_LOG_STREAMS_SQL = f"""
SELECT 'app' AS origin, level, timestamp AS event_ms, message FROM app_logs
UNION ALL
SELECT 'shipped', level, event_ms, message FROM ({NORMALIZE_LOGS_SQL}) WHERE route = 'ok'
"""


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, level, status and text from the first line of shipped messages, by layout."""
    d = read_table(spark, data_dir, "shipped_logs")
    f = extract_fields(F.col("message"), F.col("at_timestamp"))
    return d.select("at_timestamp", *[f[c].alias(c) for c in ("layout", "log_time", "level", "status", "text")])


EXTRACT_LOG_FIELDS_SQL = r"""
WITH l AS (SELECT at_timestamp, regexp_extract(message, '^([^\r\n]*)', 1) AS line FROM shipped_logs),
m AS (
  SELECT *, regexp_matches(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\S+) (.*)$') AS is_app,
         regexp_matches(line, '^([A-Z][a-z]{2}) (\d{2}) (\d{2}:\d{2}:\d{2}) (\S+) ([^\s\[]+)\[(\d+)\]: (.*)$') AS is_sys,
         regexp_matches(line, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\] "(\S+ \S+ \S+)" (\d{3}) (\d+|-)$') AS is_acc
  FROM l
)
SELECT at_timestamp,
       CASE WHEN is_app THEN 'app' WHEN is_sys THEN 'syslog' WHEN is_acc THEN 'access' ELSE 'unmatched' END AS layout,
       CASE WHEN is_app THEN try_strptime(regexp_extract(line, '^(\S+ \S+)', 1), '%Y-%m-%d %H:%M:%S')
            WHEN is_sys THEN try_strptime(substr(at_timestamp, 1, 4) || ' ' || regexp_extract(line, '^(\S+ \S+ \S+)', 1), '%Y %b %d %H:%M:%S')
            WHEN is_acc THEN try_strptime(regexp_extract(line, '\[(\S+) \+0000\]', 1), '%d/%b/%Y:%H:%M:%S') END AS log_time,
       CASE WHEN is_app THEN regexp_extract(line, '^\S+ \S+ (\S+)', 1) END AS level,
       CASE WHEN NOT is_app AND NOT is_sys AND is_acc THEN CAST(regexp_extract(line, '" (\d{3}) ', 1) AS INTEGER) END AS status,
       CASE WHEN is_app THEN regexp_extract(line, '^\S+ \S+ \S+ (.*)$', 1)
            WHEN is_sys THEN regexp_extract(line, '\]: (.*)$', 1)
            WHEN is_acc THEN regexp_extract(line, '"(\S+ \S+ \S+)"', 1) END AS text
FROM m
"""


def normalize_times(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Mixed time texts or epoch milliseconds as timestamps, with a validity flag."""
    d = read_table(spark, data_dir, "shipped_logs")
    ts = parse_times(F.col("at_timestamp"), zone=zone)
    return d.select("at_timestamp", ts.alias("ts"), ts.isNotNull().alias("valid"))


NORMALIZE_TIMES_SQL = r"""
WITH p AS (
  SELECT at_timestamp, coalesce(
    CASE WHEN regexp_matches(at_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(at_timestamp AS TIMESTAMPTZ) END,
    CASE WHEN regexp_matches(at_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN try_strptime(at_timestamp || '+00:00', '%Y-%m-%d %H:%M:%S%z') END,
    CASE WHEN regexp_matches(at_timestamp, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(at_timestamp || '+00:00', '%Y-%m-%d%z') END,
    CASE WHEN regexp_matches(at_timestamp, '^[0-9]+$') THEN make_timestamptz(TRY_CAST(at_timestamp AS BIGINT) * 1000) END
  ) AS ts FROM shipped_logs
)
SELECT at_timestamp, ts, ts IS NOT NULL AS valid FROM p
"""


# ------------------------------------------------------------ app logs

def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-message flags, stack traces folded into one bounded line, host suffixes."""
    return _app(spark, data_dir).select("log_id", is_blank(F.col("message")).alias("blank_message"),
                                        fold_lines(F.col("exception"), 500).alias("exception_line"),
                                        last_token(F.col("host"), "-").alias("host_suffix"))


CLEAN_TEXT_COLUMNS_SQL = r"""
SELECT log_id, message IS NULL OR regexp_matches(message, '^\s*$') AS blank_message,
       substr(trim(regexp_replace(exception, '[\r\n\t]+', ' ', 'g')), 1, 500) AS exception_line,
       split_part(host, '-', -1) AS host_suffix
FROM app_logs
"""


def stack_frames_of(logs: DataFrame, prefix: str = "at ") -> DataFrame:
    """One row per stack frame line of each exception, numbered from 1."""
    lines = F.transform(F.split(F.col("exception"), "\n"),
                        lambda ln: F.regexp_replace(F.regexp_replace(ln, "\r$", ""), "^[\t ]+", ""))
    frames = F.filter(lines, lambda ln: ln.startswith(prefix))
    return (logs.filter(F.col("exception").isNotNull())
            .select("log_id", F.posexplode(frames).alias("p", "line"))
            .select("log_id", (F.col("p") + 1).cast("int").alias("pos"),
                    F.expr(f"substring(line, {len(prefix) + 1})").alias("frame")))


def stack_frames_udtf(spark: SparkSession, data_dir: str, prefix: str = "at ") -> DataFrame:
    """Stack frames of every log's exception (the table-function job)."""
    return stack_frames_of(_app(spark, data_dir), prefix)


STACK_FRAMES_UDTF_SQL = r"""
WITH l AS (
  SELECT log_id, list_filter(list_transform(string_split(exception, chr(10)),
           lambda x: regexp_replace(regexp_replace(x, '\r$', ''), '^[\t ]+', '')), lambda x: starts_with(x, 'at ')) AS frames
  FROM app_logs WHERE exception IS NOT NULL
)
SELECT log_id, CAST(generate_subscripts(frames, 1) AS INTEGER) AS pos, substr(unnest(frames), 4) AS frame FROM l
"""


def filter_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose level is 'error' in any case (untrimmed)."""
    return (_app(spark, data_dir).filter(F.lower("level") == "error")
            .select("log_id", "level", "service_name", "timestamp"))


FILTER_ERROR_LOGS_SQL = """
SELECT log_id, level, service_name, timestamp FROM app_logs WHERE lower(level) = 'error'
"""


def route_by_level(logs: DataFrame) -> DataFrame:
    lvl = F.upper(F.trim("level"))
    return logs.withColumn("route", F.when(lvl.isin("ERROR", "FATAL"), "alert").when(lvl == "WARN", "warn")
                           .otherwise("main"))


def route_logs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row on exactly one route (alert, warn or main), each route written to its own output."""
    routed = route_by_level(_app(spark, data_dir)).select("log_id", "level", "route")
    path = scratch_dir(spark, "log-routes")
    write_routes(routed, "route", path)
    return read_routes(spark, path, routed, "route")


ROUTE_LOGS_BY_LEVEL_SQL = """
SELECT log_id, level, CASE WHEN upper(trim(level)) IN ('ERROR', 'FATAL') THEN 'alert'
                           WHEN upper(trim(level)) = 'WARN' THEN 'warn' ELSE 'main' END AS route
FROM app_logs
"""


def tee_errors(logs: DataFrame) -> DataFrame:
    """Every row on route 'main'; ERROR and FATAL rows also on route 'errors'."""
    routes = F.when(level_in(F.col("level"), *ERROR_LEVELS), F.array(F.lit("main"), F.lit("errors"))) \
        .otherwise(F.array(F.lit("main")))
    return logs.withColumn("route", F.explode(routes))


def error_log_tee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output of all rows plus a copy of error and fatal rows."""
    return tee_errors(_app(spark, data_dir)).select("route", "log_id", "level", "service_name", "timestamp")


ERROR_LOG_TEE_SQL = """
SELECT 'main' AS route, log_id, level, service_name, timestamp FROM app_logs
UNION ALL
SELECT 'errors', log_id, level, service_name, timestamp FROM app_logs WHERE level IN ('ERROR', 'FATAL')
"""


def level_minute_counts(logs: DataFrame) -> DataFrame:
    d = logs.filter(F.col("level").isNotNull()).withColumn("event_time", event_time("timestamp"))
    return tumbling(d, ["service_name", "level"], "event_time", "1 minute", [F.count(F.lit(1)).alias("cnt")]) \
        .select("service_name", "level", "window_start", "window_end", "cnt")


def log_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log counts per service, level (as written) and 1-minute window, written to the stats sink.

    ERROR and FATAL rows are copied whole to an error side output; the
    counts read only the columns they need and are written as the stats
    table, which is returned, read back.
    """
    root = scratch_dir(spark, "log-level-stats")
    logs = _app(spark, data_dir)
    logs.filter(level_in(F.col("level"), *ERROR_LEVELS)).write.parquet(f"{root}/errors")
    stats = level_minute_counts(logs)
    stats.write.parquet(f"{root}/stats")
    return spark.read.schema(stats.schema).parquet(f"{root}/stats")


LOG_LEVEL_STATS_SQL = """
SELECT service_name, level, epoch_ms(timestamp - timestamp % 60000) AS window_start,
       epoch_ms(timestamp - timestamp % 60000 + 60000) AS window_end, count(*) AS cnt
FROM app_logs WHERE level IS NOT NULL GROUP BY ALL
"""


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and mean events per second per level (null included) and 1-minute window."""
    d = _app(spark, data_dir).withColumn("event_time", event_time("timestamp"))
    return (tumbling(d, ["level"], "event_time", "1 minute", [F.count(F.lit(1)).alias("events")])
            .select("level", "window_start", "events", (F.col("events") / 60.0).alias("per_second")))


EVENT_RATE_SQL = """
SELECT level, epoch_ms(timestamp - timestamp % 60000) AS window_start, count(*) AS events, count(*) / 60.0 AS per_second
FROM app_logs GROUP BY ALL
"""


def error_bursts_of(logs: DataFrame, span_ms: int = 60_000, threshold: int = 10,
                    max_run: int = 100_000) -> DataFrame:
    """One CRITICAL alert at exactly the ``threshold``-th error of a self-anchored span.

    The first error opens ``[t0, t0 + span)``; the next error at or after its
    end opens a new span. Errors more than a span apart always open a new span,
    so the ordered errors are first cut at such gaps into runs (chunked scans
    per service and hour, so a busy service spreads over tasks). A run of at
    most ``max_run`` errors is folded as one sorted array; a longer run (a
    service that never pauses for a whole span) is resolved without gathering
    it: see ``long_run_alerts``.
    """
    errors = logs.filter(level_in(F.col("level"), *ERROR_LEVELS)).select("service_name", "timestamp", "log_id")
    order = ["timestamp", "log_id"]
    hour = F.floor(F.col("timestamp") / 3_600_000)
    d = neighbor_row(errors, ["service_name"], order, hour, ["timestamp"], "previous", "__prev_")
    cut = F.coalesce(F.col("timestamp") - F.col("__prev_timestamp") >= span_ms, F.lit(True))
    runs = running_aggregate(d.withColumn("__cut", cut.cast("int")), ["service_name"], order, F.col("__cut"),
                             "__run", agg="sum", chunk=hour).drop("__prev_timestamp", "__cut")
    sizes = runs.groupBy("service_name", "__run").agg(F.count(F.lit(1)).alias("__size"))
    sized = runs.join(sizes, ["service_name", "__run"])
    short, long = sized.filter(F.col("__size") <= max_run), sized.filter(F.col("__size") > max_run)
    grouped = short.groupBy("service_name", "__run").agg(
        F.array_sort(F.collect_list(F.struct(F.col("timestamp").alias("t"), F.col("log_id")))).alias("__rows"))
    fold = F.expr(
        "aggregate(__rows, named_struct('start', CAST(NULL AS BIGINT), 'cnt', 0, "
        "'out', filter(array(named_struct('span_start', CAST(NULL AS BIGINT), 'alert_time', CAST(NULL AS BIGINT))), x -> false)), "
        f"(acc, x) -> CASE WHEN acc.start IS NULL OR x.t >= acc.start + {int(span_ms)} "
        f"THEN named_struct('start', x.t, 'cnt', 1, 'out', CASE WHEN 1 = {int(threshold)} "
        "THEN concat(acc.out, array(named_struct('span_start', x.t, 'alert_time', x.t))) ELSE acc.out END) "
        f"ELSE named_struct('start', acc.start, 'cnt', acc.cnt + 1, 'out', CASE WHEN acc.cnt + 1 = {int(threshold)} "
        "THEN concat(acc.out, array(named_struct('span_start', acc.start, 'alert_time', x.t))) ELSE acc.out END) END, "
        "acc -> acc.out)")
    alerts = (grouped.select("service_name", F.explode(fold).alias("a"))
              .select("service_name", F.col("a.span_start").alias("span_start"), F.col("a.alert_time").alias("alert_time")))
    if max_run is not None and _has_rows(long):
        alerts = alerts.unionByName(long_run_alerts(long.drop("__size"), span_ms, threshold))
    return alerts.select("service_name", event_time("span_start").alias("span_start"),
                         event_time("alert_time").alias("alert_time"),
                         F.lit(threshold).cast("bigint").alias("error_count"), F.lit("CRITICAL").alias("level"))


def _has_rows(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


def long_run_alerts(runs: DataFrame, span_ms: int, threshold: int) -> DataFrame:
    """Alerts of long error runs without gathering a run in one place.

    Errors are numbered within their (service, run) in (time, id) order. Each
    error's successor is the first error at or after its time plus the span,
    found with the chunked first-later lookup over the errors and one probe
    row per error. Span starts are the successors reached from the run's
    first error, found by pointer doubling: every round adds the nodes one
    jump further and squares the jumps, so a run with n spans takes about
    log2(n) rounds of joins; each round's tables are written under the work
    folder to cut the lineage. A span alerts when the error ``threshold - 1``
    places after its start still falls inside it. Output: ``service_name``,
    ``span_start`` and ``alert_time`` in epoch ms.
    """
    spark = runs.sparkSession
    keys = ["service_name", "__run"]
    hour = F.floor(F.col("timestamp") / 3_600_000)
    order = ["timestamp", "log_id"]
    numbered = running_aggregate(runs, keys, order, F.lit(1).cast("bigint"), "__i", agg="sum", chunk=hour)
    root = scratch_dir(spark, "burst-spans")
    numbered.write.parquet(f"{root}/errors")
    numbered = spark.read.parquet(f"{root}/errors")

    real = numbered.select(*keys, "timestamp", F.lit(1).alias("__kind"), "log_id", "__i", F.lit(None).cast("bigint").alias("__src"))
    probes = numbered.select(*keys, (F.col("timestamp") + F.lit(span_ms)).alias("timestamp"), F.lit(0).alias("__kind"),
                             F.lit(None).cast("string").alias("log_id"), F.lit(None).cast("bigint").alias("__i"),
                             F.col("__i").alias("__src"))
    found = with_first_later(real.unionByName(probes), keys, ["timestamp", "__kind", "log_id"], F.col("__kind") == 1,
                             ["__i"], "__nx", chunk=hour)
    jumps = found.filter(F.col("__kind") == 0).select(*keys, F.col("__src").alias("__from"),
                                                      F.col("__nx.__i").alias("__to"))
    jumps.write.parquet(f"{root}/jumps-0")
    jumps = spark.read.parquet(f"{root}/jumps-0")
    starts = numbered.filter(F.col("__i") == 1).select(*keys, F.col("__i").alias("__node"))
    starts.write.parquet(f"{root}/starts-0")
    starts = spark.read.parquet(f"{root}/starts-0")
    known = starts.count()
    for k in range(1, 64):
        on = [starts[c] == jumps[c] for c in keys] + [starts["__node"] == jumps["__from"]]
        reached = (starts.join(jumps, on).filter(jumps["__to"].isNotNull())
                   .select(*[starts[c] for c in keys], jumps["__to"].alias("__node")))
        grown = starts.unionByName(reached).distinct()
        grown.write.parquet(f"{root}/starts-{k}")
        grown = spark.read.parquet(f"{root}/starts-{k}")
        total = grown.count()
        starts = grown
        if total == known:
            break
        known = total
        a, b = jumps.alias("a"), jumps.alias("b")
        squared = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in keys] + [F.col("a.__to") == F.col("b.__from")],
                         "left").select(*[F.col(f"a.{c}") for c in keys], F.col("a.__from"), F.col("b.__to"))
        squared.write.parquet(f"{root}/jumps-{k}")
        jumps = spark.read.parquet(f"{root}/jumps-{k}")

    at = numbered.select(*keys, F.col("__i").alias("__node"), F.col("timestamp").alias("__start"))
    nth = numbered.select(*keys, (F.col("__i") - F.lit(threshold - 1)).alias("__node"), F.col("timestamp").alias("__nth"))
    spans = starts.join(at, [*keys, "__node"]).join(nth, [*keys, "__node"])
    return spans.filter(F.col("__nth") < F.col("__start") + F.lit(span_ms)).select(
        "service_name", F.col("__start").alias("span_start"), F.col("__nth").alias("alert_time"))


def live_error_bursts(logs: DataFrame, delay: str = "1 minute", span_ms: int = 60_000,
                      threshold: int = 10) -> DataFrame:
    """The error-burst alerts of a log stream, with spans closed on event time.

    Each service's errors wait in keyed state until the watermark (``delay``
    behind the latest log time) passes them and are then folded in order, so
    the alerts equal the batch job's for every row the watermark admits.
    """
    errors = logs.filter(level_in(F.col("level"), *ERROR_LEVELS)).select("service_name", "timestamp", "log_id")
    alerts = span_alerts(errors, ["service_name"], "timestamp", "log_id", span_ms, threshold, delay)
    return alerts.select("service_name", event_time("span_start").alias("span_start"),
                         event_time("alert_ms").alias("alert_time"),
                         F.lit(threshold).cast("bigint").alias("error_count"), F.lit("CRITICAL").alias("level"))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, a CRITICAL alert at the tenth error of each 60-second span."""
    return error_bursts_of(_app(spark, data_dir))


ERROR_BURSTS_SQL = """
WITH RECURSIVE e AS (
  SELECT service_name, timestamp, row_number() OVER (PARTITION BY service_name ORDER BY timestamp, log_id) AS rn
  FROM app_logs WHERE level IN ('ERROR', 'FATAL')
), walk AS (
  SELECT service_name, rn, timestamp AS start, 1 AS cnt, timestamp AS t FROM e WHERE rn = 1
  UNION ALL
  SELECT e.service_name, e.rn,
         CASE WHEN e.timestamp >= w.start + 60000 THEN e.timestamp ELSE w.start END,
         CASE WHEN e.timestamp >= w.start + 60000 THEN 1 ELSE w.cnt + 1 END, e.timestamp
  FROM walk w JOIN e ON e.service_name = w.service_name AND e.rn = w.rn + 1
)
SELECT service_name, epoch_ms(start) AS span_start, epoch_ms(t) AS alert_time, CAST(10 AS BIGINT) AS error_count,
       'CRITICAL' AS level
FROM walk WHERE cnt = 10
"""


# ------------------------------------------------------------ cluster logs

def triage(cluster_logs: DataFrame) -> DataFrame:
    """Cluster warnings, errors and coordinator rows that look like errors and are not noise."""
    keep = triage_filter(F.col("tags.level"), F.col("tags.container_type"), F.col("tags.class_name"), F.col("content"))
    return cluster_logs.filter(keep).select(
        "id", "source", F.col("timestamp").alias("log_ms"),
        event_time(F.col("timestamp") - F.pmod("timestamp", F.lit(1000))).alias("log_time"), "content",
        F.col("tags.level").alias("level"), F.col("tags.container_type").alias("container_type"),
        F.col("tags.class_name").alias("class_name"), "tags")


def send_to_index(spark: SparkSession, docs: DataFrame, batch_size: int = 2000,
                  max_request_bytes: int = 5 * 1024 * 1024, retries: int = 3) -> str:
    """Send index documents in bulk requests (at most ``batch_size`` actions and ``max_request_bytes``),
    retrying failed requests; requests that keep failing are saved as dead letters. Returns the work folder
    holding ``store`` and ``dead``."""
    root = scratch_dir(spark, "search-index")
    send = FolderStore(f"{root}/store", max_request_bytes=max_request_bytes, id_col="doc_id")
    save_dead_letters(bulk_write(docs, send, "doc_id", batch_size=batch_size, retries=retries), f"{root}/dead")
    return root


def triage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster log rows kept for the search index, time cut to seconds, sent to a daily index."""
    triaged = triage(read_table(spark, data_dir, "cluster_logs"))
    send_to_index(spark, index_documents(triaged))
    return triaged.drop("tags")


TRIAGE_LOGS_SQL = """
SELECT id, source, timestamp AS log_ms, epoch_ms(timestamp - timestamp % 1000) AS log_time, content,
       tags.level AS level, tags.container_type AS container_type, tags.class_name AS class_name
FROM cluster_logs
WHERE (coalesce(tags.level IN ('WARN', 'ERROR'), false) OR coalesce(tags.container_type = 'jobmanager', false))
  AND coalesce(NOT contains(tags.class_name, 'xxx'), false)
  AND (contains(content, 'rror') OR contains(content, 'xception') OR contains(content, 'OOMKilled'))
  AND NOT (contains(content, 'No JAAS configuration') OR contains(content, 'error while sniffing nodes')
        OR contains(content, 'document_missing_exception') OR contains(content, 'pipeline.classpaths')
        OR contains(content, 'InstanceAlreadyExistsException') OR contains(content, 'metrics-flink-jobs')
        OR contains(content, 'exceeded the 80 characters length limit and was truncated')
        OR contains(content, 'Error while reporting metrics') OR contains(content, 'flink-conf.yaml')
        OR contains(content, 'Loading configuration') OR contains(content, 'PushGateway'))
"""


def index_documents(triaged: DataFrame, prefix: str = "cluster-warn-logs-") -> DataFrame:
    """One JSON document per log id, routed to a daily index."""
    doc = F.to_json(F.struct(F.col("source"), F.col("log_ms"), F.col("content"), F.col("tags")))
    return (triaged.dropDuplicates(["id"])
            .select(F.concat(F.lit(prefix), F.date_format("log_time", "yyyy.MM.dd")).alias("index"),
                    F.col("id").alias("doc_id"), doc.alias("document")))


def index_log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-index documents for the triaged cluster logs, sent in bulk requests with retries."""
    docs = index_documents(triage(read_table(spark, data_dir, "cluster_logs")))
    send_to_index(spark, docs)
    return docs


def reshape_nested_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields read from nested log tags and a nested host record built from them."""
    return read_table(spark, data_dir, "cluster_logs").select(
        "id", F.col("tags.level").alias("level"), F.col("tags.app_id").alias("app_id"),
        F.struct(F.col("tags.host_ip").alias("ip"), F.col("tags.host_name").alias("name")).alias("host"))


RESHAPE_NESTED_TAGS_SQL = """
SELECT id, tags.level AS level, tags.app_id AS app_id, struct_pack(ip := tags.host_ip, name := tags.host_name) AS host
FROM cluster_logs
"""
