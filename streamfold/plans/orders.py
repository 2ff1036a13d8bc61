"""Order-message jobs: decoding, cleaning, window statistics, publishing and routing."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.json import ORDER_FIELDS, decode_columns, register_json_value
from streamfold.operators.joins import window_join
from streamfold.operators.windows import distinct_count, event_time, tumbling
from streamfold.session import scratch_dir
from streamfold.sources.files import read_routes, write_routes
from streamfold.sources.tables import read_declared, read_table, save_table, spread_for_cpu

DECODE_FIELDS = tuple(f for f in ORDER_FIELDS
                      if f[1] not in ("product_id", "product_name", "payment_method"))
ORDER_COLUMNS = [f[1] for f in ORDER_FIELDS]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")


def decode_messages(messages: DataFrame, fields=DECODE_FIELDS) -> DataFrame:
    """Typed order rows; undecodable text goes whole to ``corrupt_record``."""
    d = decode_columns(spread_for_cpu(messages.select("kafka_partition", "kafka_offset", "message_key", "value")),
                       "value", fields, "__bad")
    return d.select(
        "kafka_partition", "kafka_offset", "message_key",
        *[F.when(~F.col("__bad"), F.col(name)).alias(name) for _, name, _ in fields],
        F.when(F.col("__bad"), F.col("value")).alias("corrupt_record"))


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue records decoded into typed order rows with their key and position."""
    return decode_messages(_messages(spark, data_dir))


def _sql_member(name: str, kind: str) -> str:
    text = f"json_extract_string(j, '$.{name}')"
    if kind == "string":
        return text
    return f"TRY_CAST({text} AS {'DOUBLE' if kind == 'double' else ('INTEGER' if kind == 'int' else 'BIGINT')})"


DECODE_ORDER_MESSAGES_SQL = f"""
WITH v AS (SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS ok
  FROM order_messages), v2 AS (SELECT *, CASE WHEN ok THEN value END AS j FROM v)
SELECT kafka_partition, kafka_offset, message_key,
       {', '.join(f"CASE WHEN ok THEN {_sql_member(j, k)} END AS {c}" for j, c, k in DECODE_FIELDS)},
       CASE WHEN NOT ok THEN value END AS corrupt_record
FROM v2
"""


def clean(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode, reject with a reason (first failure wins), and fill defaults.

    Reasons in order: ``parse_error`` (not a JSON object or a member of the
    wrong type), ``missing_order_id`` (missing, null or empty), then
    ``invalid_amount`` (missing, null or negative). Clean rows get province
    ``unknown`` when null or empty and payment method ``OTHER`` when null.
    ``keep`` names message columns to return as well.
    """
    columns = dict.fromkeys(["kafka_partition", "kafka_offset", "value", *keep])
    decoded = decode_columns(spread_for_cpu(messages.select(*columns)), "value", ORDER_FIELDS, "__bad")
    values = {c: F.col(c) for c in ORDER_COLUMNS}
    oid, amount = values["order_id"], values["total_amount"]
    reason = (F.when(F.col("__bad"), "parse_error")
              .when(oid.isNull() | (oid == ""), "missing_order_id")
              .when(amount.isNull() | (amount < 0), "invalid_amount"))
    filled = dict(values)
    filled["province"] = F.when(values["province"].isNull() | (values["province"] == ""), "unknown") \
        .otherwise(values["province"])
    filled["payment_method"] = F.coalesce(values["payment_method"], F.lit("OTHER"))
    decoded = decoded.withColumn("reason", reason)
    is_clean = F.col("reason").isNull()
    return decoded.select(
        "kafka_partition", "kafka_offset",
        F.when(is_clean, "clean").otherwise("reject").alias("route"), "reason",
        F.when(~is_clean, F.col("value")).alias("raw"),
        *[F.when(is_clean, filled[c]).alias(c) for c in ORDER_COLUMNS], *keep)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order message routed clean or rejected, with the reason and raw text for rejects.

    The messages are read with their declared schema; one write puts the
    clean rows in the detail table (``route=clean``) and the rejects, with
    raw text and reason, in the quarantine output (``route=reject``). Both
    are returned, read back.
    """
    routed = clean(read_declared(spark, data_dir, "order_messages"))
    path = scratch_dir(spark, "order-routes")
    write_routes(routed, "route", path)
    return read_routes(spark, path, routed, "route")


CLEAN_ORDERS_SQL = f"""
WITH v AS (
  SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS ok
  FROM order_messages
), d AS (
  SELECT kafka_partition, kafka_offset, value, ok, CASE WHEN ok THEN value END AS j,
         {', '.join(f"CASE WHEN ok THEN {_sql_member(j, k)} END AS {c}" for j, c, k in ORDER_FIELDS)}
  FROM v
), r AS (
  SELECT *, CASE WHEN NOT ok THEN 'parse_error' WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id'
                 WHEN total_amount IS NULL OR total_amount < 0 THEN 'invalid_amount' END AS reason FROM d
)
SELECT kafka_partition, kafka_offset, CASE WHEN reason IS NULL THEN 'clean' ELSE 'reject' END AS route, reason,
       CASE WHEN reason IS NOT NULL THEN value END AS raw,
       {', '.join(
           f"CASE WHEN reason IS NULL THEN coalesce(nullif(province, ''), 'unknown') END AS province" if c == "province"
           else f"CASE WHEN reason IS NULL THEN coalesce(payment_method, 'OTHER') END AS payment_method" if c == "payment_method"
           else f"CASE WHEN reason IS NULL THEN {c} END AS {c}" for c in ORDER_COLUMNS)}
FROM r
"""
CLEAN_ROWS_SQL = f"SELECT * FROM ({CLEAN_ORDERS_SQL}) WHERE route = 'clean'"


def clean_rows(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Clean order rows only, with the message columns named in ``keep``."""
    return clean(_messages(spark, data_dir), keep).filter(F.col("route") == "clean")


def order_window_stats(orders: DataFrame, positive_only: bool = False, drop_null_category: bool = False) -> DataFrame:
    """Orders, quantity, amount and distinct buyers per category and 5-minute window of order time."""
    d = orders.filter(F.col("create_time").isNotNull()).withColumn("order_time", event_time("create_time"))
    if positive_only:
        d = d.filter(F.col("total_amount") > 0)
    if drop_null_category:
        d = d.filter(F.col("category").isNotNull())
    aggs = [F.count(F.lit(1)).alias("orders")]
    if not positive_only:
        aggs.append(F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))).alias("quantity"))
    aggs.append(F.sum(F.coalesce(F.col("total_amount"), F.lit(0.0))).alias("amount"))
    aggs.append(distinct_count(d, "user_id").alias("buyers"))
    return tumbling(d, ["category"], "order_time", "5 minutes", aggs)


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category and 5-minute window: orders, quantity, amount, distinct buyers."""
    stats = order_window_stats(clean_rows(spark, data_dir))
    return save_table(spark, stats, scratch_dir(spark, "order-stats"))


ORDER_STATS_SQL = f"""
SELECT epoch_ms(create_time - create_time % 300000) AS window_start,
       epoch_ms(create_time - create_time % 300000 + 300000) AS window_end, category, count(*) AS orders,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS quantity, sum(coalesce(total_amount, 0)) AS amount,
       count(DISTINCT user_id) AS buyers
FROM ({CLEAN_ROWS_SQL}) WHERE create_time IS NOT NULL GROUP BY ALL
"""


# The order statistics job as a SQL script: settings, declarations, then one
# insert per sink. ``{source}`` is the clean order view, ``{sink}`` and
# ``{location}`` name the result table.
ORDER_STATS_SCRIPT = (
    "SET spark.sql.session.timeZone = UTC",
    "CREATE OR REPLACE TEMPORARY VIEW order_events AS "
    "SELECT * FROM (SELECT category, user_id, total_amount, timestamp_millis(create_time) AS order_time "
    "FROM {source} WHERE create_time IS NOT NULL) WATERMARK order_time DELAY OF INTERVAL 5 SECONDS",
    "CREATE TABLE {sink} (window_start TIMESTAMP, window_end TIMESTAMP, category STRING, orders BIGINT, "
    "amount DOUBLE, buyers BIGINT) USING parquet LOCATION '{location}'",
    "INSERT INTO {sink} SELECT window.start, window.end, category, count(*), sum(total_amount), "
    "count(DISTINCT user_id) FROM order_events WHERE total_amount > 0 AND category IS NOT NULL "
    "GROUP BY window(order_time, '5 minutes'), category",
)


def run_statements(spark: SparkSession, statements, **names: str) -> None:
    """Run SQL statements in order; the first failing statement stops the job with its error."""
    for i, text in enumerate(statements):
        statement = text.format(**names)
        try:
            spark.sql(statement)
        except Exception as err:
            raise RuntimeError(f"statement {i + 1} failed: {statement[:200]}") from err


def sql_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positive-amount order window statistics, run as a script of SQL statements.

    The script sets the session time zone, declares the order events with
    their event time and a 5-second watermark (which takes effect when the
    source is a stream), declares the sink table and fills it; every
    statement runs in order before the insert.
    """
    tag = uuid.uuid4().hex[:12]
    source, sink = f"clean_orders_{tag}", f"order_stats_sink_{tag}"
    location = scratch_dir(spark, "sql-order-stats")
    clean_rows(spark, data_dir).createOrReplaceTempView(source)
    run_statements(spark, ORDER_STATS_SCRIPT, source=source, sink=sink, location=location)
    return spark.read.parquet(location)


SQL_ORDER_STATS_SQL = f"""
SELECT epoch_ms(create_time - create_time % 300000) AS window_start,
       epoch_ms(create_time - create_time % 300000 + 300000) AS window_end, category, count(*) AS orders,
       sum(total_amount) AS amount, count(DISTINCT user_id) AS buyers
FROM ({CLEAN_ROWS_SQL}) WHERE create_time IS NOT NULL AND total_amount > 0 AND category IS NOT NULL GROUP BY ALL
"""


def order_messages_json(orders: DataFrame) -> DataFrame:
    """One JSON message per clean order, keyed by order id; null members omitted."""
    return orders.select("kafka_partition", "kafka_offset", F.col("order_id").alias("key"),
                         F.to_json(F.struct(*[F.col(c) for c in ORDER_COLUMNS])).alias("value"))


def publish_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders as JSON messages, written to the output topic and returned as written.

    The topic here is a folder of JSON records (key, value and position);
    a stream of the same messages goes to Kafka with
    ``streamfold.sources.topics.write_topic``.
    """
    messages = order_messages_json(clean_rows(spark, data_dir))
    path = scratch_dir(spark, "order-topic")
    messages.write.json(path)
    return spark.read.schema(messages.schema).json(path)


def queue_envelopes(orders: DataFrame) -> DataFrame:
    """Queue envelope per clean order: topic and tag from columns with defaults, required body."""
    body = F.when(F.col("value").isNull(), F.raise_error(F.lit("a queue message needs a body"))) \
        .otherwise(F.col("value"))
    return orders.select(
        "kafka_partition", "kafka_offset",
        F.when(F.col("category").isNull(), "orders").otherwise(F.concat(F.lit("orders_"), "category")).alias("topic"),
        F.coalesce("order_status", F.lit("*")).alias("tag"), F.coalesce("order_id", F.lit("")).alias("key"),
        body.alias("body"))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue envelopes for clean orders."""
    return queue_envelopes(clean_rows(spark, data_dir, keep=("value",)))


ROUTE_MESSAGES_SQL = f"""
SELECT c.kafka_partition, c.kafka_offset, coalesce('orders_' || c.category, 'orders') AS topic,
       coalesce(c.order_status, '*') AS tag, coalesce(c.order_id, '') AS key, m.value AS body
FROM ({CLEAN_ROWS_SQL}) c JOIN order_messages m USING (kafka_partition, kafka_offset)
"""


def json_value_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and order id from raw messages through the SQL function ``json_value``."""
    register_json_value(spark)
    view = f"order_messages_{uuid.uuid4().hex[:12]}"
    _messages(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT kafka_partition, kafka_offset, json_value(value, '$.orderId') AS order_id, "
                     f"json_value(value, '$.province') AS province FROM {view}")


JSON_VALUE_UDF_SQL = """
SELECT kafka_partition, kafka_offset,
       json_extract_string(j, '$.orderId') AS order_id, json_extract_string(j, '$.province') AS province
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM order_messages)
"""


def window_join_views_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and clean orders of the same user in the same 10-minute window; all pairs."""
    views = (read_table(spark, data_dir, "page_access").filter(F.col("user_id").isNotNull())
             .select("user_id", F.col("kafka_partition").alias("view_partition"),
                     F.col("kafka_offset").alias("view_offset"), "page_url",
                     event_time("timestamp").alias("view_time")))
    orders = (clean_rows(spark, data_dir).filter(F.col("create_time").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", F.col("kafka_partition").alias("order_partition"),
                      F.col("kafka_offset").alias("order_offset"), "order_id",
                      event_time("create_time").alias("order_time")))
    joined = window_join(views, orders, ["user_id"], "view_time", "order_time", "10 minutes")
    return joined.select("user_id", "window_start", "view_partition", "view_offset", "order_partition",
                         "order_offset", "page_url", "order_id")


WINDOW_JOIN_VIEWS_ORDERS_SQL = f"""
SELECT v.user_id, epoch_ms(v.timestamp - v.timestamp % 600000) AS window_start, v.kafka_partition AS view_partition,
       v.kafka_offset AS view_offset, o.kafka_partition AS order_partition, o.kafka_offset AS order_offset,
       v.page_url, o.order_id
FROM page_access v JOIN ({CLEAN_ROWS_SQL}) o
  ON o.user_id = v.user_id AND o.create_time - o.create_time % 600000 = v.timestamp - v.timestamp % 600000
"""
