"""What customers did across browsing, orders and payments, and the sales board of a promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.aggregate import extreme_row
from streamfold.operators.joins import broadcast_if_small
from streamfold.operators.windows import event_time
from streamfold.plans.orders import CLEAN_ROWS_SQL, clean_rows
from streamfold.session import scratch_dir
from streamfold.sources.tables import read_table, save_table


def _activity(rows: DataFrame, kind: str, key: str, ts: str, amount: str | None = None) -> DataFrame:
    return rows.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(ts).alias("at"),
        (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"))


def profiles(activity: DataFrame) -> DataFrame:
    """One row per user from ``(user_id, kind, id, at, amount)`` rows, each id counted once.

    Rows are first folded by user, kind and id, so repeats vanish before
    counting and a busy user's rows spread over tasks. A row without an id only tells that the user was active.
    """
    once = activity.groupBy("user_id", "kind", "id").agg(F.max("at").alias("at"), F.max("amount").alias("amount"))
    known = F.col("id").isNotNull()
    return once.groupBy("user_id").agg(
        *[F.count_if(known & (F.col("kind") == kind)).alias(f"{kind}s") for kind in ("view", "order", "payment")],
        F.coalesce(F.sum(F.when(known, F.col("amount"))), F.lit(0.0)).alias("paid"), event_time(F.max("at")).alias("last_active"))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table: views, clean orders, payments, sum paid and last activity of every user seen in any of them."""
    activity = (_activity(read_table(spark, data_dir, "page_access"), "view", "event_id", "timestamp")
                .unionByName(_activity(clean_rows(spark, data_dir), "order", "order_id", "create_time"))
                .unionByName(_activity(read_table(spark, data_dir, "txn_events"), "payment", "transaction_id", "timestamp", "amount")))
    return save_table(spark, profiles(activity), scratch_dir(spark, "customer-profiles"))


CUSTOMER_PROFILE_SQL = f"""
WITH a AS (
  SELECT user_id, event_id AS v, NULL AS o, NULL AS p, timestamp AS t FROM page_access
  UNION ALL SELECT user_id, NULL, order_id, NULL, create_time FROM ({CLEAN_ROWS_SQL})
  UNION ALL SELECT user_id, NULL, NULL, transaction_id, timestamp FROM txn_events
),
m AS (SELECT user_id, sum(amount) AS paid
      FROM (SELECT DISTINCT user_id, transaction_id, amount FROM txn_events WHERE transaction_id IS NOT NULL) GROUP BY user_id)
SELECT a.user_id, count(DISTINCT v) AS views, count(DISTINCT o) AS orders, count(DISTINCT p) AS payments,
       coalesce(any_value(m.paid), 0) AS paid, epoch_ms(max(t)) AS last_active
FROM a LEFT JOIN m ON m.user_id = a.user_id WHERE a.user_id IS NOT NULL GROUP BY a.user_id
"""


def best_sellers(products: DataFrame, places: int = 5) -> DataFrame:
    """Rank each day's products by pieces sold, ties by id, beside the day's total sales.

    ``products`` holds one row per day and product, with a null product for orders that name none.
    """
    totals = products.groupBy("day").agg(F.sum("amount").alias("gmv"))
    order = Window.partitionBy("day").orderBy(F.desc("sold"), "product_id")
    return (products.filter(F.col("product_id").isNotNull()).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= places).join(broadcast_if_small(totals), "day")
            .select("day", "rank", "product_id", "sold", "amount", "gmv"))


def sales_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board table: each day's sales and its five best-selling products, an order counted by its latest message."""
    latest = extreme_row(clean_rows(spark, data_dir, keep=("kafka_ts",)), ["order_id"],
                         F.struct("kafka_ts", "kafka_partition", "kafka_offset"),
                         ["create_time", "product_id", "quantity", "total_amount"])
    products = (latest.filter(F.col("create_time").isNotNull())
                .groupBy(F.to_date(event_time("create_time")).alias("day"), "product_id")
                .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("sold"), F.sum("total_amount").alias("amount")))
    products = save_table(spark, products, scratch_dir(spark, "daily-products"))
    return save_table(spark, best_sellers(products), scratch_dir(spark, "sales-board"))


SALES_BOARD_SQL = f"""
WITH o AS (
  SELECT c.* FROM ({CLEAN_ROWS_SQL}) c JOIN order_messages m USING (kafka_partition, kafka_offset)
  QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY m.kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
d AS (SELECT *, CAST(epoch_ms(create_time) AS DATE) AS day FROM o WHERE create_time IS NOT NULL),
p AS (SELECT day, product_id, sum(coalesce(quantity, 0)) AS sold, sum(total_amount) AS amount FROM d WHERE product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY sold DESC, product_id) AS rank FROM p)
SELECT day, rank, product_id, sold, amount, (SELECT sum(total_amount) FROM d WHERE d.day = r.day) AS gmv FROM r WHERE rank <= 5
"""
