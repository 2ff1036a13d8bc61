"""Event-sequence, fraud and risk jobs on page views and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.joins import semi_join
from streamfold.operators.scan import first_in_group, running_totals_and_previous
from streamfold.operators.sequences import (match_followed_by, match_followed_by_any, match_next,
                                            match_timeouts, with_first_later, with_following_within)
from streamfold.operators.windows import count_window, distinct_count, event_time, tumbling
from streamfold.sources.tables import read_table

PAGE_ORDER = ["timestamp", "kafka_partition", "kafka_offset"]
TXN_ORDER = ["timestamp", "transaction_id"]
MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def _user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_access").filter(F.col("user_id").isNotNull())


def _hour():
    """Hours of event time: the chunks that per-user scans are cut into, so a busy user spreads over tasks."""
    return F.floor(F.col("timestamp") / HOUR_MS)


def _category(name: str):
    return F.coalesce(F.col("page_category") == name, F.lit(False))


def match_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cart view immediately followed by a checkout view, per user."""
    d = match_next(_user_pages(spark, data_dir), ["user_id"], PAGE_ORDER, _category("cart"),
                   _category("checkout"), PAGE_ORDER, chunk=_hour())
    return d.select("user_id", F.col("kafka_partition").alias("first_partition"),
                    F.col("kafka_offset").alias("first_offset"),
                    F.col("__next.kafka_partition").alias("second_partition"),
                    F.col("__next.kafka_offset").alias("second_offset"),
                    event_time("timestamp").alias("first_time"),
                    event_time("__next.timestamp").alias("second_time"))


MATCH_NEXT_SQL = """
WITH o AS (
  SELECT user_id, page_category, kafka_partition, kafka_offset, timestamp,
         lead(page_category) OVER w AS n_cat, lead(kafka_partition) OVER w AS n_p,
         lead(kafka_offset) OVER w AS n_o, lead(timestamp) OVER w AS n_ts
  FROM page_access WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, kafka_partition, kafka_offset)
)
SELECT user_id, kafka_partition AS first_partition, kafka_offset AS first_offset, n_p AS second_partition,
       n_o AS second_offset, epoch_ms(timestamp) AS first_time, epoch_ms(n_ts) AS second_time
FROM o WHERE page_category = 'cart' AND n_cat = 'checkout'
"""


def match_followed_by_pages(spark: SparkSession, data_dir: str, within_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Each product view with the first later cart view within 10 minutes."""
    d = match_followed_by(_user_pages(spark, data_dir), ["user_id"], PAGE_ORDER, "timestamp",
                          _category("product"), _category("cart"), within_ms, PAGE_ORDER, chunk=_hour())
    return d.select("user_id", F.col("kafka_partition").alias("a_partition"), F.col("kafka_offset").alias("a_offset"),
                    F.col("__b.kafka_partition").alias("b_partition"), F.col("__b.kafka_offset").alias("b_offset"),
                    event_time("timestamp").alias("a_time"), event_time("__b.timestamp").alias("b_time"))


MATCH_FOLLOWED_BY_SQL = """
WITH a AS (SELECT * FROM page_access WHERE user_id IS NOT NULL AND page_category = 'product'),
b AS (SELECT * FROM page_access WHERE user_id IS NOT NULL AND page_category = 'cart'),
firsts AS (
  SELECT a.user_id, a.kafka_partition AS a_partition, a.kafka_offset AS a_offset, a.timestamp AS a_ts,
         arg_min(struct_pack(p := b.kafka_partition, o := b.kafka_offset, t := b.timestamp),
                 struct_pack(t := b.timestamp, p := b.kafka_partition, o := b.kafka_offset)) AS nb
  FROM a JOIN b ON a.user_id = b.user_id
   AND (b.timestamp, b.kafka_partition, b.kafka_offset) > (a.timestamp, a.kafka_partition, a.kafka_offset)
  GROUP BY ALL
)
SELECT user_id, a_partition, a_offset, nb.p AS b_partition, nb.o AS b_offset,
       epoch_ms(a_ts) AS a_time, epoch_ms(nb.t) AS b_time
FROM firsts WHERE nb.t - a_ts < 600000
"""


def match_followed_by_any_pages(spark: SparkSession, data_dir: str,
                                within_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Each product view with every later cart view within 10 minutes."""
    d = match_followed_by_any(_user_pages(spark, data_dir), ["user_id"], PAGE_ORDER, "timestamp",
                              _category("product"), _category("cart"), within_ms, PAGE_ORDER)
    return d.select("user_id", F.col("a.kafka_partition").alias("a_partition"),
                    F.col("a.kafka_offset").alias("a_offset"),
                    F.col("b.kafka_partition").alias("b_partition"), F.col("b.kafka_offset").alias("b_offset"),
                    event_time("a.timestamp").alias("a_time"), event_time("b.timestamp").alias("b_time"))


MATCH_FOLLOWED_BY_ANY_SQL = """
WITH a AS (SELECT * FROM page_access WHERE user_id IS NOT NULL AND page_category = 'product'),
b AS (SELECT * FROM page_access WHERE user_id IS NOT NULL AND page_category = 'cart')
SELECT a.user_id, a.kafka_partition AS a_partition, a.kafka_offset AS a_offset, b.kafka_partition AS b_partition,
       b.kafka_offset AS b_offset, epoch_ms(a.timestamp) AS a_time, epoch_ms(b.timestamp) AS b_time
FROM a JOIN b ON a.user_id = b.user_id
 AND (b.timestamp, b.kafka_partition, b.kafka_offset) > (a.timestamp, a.kafka_partition, a.kafka_offset)
 AND b.timestamp - a.timestamp < 600000
"""


def match_timeouts_pages(spark: SparkSession, data_dir: str, within_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Cart views not followed by a checkout view within 30 minutes, stamped at the deadline."""
    d = match_timeouts(_user_pages(spark, data_dir), ["user_id"], PAGE_ORDER, "timestamp",
                       _category("cart"), _category("checkout"), within_ms, chunk=_hour())
    return d.select("user_id", "kafka_partition", "kafka_offset", event_time("timestamp").alias("cart_time"),
                    event_time(F.col("timestamp") + within_ms).alias("timeout_time"))


MATCH_TIMEOUTS_SQL = """
WITH a AS (SELECT * FROM page_access WHERE user_id IS NOT NULL AND page_category = 'cart'),
b AS (SELECT * FROM page_access WHERE user_id IS NOT NULL AND page_category = 'checkout')
SELECT user_id, kafka_partition, kafka_offset, epoch_ms(timestamp) AS cart_time,
       epoch_ms(timestamp + 1800000) AS timeout_time
FROM a WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.user_id = a.user_id
   AND (b.timestamp, b.kafka_partition, b.kafka_offset) > (a.timestamp, a.kafka_partition, a.kafka_offset)
   AND b.timestamp - a.timestamp < 1800000)
"""


def visitors_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct page visitor and whether they ever made a payment (EXISTS / NOT EXISTS)."""
    visitors = read_table(spark, data_dir, "page_access").select("user_id").dropna().distinct()
    payers = read_table(spark, data_dir, "txn_events").select("user_id").dropna().distinct()
    paid = semi_join(visitors, payers, ["user_id"]).withColumn("paid", F.lit(True))
    unpaid = semi_join(visitors, payers, ["user_id"], negate=True).withColumn("paid", F.lit(False))
    return paid.unionByName(unpaid)


VISITORS_WITHOUT_PAYMENT_SQL = """
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM txn_events WHERE user_id IS NOT NULL) AS paid
FROM page_access WHERE user_id IS NOT NULL
"""


# ------------------------------------------------------------------ payments

def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with exact duplicate rows counted once and null amounts dropped.

    Rows that share a transaction id are copies, so one row per id is kept;
    the shuffle is keyed on the id alone.
    """
    return distinct_payments(read_table(spark, data_dir, "txn_events"))


def distinct_payments(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("amount").isNotNull()).dropDuplicates(["transaction_id"])


def match_repeated(spark: SparkSession, data_dir: str, small: float = 10.0, times: int = 3,
                   within_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Greedy runs of ``times`` or more small payments within 5 minutes of their first."""
    smalls = _payments(spark, data_dir).filter(F.col("amount") < small)
    d = with_following_within(smalls, ["user_id"], "timestamp", ["transaction_id"], within_ms, [], "__run")
    return (d.withColumn("n", F.size("__run").cast("bigint")).filter(F.col("n") >= times)
            .select("user_id", F.col("transaction_id").alias("start_transaction_id"), "n",
                    F.transform("__run", lambda x: x["transaction_id"]).alias("transaction_ids")))


MATCH_REPEATED_SQL = """
WITH s AS (SELECT DISTINCT * FROM txn_events WHERE amount IS NOT NULL AND amount < 10),
runs AS (
  SELECT a.user_id, a.transaction_id AS start_transaction_id, count(*) AS n,
         list(b.transaction_id ORDER BY b.timestamp, b.transaction_id) AS transaction_ids
  FROM s a JOIN s b ON a.user_id = b.user_id
   AND (b.timestamp, b.transaction_id) >= (a.timestamp, a.transaction_id)
   AND b.timestamp - a.timestamp < 300000
  GROUP BY ALL
)
SELECT * FROM runs WHERE n >= 3
"""


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small payments followed by a large one within 5 minutes (FRAUD), or timed out (SUSPICIOUS)."""
    return fraud_candidates(_payments(spark, data_dir))


def fraud_candidates(pays: DataFrame, small: float = 10.0, large: float = 5000.0, times: int = 3,
                     within_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """One row per small payment: the start of a fraud, or of a pattern that times out.

    Every small payment S starts a candidate. L is the first large payment
    after S. With L inside the bound and at least ``times`` small payments
    from S up to L, it is fraud listing those payments and L; otherwise the
    candidate times out at S + 5 min with the sum of its small payments.
    """
    is_large = F.col("amount") > large
    d = with_first_later(pays, ["user_id"], TXN_ORDER, is_large, ["timestamp", "transaction_id", "amount"], "__L",
                         chunk=_hour())
    smalls = d.filter(F.col("amount") < small)
    d = with_following_within(smalls, ["user_id"], "timestamp", ["transaction_id"], within_ms, ["amount"], "__run")
    large_key = F.struct(F.col("__L.timestamp"), F.col("__L.transaction_id"))
    before_large = F.filter("__run", lambda x: F.struct(x["timestamp"], x["transaction_id"]) < large_key)
    d = d.withColumn("__before", before_large)
    fraud = (F.col("__L").isNotNull() & (F.col("__L.timestamp") - F.col("timestamp") < within_ms)
             & (F.size("__before") >= times))
    ids = F.transform
    return d.select(
        "user_id", F.col("transaction_id").alias("start_transaction_id"),
        F.when(fraud, "FRAUD").otherwise("SUSPICIOUS").alias("kind"),
        F.when(fraud, "HIGH").otherwise("MEDIUM").alias("risk"),
        F.when(fraud, event_time("__L.timestamp")).otherwise(event_time(F.col("timestamp") + within_ms))
        .alias("detect_time"),
        F.when(fraud, F.col("__L.amount"))
        .otherwise(F.aggregate("__run", F.lit(0.0), lambda acc, x: acc + x["amount"])).alias("amount"),
        F.when(fraud, F.concat(ids("__before", lambda x: x["transaction_id"]), F.array(F.col("__L.transaction_id"))))
        .otherwise(ids("__run", lambda x: x["transaction_id"])).alias("transaction_ids"))


FRAUD_PATTERNS_SQL = """
WITH p AS (SELECT DISTINCT * FROM txn_events WHERE amount IS NOT NULL),
s AS (SELECT * FROM p WHERE amount < 10),
l AS (SELECT * FROM p WHERE amount > 5000),
firstl AS (
  SELECT s.user_id, s.transaction_id, s.timestamp,
         arg_min(struct_pack(t := l.timestamp, id := l.transaction_id, amount := l.amount),
                 struct_pack(t := l.timestamp, id := l.transaction_id)) AS nl
  FROM s LEFT JOIN l ON l.user_id = s.user_id AND (l.timestamp, l.transaction_id) > (s.timestamp, s.transaction_id)
  GROUP BY ALL
),
before_l AS (
  SELECT f.user_id, f.transaction_id, count(*) AS n,
         list(b.transaction_id ORDER BY b.timestamp, b.transaction_id) AS ids
  FROM firstl f JOIN s b ON b.user_id = f.user_id
   AND (b.timestamp, b.transaction_id) >= (f.timestamp, f.transaction_id)
   AND (b.timestamp, b.transaction_id) < (f.nl.t, f.nl.id)
  WHERE f.nl.t IS NOT NULL
  GROUP BY ALL
),
within5 AS (
  SELECT f.user_id, f.transaction_id, sum(b.amount) AS total,
         list(b.transaction_id ORDER BY b.timestamp, b.transaction_id) AS ids
  FROM firstl f JOIN s b ON b.user_id = f.user_id
   AND (b.timestamp, b.transaction_id) >= (f.timestamp, f.transaction_id)
   AND b.timestamp < f.timestamp + 300000
  GROUP BY ALL
)
SELECT f.user_id, f.transaction_id AS start_transaction_id,
       CASE WHEN is_fraud THEN 'FRAUD' ELSE 'SUSPICIOUS' END AS kind,
       CASE WHEN is_fraud THEN 'HIGH' ELSE 'MEDIUM' END AS risk,
       CASE WHEN is_fraud THEN epoch_ms(f.nl.t) ELSE epoch_ms(f.timestamp + 300000) END AS detect_time,
       CASE WHEN is_fraud THEN f.nl.amount ELSE w.total END AS amount,
       CASE WHEN is_fraud THEN list_append(bl.ids, f.nl.id) ELSE w.ids END AS transaction_ids
FROM (SELECT *, (nl.t IS NOT NULL AND nl.t - timestamp < 300000) AS in_time FROM firstl) f
LEFT JOIN before_l bl ON bl.user_id = f.user_id AND bl.transaction_id = f.transaction_id
JOIN within5 w ON w.user_id = f.user_id AND w.transaction_id = f.transaction_id,
LATERAL (SELECT f.in_time AND coalesce(bl.n, 0) >= 3 AS is_fraud)
"""


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose score from amount, gap and city is 50 or more, with their risk level."""
    return risky_payments(_payments(spark, data_dir)).select("transaction_id", "user_id", "score", "level")


def risky_payments(pays: DataFrame) -> DataFrame:
    """Score payments 0..100 from amount against the running mean, the gap and a new city.

    Per user, in (time, id) order: the count and mean so far (this payment
    included), the time since the previous payment and whether the city is
    new. All four are computed per user and hour with the chunked running
    scans, so a user with a large share of the payments spreads over tasks.
    """
    pays = pays.withColumn("__city", F.coalesce("city", F.lit("unknown")))
    hour = F.floor(F.col("timestamp") / HOUR_MS)
    d = running_totals_and_previous(pays, ["user_id"], TXN_ORDER, hour,
                                    {"__n": F.lit(1).cast("bigint"), "__sum": F.col("amount")},
                                    ["timestamp"], "__prev_")
    d = first_in_group(d, ["user_id", "__city"], TXN_ORDER, "__new_city")
    d = (d.withColumn("__mean", F.col("__sum") / F.col("__n"))
         .withColumn("__gap", F.col("timestamp") - F.col("__prev_timestamp")))
    a = F.when(F.col("__n") > 1, F.least(F.lit(40.0), 20.0 * (F.col("amount") / F.greatest("__mean", F.lit(1.0)) - 1)))\
        .otherwise(0.0)
    b = F.when(F.col("__gap") < 60000, 30.0).when(F.col("__gap") < 300000, 15.0).otherwise(0.0)
    c = F.when((F.col("__n") > 3) & F.col("__new_city"), 30.0).otherwise(0.0)
    score = F.least(F.greatest(a + b + c, F.lit(0.0)), F.lit(100.0))
    return (d.withColumn("score", score).filter(F.col("score") >= 50)
            .select("transaction_id", "user_id", "score", "amount", "timestamp",
                    F.when(F.col("score") >= 80, "HIGH").otherwise("MEDIUM").alias("level")))


RISK_SCORES_SQL = """
WITH p AS (SELECT DISTINCT * FROM txn_events WHERE amount IS NOT NULL),
d AS (
  SELECT *, row_number() OVER w AS n,
         avg(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean,
         timestamp - lag(timestamp) OVER w AS gap,
         row_number() OVER (PARTITION BY user_id, coalesce(city, 'unknown') ORDER BY timestamp, transaction_id) = 1 AS new_city
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
),
s AS (
  SELECT transaction_id, user_id,
         least(greatest(
           (CASE WHEN n > 1 THEN least(40.0, 20.0 * (amount / greatest(mean, 1.0) - 1)) ELSE 0.0 END)
           + (CASE WHEN gap < 60000 THEN 30.0 WHEN gap < 300000 THEN 15.0 ELSE 0.0 END)
           + (CASE WHEN n > 3 AND new_city THEN 30.0 ELSE 0.0 END), 0.0), 100.0) AS score
  FROM d
)
SELECT transaction_id, user_id, score, CASE WHEN score >= 80 THEN 'HIGH' ELSE 'MEDIUM' END AS level
FROM s WHERE score >= 50
"""


def count_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every third payment of a user emits the sum of its last four amounts."""
    pays = read_table(spark, data_dir, "txn_events").filter(F.col("amount").isNotNull())
    return count_window(pays, ["user_id"], TXN_ORDER, "amount", 4, 3, chunk=F.floor(F.col("timestamp") / HOUR_MS))


COUNT_WINDOW_SUMS_SQL = """
WITH d AS (
  SELECT user_id, row_number() OVER w AS row_number,
         sum(amount) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS amount_sum
  FROM txn_events WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
)
SELECT * FROM d WHERE row_number % 3 = 0
"""


def top_spenders_daily(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top 5 users by total payment amount per UTC day."""
    totals = (_payments(spark, data_dir).groupBy(F.to_date(event_time("timestamp")).alias("day"), "user_id")
              .agg(F.sum("amount").alias("amount")))
    w = Window.partitionBy("day").orderBy(F.col("amount").desc(), F.col("user_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("day", "rank", "user_id", "amount"))


TOP_SPENDERS_DAILY_SQL = """
WITH t AS (
  SELECT CAST(epoch_ms(timestamp) AS DATE) AS day, user_id, sum(amount) AS amount
  FROM (SELECT DISTINCT * FROM txn_events) WHERE amount IS NOT NULL GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY amount DESC, user_id) AS rank FROM t)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, amount FROM r WHERE rank <= 5
"""


def tumbling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type and 1-hour window: count, total amount and distinct users."""
    d = read_table(spark, data_dir, "txn_events").withColumn("event_time", event_time("timestamp"))
    return tumbling(d, ["transaction_type"], "event_time", "1 hour", [
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"),
        distinct_count(d, "user_id").alias("users")]).select(
        "transaction_type", "window_start", "window_end", "txns", "amount", "users")


TUMBLING_WINDOW_STATS_SQL = """
SELECT transaction_type, epoch_ms(timestamp - timestamp % 3600000) AS window_start,
       epoch_ms(timestamp - timestamp % 3600000 + 3600000) AS window_end,
       count(*) AS txns, sum(amount) AS amount, count(DISTINCT user_id) AS users
FROM txn_events GROUP BY ALL
"""
