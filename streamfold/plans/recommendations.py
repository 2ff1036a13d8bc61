"""Product pages to recommend to each visitor, from what visitors with shared interests viewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.joins import broadcast_if_small
from streamfold.session import scratch_dir
from streamfold.sources.tables import read_table, save_table


def shared_visitors(views: DataFrame, most_pages: int = 1000) -> DataFrame:
    """For each page and each other page, how many visitors viewed both: ``(page, other, shared)``.

    ``views`` holds each ``(user_id, page)`` once. Pairs are formed per visitor,
    so one with very many pages has their square; the pages of a visitor with
    over ``most_pages`` are dealt over several tasks, each of which holds them
    against all pages of the visitor. Counts are added up before they are shuffled.
    """
    busy = (views.groupBy("user_id").count().filter(F.col("count") > most_pages)
            .select("user_id", F.ceil(F.col("count") / most_pages).cast("int").alias("parts")))
    dealt = (views.join(broadcast_if_small(busy), "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1))))
    one = dealt.select("user_id", "page", F.pmod(F.xxhash64("page"), F.col("parts")).cast("int").alias("part"))
    other = dealt.select("user_id", F.col("page").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(other, ["user_id", "part"]).filter("page < other").groupBy("page", "other").agg(F.count(F.lit(1)).alias("shared"))
    both = F.array(F.struct("page", "other"), F.struct(F.col("other").alias("page"), F.col("page").alias("other")))
    return pairs.select("shared", F.inline(both)).select("page", "other", "shared")


def _first(rows: DataFrame, group: str, value: str, page: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the greatest value, numbered by ``rank``; ties go by page."""
    order = Window.partitionBy(group).orderBy(F.desc(value), page)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def recommend(views: DataFrame, neighbours: int = 10, pages: int = 5, most_pages: int = 1000) -> DataFrame:
    """The ``pages`` best unseen pages per visitor: ``(user_id, rank, page, score)``.

    A page has as neighbours the pages with which it shares most visitors. An
    unseen page scores the visitors it shares with each page viewed that has it as a neighbour.
    """
    spark = views.sparkSession
    views = save_table(spark, views.select("user_id", "page").distinct(), scratch_dir(spark, "page-visitors"))
    near = save_table(spark, _first(shared_visitors(views, most_pages), "page", "shared", "other", neighbours).drop("rank"),
                      scratch_dir(spark, "page-neighbours"))
    scores = (views.join(near, "page").groupBy("user_id", F.col("other").alias("page")).agg(F.sum("shared").alias("score"))
              .join(views, ["user_id", "page"], "left_anti"))
    return _first(scores, "user_id", "score", "page", pages).select("user_id", "rank", "page", "score")


def browse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five product pages for each visitor; a page's query string and fragment don't tell it apart."""
    seen = read_table(spark, data_dir, "page_access").filter("page_category = 'product' AND user_id IS NOT NULL AND page_url IS NOT NULL")
    return recommend(seen.select("user_id", F.split("page_url", "[?#]", 2)[0].alias("page")))


BROWSE_RECOMMENDATIONS_SQL = r"""
WITH v AS (
  SELECT DISTINCT user_id, regexp_extract(page_url, '^[^?#]*') AS page FROM page_access
  WHERE page_category = 'product' AND user_id IS NOT NULL AND page_url IS NOT NULL
),
s AS (SELECT a.page, b.page AS other, count(*) AS shared FROM v a JOIN v b ON a.user_id = b.user_id AND a.page <> b.page GROUP BY ALL),
n AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY page ORDER BY shared DESC, other) <= 10),
c AS (SELECT v.user_id, n.other AS page, CAST(sum(shared) AS BIGINT) AS score FROM v JOIN n ON n.page = v.page GROUP BY ALL),
r AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, page) AS INTEGER) AS rank, page, score
  FROM c WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = c.user_id AND v.page = c.page)
)
SELECT * FROM r WHERE rank <= 5
"""
