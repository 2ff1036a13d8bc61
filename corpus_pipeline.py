"""From raw documents to a training mix: five stages, each applied to all that the one before has kept.

``run(spark, data_dir)`` reads ``documents`` (with ``labels`` and ``benchmark``
beside it) and returns the mix. Every stage is written as Parquet and read
again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.decontamination import benchmark_matches
from streamfold.llm.lines import drop_repeated_lines
from streamfold.llm.mixing import mix_sources
from streamfold.llm.queries import MIX_BUDGET, MIX_MOST, MIX_WEIGHTS, n_words
from streamfold.llm.simhash import drop_near_duplicates
from streamfold.llm.toxicity import fit_toxicity, score_toxicity
from streamfold.llm.work import first_of_each, saved
from streamfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` finds more likely clean than toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, out="__toxicity").filter("__toxicity < 0.5").drop("__toxicity")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that resemble an earlier line; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints over 3 words differ in 2 bits or fewer."""
    return drop_near_duplicates(docs, words=3, max_bits=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    keyed = docs.withColumn("__print", F.xxhash64("text"))
    leaks = benchmark_matches(keyed, read_table(spark, data_dir, "benchmark"), key="__print")
    return keyed.join(leaks.select("__print").distinct(), "__print", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, numbered by ``copy`` from 1; a column of that name is replaced."""
    keyed = docs.withColumn("__print", F.xxhash64("doc_id", "text"))
    taken = mix_sources(keyed.select("__print", "source", n_words("text").alias("size")), MIX_WEIGHTS, MIX_BUDGET, MIX_MOST,
                        key="__print")
    copies = taken.groupBy("__print").agg(F.sum("copies").alias("__copies")).filter("__copies > 0")
    return (first_of_each(keyed.join(copies, "__print"), ["__print"])
            .select(*[c for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies"))).alias("copy")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
