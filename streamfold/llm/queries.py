"""The text operators applied to whole tables: each job takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.chat import format_chats, message_records, parse, unescape
from streamfold.llm.decontamination import benchmark_matches
from streamfold.llm.exact import exact_duplicates
from streamfold.llm.html import extract_main_text
from streamfold.llm.language_model import language_scores
from streamfold.llm.lines import repeated_lines
from streamfold.llm.mixing import mix_sources
from streamfold.llm.quality import fit_likeness, quality_rules
from streamfold.llm.simhash import near_duplicates
from streamfold.llm.substrings import remove_repeats
from streamfold.llm.toxicity import fit_toxicity, score_toxicity
from streamfold.llm.work import fold_of
from streamfold.sources.tables import read_table

#: Source weights of the mix, its size over that of all documents, and the most copies of one document.
MIX_WEIGHTS, MIX_BUDGET, MIX_MOST = (5, 2, 1), 1.5, 2.0


def n_words(text: str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix at 150% of the corpus takes from each document, with sources weighted 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", n_words("text").alias("size"))
    return mix_sources(sized, MIX_WEIGHTS, MIX_BUDGET, MIX_MOST).drop("copies")


def exact_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the group of equal texts that it belongs to and the row that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four folds out of five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(fold_of("doc_id") != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), out="score")
    return scored.select("doc_id", (fold_of("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document over 3-word shingles and its group at 2 or fewer differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, max_bits=2)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation of a turn table and return digests of what reads back from the formatted text."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
                read = parse(formatted)
                loss = "".join(unescape(formatted[a:b]) for a, b in spans)
                rows.append((conv_id, len(read), _sha256("".join(f"{role}\n{text}\n" for role, text in read)),
                             len(loss), _sha256(loss), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    chats = format_chats(message_records(turns)).select("conv_id", "formatted", "loss_spans")
    return chats.mapInPandas(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                      "loss_sha256 string, formatted_chars bigint")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a context-tree model and under a word-count baseline.

    Both learn from the documents of four folds out of five.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold_of("doc_id") == 1).alias("held_out"))
    return language_scores(docs, "held_out")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page and its length."""
    return (extract_main_text(read_table(spark, data_dir, "pages"), out="text")
            .withColumn("n_chars", F.length("text").cast("bigint")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item with at most one edit per 20 characters."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of a document that resembles an earlier one at a word similarity of 0.8 or more."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that start anywhere else in the corpus."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of each document, and whether it passes them and reads like those that ``labels`` calls good."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules(docs, fit_likeness(docs, read_table(spark, data_dir, "labels")))
