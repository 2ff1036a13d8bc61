"""Repeated and nearly repeated lines across documents, by an exact set-similarity join.

Everything here is a DataFrame expression; no row passes through Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.work import saved

#: Buckets that word frequencies are counted in to order a line's words from rare to common.
FREQUENCY_BUCKETS = 1 << 16
#: Lines with more different words than this have 128 bits of parity instead of 64.
LONG_LINE = 48
#: Which text a line stands in, and where.
PLACE = ("id", "print", "line")


def _split_words(line: Column) -> Column:
    """Lower-case words of a line, with an empty one for each further space. Splitting on a pattern takes longer."""
    line = F.lower(line)
    for space in "\t\v\f\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.split(line, " ")


def _words(line: Column) -> Column:
    """The distinct lower-case words of a line, each as a 64-bit hash."""
    return F.array_remove(F.array_distinct(F.transform(_split_words(line), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _numbers(values: list[int]) -> Column:
    """A constant array of 64-bit numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _at(numbers: Column, place: Column) -> Column:
    """A number of a constant array. It is never null, and arrays without nulls sort faster."""
    return F.coalesce(F.get(numbers, place), F.lit(0).cast("bigint"))


def _frequency_levels(texts: DataFrame, sample_rows: int | None = None) -> Column:
    """One number per bucket of word hashes, for the highest byte: four times the binary logarithm of how often its words occur.

    Any order of words gives the same join result; this one makes the shared
    words that bring lines together rare ones. All words of all texts are counted,
    or those of about ``sample_rows`` texts if that is given.
    Its size doesn't depend on the data.
    """
    if sample_rows is not None:
        texts = texts.sample(min(1.0, sample_rows / max(1, texts.count())), seed=1)
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line"))
    words = lines.select(F.explode(_split_words(F.col("line"))).alias("word")).filter("word <> ''")
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(FREQUENCY_BUCKETS - 1).cast("int").alias("bucket")).count()
    levels = [1 << 56] * FREQUENCY_BUCKETS
    for row in counts.collect():
        levels[row["bucket"]] = min(127, 1 + int(4 * math.log2(1 + row["count"]))) << 56
    return _numbers(levels)


def _parity(words: Column, odd: bool = False) -> Column:
    """64 bits, each flipped by the words that hash to it; ``odd`` takes only the half of the words with bit 6 set."""
    bits = [1 << i for i in range(63)] + [-1 << 63]
    flips = _numbers([0] * 64 + bits if odd else bits * 2)
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda acc, w: acc.bitwiseXOR(F.get(flips, w.bitwiseAND(127))))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8,
                   min_words: int = 1, sample_rows: int | None = None) -> DataFrame:
    """Lines that resemble an earlier line, as ``(key, print, line, exact, class)``.

    Two lines are similar when their sets of lower-case words have a Jaccard
    similarity of ``similarity`` or more. Lines are ordered by ``key`` and line
    number (from 0); a line is returned when any earlier line is similar to it,
    and ``exact`` tells whether one has the same words. ``print`` is the
    xxhash64 of the text that the line stands in, for tables that repeat a key.
    Lines with the same words share a ``class``.

    Lines with equal word sets are first joined to one class. With its words
    ordered from rare to common, two similar sets share a word among the first
    few, so classes meet on those; sizes, the places of the shared word and a
    parity of each set rule out most others. The classes that are left
    are compared in full. Both joins only ask whether a match exists, so large
    groups of similar lines don't multiply.
    How rare a word is comes from all texts; with ``sample_rows``, from about so many. It sets the order alone.

    Lines with fewer than ``min_words`` different words are left alone; by default
    those without any word, so null and empty texts give no lines. Rows that repeat a key and its text count as one. A
    null key comes before all others. An empty table gives no rows.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    levels = _frequency_levels(texts, sample_rows)

    def coded(hashed: Column) -> Column:
        """The hash of a word behind its level, so that rare words sort first."""
        level = _at(levels, hashed.bitwiseAND(FREQUENCY_BUCKETS - 1))
        return level.bitwiseOR(hashed.bitwiseAND((1 << 56) - 1))

    split = texts.select("id", F.xxhash64("text").alias("print"), F.posexplode(F.split("text", "\n")).alias("line", "body"))
    words = F.transform(_words(F.col("body")), coded)
    sets = (split.select(*PLACE, words.alias("words"))
            .select(*PLACE, F.size("words").alias("size"), _parity(F.col("words")).alias("all"),
                    F.when(F.size("words") > LONG_LINE, _parity(F.col("words"), odd=True)).alias("odd"),
                    F.sort_array("words").alias("ordered")))
    first_words = (F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1).cast("int")
    lines = saved(sets.select(*PLACE, F.xxhash64("ordered").alias("class"), "size", "all", "odd",
                              F.transform(F.slice("ordered", F.lit(1), first_words),
                                          lambda w: w.bitwiseAND(0x7FFFFFFF).cast("int")).alias("prefix")), "lines")
    lines = lines.filter(F.col("size") >= min_words)  # before the write, this would compute all words twice
    same = ("size", "all", "odd", "prefix")  # equal within a class
    classes = saved(lines.groupBy("class").agg(F.min(F.struct(*PLACE)).alias("first"), (F.count(F.lit(1)) > 1).alias("again"),
                                               *[F.first(c).alias(c) for c in same]), "line-classes")

    def fit(a: str, b: str) -> Column:
        """The sizes of two sets allow them to be similar."""
        return (F.col(f"{a}.size") >= similarity * F.col(f"{b}.size") - 1e-9) & (F.col(f"{b}.size") >= similarity * F.col(f"{a}.size") - 1e-9)

    both = F.col("x.size") + F.col("y.size")
    least = F.ceil(both * (similarity / (1 + similarity)) - 1e-9)
    entries = classes.select("class", "size", "all", "odd", F.posexplode("prefix").alias("at", "word"))
    flipped, odd = (F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")) for c in ("all", "odd"))
    bits = F.coalesce(F.bit_count(flipped.bitwiseXOR(odd)) + F.bit_count(odd), F.bit_count(flipped))
    few_bits = bits <= F.col("x.size") * ((1 - similarity) / similarity) + 1e-9  # true of any similar set; rules out most at once
    may_match = ((bits <= both - 2 * least)
                 & (F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at")) >= least))
    met = saved(entries.alias("x").join(entries.alias("y"), (F.col("x.word") == F.col("y.word")) & few_bits & (F.col("x.class") != F.col("y.class"))
                                        & fit("x", "y") & may_match, "left_semi").select("class", "word"), "met-words")

    wanted = (classes.select("class", "first").join(met.groupBy("class").agg(F.collect_set("word").alias("met")), "class")
              .groupBy(F.col("first.id").alias("own"), F.col("first.print").alias("own_print"))
              .agg(F.collect_list(F.struct("class", "first", "met")).alias("wanted")))
    same_text = F.col("id").eqNullSafe(F.col("own")) & (F.xxhash64("text") == F.col("own_print"))
    full = saved(texts.join(wanted, same_text).select("wanted", F.split("text", "\n").alias("bodies"))
            .select(F.inline(F.transform("wanted", lambda w: F.struct(w["class"], w["first"], w["met"], F.get(F.col("bodies"), w["first"]["line"]).alias("body")))))
            .select("class", "first", "met", _words(F.col("body")).alias("words"))
            .withColumn("size", F.size("words")), "met-lines")
    probes = full.select("class", "first", "words", "size", F.explode("met").alias("word"))
    shared = F.size(F.array_intersect("x.words", "y.words"))
    other = F.col("x.class") != F.col("y.class")  # follows from the order, but lets both sides share one shuffle
    later = (probes.alias("x").join(probes.alias("y"), (F.col("x.word") == F.col("y.word")) & (F.col("x.first") > F.col("y.first"))
                                    & other & fit("x", "y") & (shared >= least), "left_semi")
             .select("class").distinct().withColumn("similar", F.lit(True)))

    found = saved(classes.select("class", "first", "again").join(later, "class", "left").filter(F.col("again") | F.col("similar"))
                  .select("class", "first", "similar"), "repeated-classes")
    marked = lines.select(*PLACE, "class").join(found, "class").withColumn("exact", F.struct(*PLACE) > F.col("first"))
    return (marked.filter(F.col("exact") | F.col("similar"))
            .select(F.col("id").alias(key), "print", "line", "exact", "class").distinct())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8,
                        min_words: int = 1) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` finds taken out of ``text``.

    Every row and every other column stays; a text of which no line is left
    becomes empty, and a null text stays null.
    """
    gone = (repeated_lines(docs, key, text, similarity, min_words).groupBy(key, "print")
            .agg(F.collect_set("line").alias("__gone")).withColumnsRenamed({key: "__id", "print": "__print"}))
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    joined = docs.join(gone, docs[key].eqNullSafe(gone["__id"]) & (F.xxhash64(docs[text]) == gone["__print"]), "left")
    return joined.select(*[F.when(F.col("__gone").isNull(), docs[c])
                           .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).alias(c)
                           if c == text else docs[c] for c in docs.columns])
