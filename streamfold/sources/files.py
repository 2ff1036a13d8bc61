"""Files: line-oriented text, typed CSV, delimited lines and watched folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.metrics import DECIMAL_TEXT

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Null is written as nothing and empty text as two quotes. The reader compares values with its null value after
#: unquoting, so that must be one which no text has.
CSV_WRITE = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}
CSV_READ = CSV_OPTIONS | {"nullValue": "\x00", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_lines(df: DataFrame, text: str, path: str) -> None:
    """Write one text record per row (UTF-8, LF terminated)."""
    df.select(F.col(text).alias("value")).write.mode("error").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files; LF, CRLF and CR all end a line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; fields with commas or quotes are quoted, quotes doubled, null as empty."""
    df.write.mode("error").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, time_ms: str | None = None,
             time_out: str = "event_time") -> DataFrame:
    """CSV read with a declared schema; an empty unquoted field is null."""
    df = spark.read.options(**CSV_READ).schema(schema).csv(path)
    if time_ms:
        df = df.withColumn(time_out, F.timestamp_millis(time_ms))
    return df


def parse_delimited(lines: DataFrame, line: str, sep: str, names_types: list[tuple[str, str]]) -> DataFrame:
    """Typed rows from delimited lines; lines with the wrong field count or a bad field are dropped.

    A field whose declared type is numeric must read as a finite number of
    that type.
    """
    parts = F.split(F.col(line), sep, -1)
    d = lines.select(parts.alias("__f"))
    cols: list[Column] = []
    ok = F.size("__f") == len(names_types)
    for i, (name, kind) in enumerate(names_types):
        raw = F.get(F.col("__f"), i)
        if kind == "string":
            value = raw
        else:
            value = F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast(kind))
            good = value.isNotNull()
            if kind in ("double", "float"):
                good = good & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
            ok = ok & good
        cols.append(value.alias(name))
    return d.filter(F.coalesce(ok, F.lit(False))).select(*cols)


def watch_files(spark: SparkSession, path: str, schema: str, once: bool = True,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files: one batch pass, or a stream of each newly added file.

    A file is read once; a file rewritten in place under the same name is
    not read again by the stream.
    """
    if once:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_routes(df: DataFrame, route: str, path: str, fmt: str = "parquet") -> None:
    """Write every route of ``df`` to its own output, ``<path>/<route>=<value>``, in one pass.

    Rows with a null route land in the table format's null partition.
    """
    df.write.mode("errorifexists").partitionBy(route).format(fmt).save(path)


def read_routes(spark: SparkSession, path: str, like: DataFrame, route: str,
                routes: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read outputs written by ``write_routes`` back with the columns and types of ``like``.

    ``routes`` limits the read to those outputs; the filter on the route
    column prunes the other folders before any file is opened.
    """
    df = spark.read.schema(like.schema).format(fmt).load(path)
    if routes is not None:
        df = df.filter(F.col(route).isin(*routes))
    return df.select(*like.columns)
