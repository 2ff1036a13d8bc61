"""Work tables and column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.session import scratch_dir
from streamfold.sources.tables import save_table

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "[\\x20\\x09-\\x0D]+"


#: Whether a query's shuffle files are removed when it ends, and not at some later time.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a work table in the shared checkpoint folder and return it read back.

    All later steps read the table, so the shuffle files behind it leave the executors' disks at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return save_table(df.sparkSession, df, scratch_dir(df.sparkSession, name))
    finally:
        conf.set(CLEANUP, before)


def fold_of(key: str | Column, folds: int = 5) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds`` (a null key counts as empty text)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def first_of_each(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``; meant for keys that few rows share, as the others are equal."""
    return (df.withColumn("__nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)))
            .filter("__nth = 1").drop("__nth"))
