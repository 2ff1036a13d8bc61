"""Named input tables and their declared schemas.

Every job reads its inputs from a data folder holding one Parquet table per
name (``<folder>/<name>.parquet``). Streams read the same tables with the
declared schemas below, as a topic consumer would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KAFKA_COLUMNS = "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP"

SCHEMAS = {
    "page_access": (
        "event_id STRING, user_id STRING, page_url STRING, page_title STRING, "
        "page_category STRING, channel STRING, stay_duration BIGINT, timestamp BIGINT, "
        f"device_type STRING, region STRING, {KAFKA_COLUMNS}"),
    "order_messages": f"{KAFKA_COLUMNS}, message_key STRING, value STRING",
    "server_metrics": (
        "metric_name STRING, value DOUBLE, host STRING, application STRING, "
        f"timestamp BIGINT, tags STRING, {KAFKA_COLUMNS}"),
    "txn_events": (
        "transaction_id STRING, user_id STRING, amount DOUBLE, transaction_type STRING, "
        "source_account STRING, target_account STRING, ip_address STRING, city STRING, "
        "timestamp BIGINT, device_fingerprint STRING"),
    "app_logs": (
        "log_id STRING, level STRING, message STRING, service_name STRING, "
        "class_name STRING, thread_name STRING, exception STRING, timestamp BIGINT, "
        "host STRING, trace_id STRING"),
    "order_changes": (
        "order_id BIGINT, order_date TIMESTAMP, customer_name STRING, product_name STRING, "
        "price DECIMAL(10,2), order_status STRING, op STRING, source_ts TIMESTAMP, seq BIGINT"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one named table."""
    return spark.read.parquet(table_path(data_dir, name))


def save_table(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` (replacing it) and return the table read back.

    Writing the same rows again leaves the table as it was, so a retried
    job does not duplicate its output.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one named table with its declared schema (columns not declared are not read)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one named table with its declared schema, or else the schema of its files.

    A table stored as a folder of files streams file by file. A table stored
    as a single file is streamed from its folder with a file-name filter,
    since a file stream source needs a folder.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS.get(name) or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch frame over all cores before CPU-heavy row work, only when its scan is narrower.

    A large input already arrives in many splits and is returned as it is;
    a table stored as one file or row group would otherwise be decoded by a
    single task. Streaming frames are returned as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
