"""Input table schemas, and batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.sources import files

ALL_FILES = 2**31 - 1

SCHEMAS = {
    "queue_messages": "message_id bigint, publish_ts timestamp, ordering_key string, payload string",
    "queue_deliveries": """
        delivery_id bigint, arrival_ts timestamp, message_id bigint, publish_ts timestamp, payload string""",
    "lookup_uploads": "upload_id bigint, object_name string, uploaded_ts timestamp, notified_ts timestamp",
    "lookup_lines": "upload_id bigint, line_no bigint, line_text string",
    "user_accounts": """
        account_id bigint, user_id string, first_name string, last_name string, email string, phone string,
        member_no string, card_token string, birth_date date, balance decimal(12,2),
        address struct<street: string, town: string, postcode: string>, remarks string, erase_requested boolean""",
    "service_replies": "reply_id bigint, cache_key string, fetched_ts timestamp, status int, body string",
    "known_names": "name string, kind string",
    "support_notes": """
        note_id bigint, created_ts timestamp, user_id string, channel string, body string,
        name_spans array<struct<start_pos: int, end_pos: int>>""",
    "customer_letters": """
        letter_id bigint, created_ts timestamp, body string,
        marks array<struct<info_type: string, start_pos: int, end_pos: int>>""",
    "protected_notes": "archive_id bigint, created_ts timestamp, channel string, body string",
    "birth_names": "state_code string, gender string, birth_year int, name string, number bigint",
    "forum_questions": "question_id bigint, created_ts timestamp, title string, body string, tags array<string>",
    "model_calls": """
        call_id bigint, run_id bigint, question_id bigint, model_name string, start_s double, end_s double,
        status string, prompt_tokens int, output_tokens int, response string""",
    "saved_query_log": """
        change_id bigint, changed_ts timestamp, query_id string, change_type string, project_name string,
        region_name string, display_name string, labels map<string,string>, sql_text string, author string,
        commit_message string""",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly arriving files of the table ``<data_dir>/<name>.parquet``."""
    return stream_files(
        spark,
        f"{data_dir}/{name}.parquet",
        SCHEMAS[name],
        files_per_batch=files_per_batch,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder or a single file as a streaming DataFrame.

    By default a micro-batch reads up to eight files per core, so a large backlog is processed and
    checkpointed incrementally while keeping the cluster busy.
    """
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert the file path to a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    max_files = files_per_batch or 8 * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .load(path)
    )


def stream_notifications(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream stored notifications, reading all available files per micro-batch to avoid lagging behind messages."""
    return stream_files(
        spark, path, SCHEMAS["lookup_uploads"], file_format, files_per_batch=ALL_FILES
    )


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one notification per new file, for storage without event notifications. Reads only file metadata."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    new_files_df = spark.readStream.format("binaryFile").schema(schema).load(folder)
    return new_files_df.select(
        F.xxhash64("path").alias("upload_id"),
        F.substring_index("path", "/", -1).alias("object_name"),
        F.col("modificationTime").alias("uploaded_ts"),
        F.col("modificationTime").alias("notified_ts"),
    )


def messages_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map batch or streaming records from a single Kafka topic to the ``queue_messages`` schema."""
    return kafka_df.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("publish_ts"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Read a Kafka topic as a stream of queue messages. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return messages_from_kafka(
        spark.readStream.format("kafka").options(**options).load()
    )


def read_location(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table's current data. ``location`` is a path if it contains a slash, otherwise a catalog table name."""
    if "/" in location:
        return spark.read.format(file_format).load(location)
    spark.catalog.refreshTable(location)
    return spark.table(location)


def append_to_location(
    df: DataFrame, location: str, file_format: str = "parquet"
) -> None:
    """Append to a table, creating it if needed. ``location`` is interpreted as in :func:`read_location`."""
    writer = df.write.format(file_format).mode("append")
    if "/" in location:
        writer.save(location)
    else:
        writer.saveAsTable(location)
