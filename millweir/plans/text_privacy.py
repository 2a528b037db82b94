"""Jobs that detect PII in text and replace it with tokens."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.times import DAY, utc_date
from millweir.functions.tokens import DEFAULT_SURROGATE, mask_tokens
from millweir.operators import context_types, findings
from millweir.operators.findings import (
    EMAIL_ADDRESS,
    PERSON_NAME,
    FindingType,
    count_of_type,
)
from millweir.operators.messages import validate_messages, dead_letters
from millweir.operators.name_detector import NameDetector
from millweir.operators.protection import Tokenizer
from millweir.plans import settings
from millweir.plans.inputs import load_default_finding_types
from millweir.sources.datasets import read_table, stream_table
from millweir.sources.scratch import resolve_output_folder, write_table
from millweir.sources.tables import BatchTable
from millweir.streaming.landing import start_ingestion
from millweir.streaming.runner import JobFolders

DOCUMENT_TYPES = (
    EMAIL_ADDRESS,
    findings.PHONE_NUMBER,
    findings.IP_ADDRESS,
    findings.LONG_NUMBER,
)
PROFILED_TABLES = ("user_accounts", "forum_questions", "support_notes")


def _read_notes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "support_notes")
        .select("note_id", "body", *columns)
        .distinct()
    )


def _deidentify(
    df: DataFrame,
    text_col: str,
    finding_types: Sequence[FindingType],
    surrogate: str = DEFAULT_SURROGATE,
) -> DataFrame:
    """Replace ``text_col`` with a de-identified ``protected_<text_col>`` column and add each row's finding count."""
    tokenizer = Tokenizer(settings.get_token_keys(df.sparkSession), surrogate)
    deidentified_df = tokenizer.deidentify(
        df, text_col, finding_types
    ).withColumnRenamed(text_col, f"protected_{text_col}")
    return deidentified_df.withColumn("findings", F.array_size("findings"))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every email address and dictionary name in the support notes, with its position and matched text."""
    return findings.list_findings(
        _read_notes(spark, data_dir),
        "body",
        load_default_finding_types(spark, data_dir),
    )


def pii_findings_custom_types(
    spark: SparkSession,
    data_dir: str,
    finding_types: Sequence[FindingType] = DOCUMENT_TYPES,
) -> DataFrame:
    """List the findings of the given types in the documents. Earlier types take priority when matches overlap."""
    return findings.list_findings(
        read_table(spark, data_dir, "documents"), "text", finding_types
    )


def pii_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate names and emails left as plaintext in the protected archive, without returning the matched text."""
    archive = read_table(spark, data_dir, "protected_notes")
    masked_df = archive.select("archive_id", mask_tokens(F.col("body")).alias("body"))
    return findings.list_findings(
        masked_df,
        "body",
        load_default_finding_types(spark, data_dir),
        include_quote=False,
    )


def pii_column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Count, per string column of the given tables, the values that contain emails or names and need protection."""

    def unpivot_string_columns(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        # Add an all-null row so that an empty table's columns still appear in the report.
        padded_df = df.select(string_columns).unionByName(
            spark.range(1, numPartitions=1).select(), allowMissingColumns=True
        )
        return padded_df.unpivot([], string_columns, "column_name", "value").withColumn(
            "table_name", F.lit(table_name)
        )

    values = reduce(DataFrame.unionByName, map(unpivot_string_columns, tables))
    inspected_df = findings.with_findings(
        values, "value", load_default_finding_types(spark, data_dir)
    )
    return inspected_df.groupBy("table_name", "column_name").agg(
        F.count("value").alias("value_count"),
        F.count_if(count_of_type("findings", EMAIL_ADDRESS.name) > 0).alias(
            "with_email"
        ),
        F.count_if(count_of_type("findings", PERSON_NAME) > 0).alias("with_name"),
        F.sum(F.array_size("findings")).alias("findings"),
    )


def pii_detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the dictionary and keyword name detectors against the hand-labeled notes to measure what each misses.

    A name counts as ``correct`` only if the detected span exactly matches the labeled span.
    """
    labeled_notes = _read_notes(spark, data_dir, "name_spans").dropna()
    detectors = {
        "name list": load_default_finding_types(spark, data_dir),
        "cues": [EMAIL_ADDRESS, context_types.NAME_AFTER_KEYWORD],
    }

    def score_detector(detector_name: str) -> DataFrame:
        scores = findings.score_findings(
            labeled_notes, "body", detectors[detector_name], PERSON_NAME, "name_spans"
        )
        return scores.select(F.lit(detector_name).alias("detector"), "*")

    return reduce(DataFrame.unionByName, map(score_detector, detectors))


def pii_context_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the context rules against the hand-labeled letters, per type, using exact span matching."""
    letters = (
        read_table(spark, data_dir, "customer_letters")
        .select("letter_id", "body", "marks")
        .dropna()
        .distinct()
    )
    return findings.score_by_type(letters, "body", context_types.ALL_TYPES, "marks")


def deidentify_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the support notes with emails and dictionary names replaced by reversible tokens."""
    protected_df = _deidentify(
        _read_notes(spark, data_dir),
        "body",
        load_default_finding_types(spark, data_dir),
    )
    return write_table(
        protected_df, resolve_output_folder(spark, output, "protected_notes")
    )


def deidentify_by_context(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the support notes with PII detected from context and tokenized, without using a name dictionary.

    Rules find emails, street addresses, phone and card numbers, birth dates, and names after a
    greeting, title or sign-off. A detector trained on the hand-labeled notes finds the remaining names.
    ``info_types`` lists the types found in each note.
    """
    finding_types = [
        *context_types.ALL_TYPES,
        NameDetector.train(
            _read_notes(spark, data_dir, "name_spans"), "body", "name_spans"
        ),
    ]
    deidentified_df = Tokenizer(settings.get_token_keys(spark)).deidentify(
        _read_notes(spark, data_dir), "body", finding_types
    )
    protected_df = deidentified_df.select(
        "note_id",
        F.col("body").alias("protected_body"),
        F.array_size("findings").alias("findings"),
        F.sort_array(F.array_distinct("findings.info_type")).alias("info_types"),
    )
    return write_table(
        protected_df, resolve_output_folder(spark, output, "protected_notes")
    )


def deidentify_documents_emails(
    spark: SparkSession, data_dir: str, surrogate: str = "MAIL"
) -> DataFrame:
    """Tokenize only the email addresses in the documents, using the given surrogate."""
    return _deidentify(
        read_table(spark, data_dir, "documents"), "text", [EMAIL_ADDRESS], surrogate
    )


def deidentify_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated dead letters, de-identifying each payload as raw text whether or not it is valid JSON."""
    validated_df = validate_messages(
        read_table(spark, data_dir, "queue_messages"), "user_id"
    )
    rejected_df = (
        dead_letters(validated_df).select("message_id", "reason", "payload").distinct()
    )
    protected_df = _deidentify(
        rejected_df, "payload", load_default_finding_types(spark, data_dir)
    )
    return write_table(
        protected_df, resolve_output_folder(spark, output, "protected_dead_letters")
    )


def stream_deidentify_notes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """De-identify a stream of support notes, and append each exactly once to an archive."""
    folders = JobFolders.under(resolve_output_folder(spark, output, "note_archive"))
    tokenizer = Tokenizer(settings.get_token_keys(spark))
    finding_types = load_default_finding_types(spark, data_dir)

    def deidentify_notes(notes: DataFrame) -> DataFrame:
        return tokenizer.deidentify(notes, "body", finding_types).select(
            "note_id",
            "created_ts",
            utc_date("created_ts").alias("created_date"),
            F.col("body").alias("protected_body"),
            count_of_type("findings", EMAIL_ADDRESS.name).alias("emails"),
            count_of_type("findings", PERSON_NAME).alias("names"),
        )

    notes_stream = stream_table(spark, data_dir, "support_notes").select(
        "note_id", "created_ts", "body"
    )
    start_ingestion(
        notes_stream, "note_id", "created_ts", folders, deidentify_notes, period_s=DAY
    ).awaitTermination()
    schema = "note_id bigint, created_date date, protected_body string, emails int, names int"
    return BatchTable(folders.results).rows(spark, schema)
