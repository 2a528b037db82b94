"""Built-in corpus jobs: functions of ``(spark, data_dir)`` that process the ``documents`` table in a directory."""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.llm.decontamination import find_contamination
from millweir.llm.documents import read_corpus_table
from millweir.llm.jaccard import near_duplicate_groups
from millweir.llm.language_model import score_documents
from millweir.llm.licenses import scan_licenses
from millweir.llm.mixing import plan_mix, repeating_weights
from millweir.llm.pii import PiiModel, find_personal_data, redact
from millweir.llm.quality import assess_quality
from millweir.llm.repeats import cut_spans, remove_spans, repeated_spans
from millweir.llm.secret_candidates import find_candidates
from millweir.llm.secret_scanner import SecretScanner
from millweir.llm.token_store import write_token_store
from millweir.sources.scratch import resolve_output_folder

DEFAULT_SOURCE_WEIGHTS = repeating_weights(5, 2, 1)
EOS_TOKEN_ID = 2

# Maps the info types annotated in ``customer_letters`` to PII kinds.
INFO_TYPE_TO_KIND = {
    "EMAIL_ADDRESS": "email",
    "CREDIT_CARD_NUMBER": "card",
    "PHONE_NUMBER": "phone",
    "DATE_OF_BIRTH": "birth_date",
    "STREET_ADDRESS": "address",
}

logger = logging.getLogger(__name__)


def read_reference_sql(job_name: str) -> str:
    """Read a job's independent reference query in DuckDB SQL. Only available for jobs with a file in ``sql/``."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a corpus-sized data mix, using at most three epochs."""
    return plan_mix(read_corpus_table(spark, data_dir), DEFAULT_SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model trained on six sevenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_corpus_table(spark, data_dir), held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans that repeat at least 100 bytes of earlier text, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir)
    deduplicated = cut_spans(docs, repeated_spans(docs))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents after removing every span that repeats at least 100 bytes of earlier text."""
    docs = read_corpus_table(spark, data_dir)
    return remove_spans(docs, repeated_spans(docs))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license from its own notice or, if it has a ``path``, from the nearest license file."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def secret_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate credentials, including their plaintext values, for manual review.

    Label some of these rows with a boolean ``is_secret`` to create the ``judged_findings`` table.
    """
    return find_candidates(read_corpus_table(spark, data_dir))


def _train_scanner(spark: SparkSession, data_dir: str) -> SecretScanner:
    return SecretScanner.train(read_corpus_table(spark, data_dir, "judged_findings"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each candidate credential and classify it with a forest model trained on ``judged_findings``."""
    return _train_scanner(spark, data_dir).scan(read_corpus_table(spark, data_dir))


def without_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents after redacting every credential confirmed by the ``secrets`` job."""
    return _train_scanner(spark, data_dir).redact(read_corpus_table(spark, data_dir))


def load_labelled_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``customer_letters`` table as training data for :class:`~millweir.llm.pii.PiiModel`."""
    kind_map = F.create_map(
        *(F.lit(name) for pair in INFO_TYPE_TO_KIND.items() for name in pair)
    )
    labels = F.transform(
        "marks",
        lambda label: label.withField(
            "kind", F.try_element_at(kind_map, label["info_type"])
        ),
    )
    letters = read_corpus_table(spark, data_dir, "customer_letters")
    return letters.select(
        F.col("letter_id").alias("doc_id"),
        F.col("body").alias("text"),
        labels.alias("marks"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using the strict rules and a model trained on the labelled letters.

    The counts and ``base_sha256`` cover only rule-based spans. ``spans`` lists all spans as ``kind:start:end``.
    """

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col,
            lambda span: F.concat_ws(
                ":", span["kind"], span["start_pos"], span["end_pos"]
            ),
        )
        return F.array_join(formatted, ",")

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter("rule_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = find_personal_data(
        read_corpus_table(spark, data_dir),
        PiiModel.train(load_labelled_letters(spark, data_dir)),
    )
    counts = map(count_rule_spans, ("email", "ip", "card", "phone"))
    digest = F.sha2(format_spans("rule_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents after redacting all PII detected by the ``personal_data`` job."""
    return redact(
        read_corpus_table(spark, data_dir),
        PiiModel.train(load_labelled_letters(spark, data_dir)),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, what the line filters remove from it, and whether it is kept."""
    return assess_quality(read_corpus_table(spark, data_dir)).drop("clean_text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for passages from the ``benchmark`` table, reporting the matching items and positions."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back each one's offset, length and checksum."""
    return write_and_read_back(read_corpus_table(spark, data_dir), output)


def write_and_read_back(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write a token store, fetch every key through its index, and return the CRC-32 in place of the token ids.

    If ``output`` is omitted, the store is written to a new subdirectory of the shared directory. The path is logged.
    """
    spark = docs.sparkSession
    store = write_token_store(
        docs, resolve_output_folder(spark, output, "token_ids"), EOS_TOKEN_ID
    )
    logger.info("wrote %d token ids to %s", sum(store.shard_tokens), store.path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", checksum, "repeat"
    )
