"""Tokenize and detokenize sensitive values in text, and operate on tokenized archives."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions import tokens
from millweir.functions.arrays import bind
from millweir.functions.spans import replace_spans, with_quotes
from millweir.functions.tokens import DEFAULT_SURROGATE, TokenKeys
from millweir.operators.findings import FindingType, with_findings
from millweir.operators.joins import lookup_join
from millweir.operators.layout import (
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.sources.scratch import materialize

ERASED = "[erased]"


@dataclass(frozen=True)
class Tokenizer:
    """Creates and decrypts tokens for one key pair and surrogate. No method triggers a shuffle."""

    keys: TokenKeys
    surrogate: str = DEFAULT_SURROGATE

    def tokenize(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Set each named column to the token for its entire value, preserving nulls."""
        columns = {name: self._token(value) for name, value in values.items()}
        return self.keys.attach(df, "_keys").withColumns(columns).drop("_keys")

    def deidentify(
        self,
        df: DataFrame,
        text_col: str,
        finding_types: Sequence[FindingType],
        issued: str | None = None,
    ) -> DataFrame:
        """Replace every finding in ``text_col`` with its token.

        Adds ``findings``, without the matched text. If ``issued`` is set, also adds an array column
        of that name containing the issued tokens.
        """
        plaintext = F.col(text_col)
        findings = F.col("findings")
        columns = {text_col: replace_spans(plaintext, findings, self._token)}
        if issued:
            columns[issued] = F.transform(
                F.array_distinct(with_quotes(plaintext, findings)["quote"]), self._token
            )
        return (
            self.keys.attach(with_findings(df, text_col, finding_types), "_keys")
            .withColumns(columns)
            .drop("_keys")
        )

    def reidentify(
        self, df: DataFrame, text_col: str, only: str | None = None
    ) -> DataFrame:
        """Restore the original values and add ``restored`` and ``failed`` counts of token markers.

        Tokens that are truncated, tampered with or encrypted with another key are left unchanged.
        If ``only`` names an array column, tokens outside that allowlist are also left unchanged.
        """

        def decrypt_token(marker: Column, payload: Column) -> Column:
            plaintext = tokens.decrypt_payload(payload, F.col("_keys"))
            return (
                F.when(F.array_contains(only, F.concat(marker, payload)), plaintext)
                if only
                else plaintext
            )

        with_keys_df = self.keys.attach(repartition_for_parallelism(df), "_keys")
        return _rewrite(
            with_keys_df, text_col, decrypt_token, self.surrogate, "restored"
        ).drop("_keys")

    def rotate(self, df: DataFrame, text_col: str, new_keys: TokenKeys) -> DataFrame:
        """Re-encrypt every token with ``new_keys`` and add ``rotated`` and ``failed`` counts of token markers.

        Plaintext exists only within a single expression and is never exposed as a column.
        """

        def reencrypt_token(marker: Column, payload: Column) -> Column:
            plaintext = tokens.decrypt_payload(payload, F.col("_keys"))
            return F.concat(
                marker,
                bind(
                    plaintext,
                    lambda value: tokens.encrypt_payload(value, F.col("_new_keys")),
                ),
            )

        with_keys_df = new_keys.attach(
            self.keys.attach(repartition_for_parallelism(df), "_keys"), "_new_keys"
        )
        return _rewrite(
            with_keys_df, text_col, reencrypt_token, self.surrogate, "rotated"
        ).drop("_keys", "_new_keys")

    def _token(self, value: Column) -> Column:
        return tokens.to_token(value, F.col("_keys"), self.surrogate)


def _rewrite(
    df: DataFrame,
    text_col: str,
    rewrite_fn: Callable[[Column, Column], Column],
    surrogate: str,
    count_col: str,
) -> DataFrame:
    result = F.col("_rewrite")
    rewritten_df = with_column_computed_once(
        df, "_rewrite", tokens.rewrite_tokens(F.col(text_col), rewrite_fn, surrogate)
    )
    columns = {
        text_col: result["text"],
        count_col: result["rewritten"],
        "failed": result["left"],
    }
    return rewritten_df.withColumns(columns).drop("_rewrite")


def find_token_occurrences(
    df: DataFrame, id_col: str, text_col: str, surrogate: str = DEFAULT_SURROGATE
) -> DataFrame:
    """Return the row id, ``token`` and ``payload`` for each occurrence of a well-formed token."""
    exploded_tokens = F.inline(
        tokens.extract_well_formed_tokens(F.col(text_col), surrogate)
    )
    occurrences_df = repartition_for_parallelism(df.select(id_col, text_col)).select(
        id_col, exploded_tokens
    )
    return occurrences_df.select(
        id_col, F.concat("marker", "payload").alias("token"), "payload"
    )


def erase_tokens(
    df: DataFrame,
    id_col: str,
    text_col: str,
    tokens_to_erase_df: DataFrame,
    surrogate: str = DEFAULT_SURROGATE,
) -> DataFrame:
    """Redact every occurrence of each ``token`` in ``tokens_to_erase_df`` and add an ``erased`` count.

    Nothing is decrypted, and intermediate files store tokens only as digests. Affected rows are
    identified first, which avoids shuffling the text column as long as there are few of them.
    """
    digest = F.sha2("token", 256).alias("digest")
    occurrences_df = find_token_occurrences(df, id_col, text_col, surrogate).select(
        id_col, digest
    )
    matches_df = lookup_join(
        occurrences_df, tokens_to_erase_df.select(digest).distinct(), ["digest"], "semi"
    )
    affected_df = materialize(
        matches_df.groupBy(id_col).agg(F.collect_set("digest").alias("_doomed"))
    )

    def redact_token(marker: Column, payload: Column) -> Column:
        return F.when(
            F.array_contains("_doomed", F.sha2(F.concat(marker, payload), 256)), ERASED
        )

    erasure = F.when(
        F.col("_doomed").isNotNull(),
        tokens.rewrite_tokens(F.col(text_col), redact_token, surrogate),
    )
    with_erasure_df = with_column_computed_once(
        df.join(affected_df, id_col, "left"), "_erasure", erasure
    )
    columns = {
        text_col: F.coalesce("_erasure.text", text_col),
        "erased": F.coalesce("_erasure.rewritten", F.lit(0)),
    }
    return with_erasure_df.withColumns(columns).drop("_doomed", "_erasure")


def find_recurring_tokens(
    df: DataFrame, id_col: str, text_col: str, surrogate: str = DEFAULT_SURROGATE
) -> DataFrame:
    """Report what tokens leak without a key: repeated payloads, their frequency and their plaintext size."""
    per_row_df = (
        find_token_occurrences(df, id_col, text_col, surrogate)
        .groupBy("payload", id_col)
        .count()
    )
    counts_df = materialize(
        per_row_df.groupBy("payload").agg(
            F.sum("count").alias("occurrences"), F.count("*").alias("rows")
        )
    )
    return counts_df.where(F.col("occurrences") > 1).withColumns(
        {
            "value_bytes": F.octet_length(F.unbase64("payload"))
            - tokens.OVERHEAD_BYTES,
            "share": F.col("occurrences")
            / counts_df.agg(F.sum("occurrences")).scalar(),
        }
    )
