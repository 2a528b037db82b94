"""Tests for format-preserving encryption and the SQL job. All keys and numbers are synthetic."""

import random

import pytest
from pyspark.errors import ParseException, PySparkException

from millweir.functions.format_preserving import (
    DIGITS,
    NAME_ALPHABET,
    FormatPreservingCipher,
)
from millweir.operators.column_cipher import register_cipher_functions
from millweir.operators.sql_jobs import run_sql_job, create_sql_session
from millweir.plans import column_tokens
from tests import plain
from tests.plain_crypto import aes, ff3_1
from tests.support import assert_rows, create_df, get_query_plans, read_rows

NAME_CIPHER = FormatPreservingCipher(
    plain.FORMAT_KEY, plain.FORMAT_TWEAK, NAME_ALPHABET
)


def encrypt_name(name):
    if name is None or len(name) > 32 or set(name) - set(NAME_ALPHABET):
        return None
    return ff3_1(plain.FORMAT_KEY, plain.FORMAT_TWEAK, NAME_ALPHABET, name.ljust(6))


def test_reference_implementations_match_known_vectors():
    block = bytes.fromhex("00112233445566778899aabbccddeeff")
    assert aes(bytes(range(16)), block).hex() == "69c4e0d86a7b0430d8cdb78070b4c55a"
    assert aes(bytes(range(32)), block).hex() == "8ea2b7ca516745bfeafc49904b496089"
    assert encrypt_name("Vexa") == "voGOKx"
    assert plain.encrypt_digits("M-0012345") == "M-8510988"


@pytest.mark.parametrize(
    ("alphabet", "key_bytes"),
    [(DIGITS, 16), (NAME_ALPHABET, 24), ("01", 32), ("ä🙂\\'x", 16)],
)
def test_cipher_matches_ff3_1_and_round_trips_for_all_lengths(
    spark, alphabet, key_bytes
):
    rng = random.Random(alphabet)
    cipher = FormatPreservingCipher(
        rng.randbytes(key_bytes), rng.randbytes(7), alphabet
    )
    lengths = range(cipher.min_length, cipher.max_length + 1)
    valid_values = [
        "".join(rng.choices(chars, k=n))
        for n in lengths
        for chars in (alphabet[0], alphabet[-1], alphabet)
    ]
    invalid_values = [
        None,
        alphabet[0] * (lengths[0] - 1),
        alphabet[0] * (lengths[-1] + 1),
        "?" * lengths[0],
    ]

    df = create_df(
        spark, [(value,) for value in valid_values + invalid_values], "value string"
    )
    keyed_df = df.withColumn("key", cipher.key_table(spark).scalar())
    tokens_df = keyed_df.selectExpr(
        "*", f"{cipher.cipher_sql('value', 'key')} AS token"
    )
    result_df = tokens_df.selectExpr(
        "value", "token", cipher.cipher_sql("token", "key", decrypt=True)
    )
    expected = [
        (value, ff3_1(cipher.key, cipher.tweak, alphabet, value), value)
        for value in valid_values
    ]
    assert_rows(result_df, expected + [(value, None, None) for value in invalid_values])


def test_length_limits_depend_on_alphabet_size():
    assert (NAME_CIPHER.min_length, NAME_CIPHER.max_length) == (4, 32)
    digit_cipher = FormatPreservingCipher(plain.FORMAT_KEY, plain.FORMAT_TWEAK)
    assert (digit_cipher.min_length, digit_cipher.max_length) == (6, 56)


def test_tokenize_digit_columns_preserves_format_and_records_rejects(
    spark, data_dir, tmp_path
):
    expected, rejected = [], []
    for account in read_rows(data_dir, "user_accounts"):
        tokens = {
            column: plain.encrypt_digits(account[column])
            for column in ("phone", "member_no")
        }
        failed_columns = [
            column
            for column, token in tokens.items()
            if token is None and account[column] is not None
        ]
        expected.append((account["account_id"], *tokens.values(), len(failed_columns)))
        rejected += [(account["account_id"], column) for column in failed_columns]
    assert_rows(
        column_tokens.tokenize_digit_columns(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected")
        .where("reason LIKE 'too %'")
        .drop("reason"),
        rejected,
    )


def test_detokenized_card_numbers_reencrypt_to_original_tokens(spark, data_dir):
    tokens = {
        account["account_id"]: account["card_token"]
        for account in read_rows(data_dir, "user_accounts")
    }
    expected = [
        (
            (account_id, token, "ok")
            if plain.encrypt_digits(token)
            else (account_id, None, "absent" if token is None else "invalid")
        )
        for account_id, token in tokens.items()
    ]
    rows = column_tokens.detokenize_column(spark, data_dir).collect()
    assert_rows(
        [
            (row.account_id, plain.encrypt_digits(row.card_number), row.status)
            for row in rows
        ],
        expected,
    )


def test_sql_job_appends_results_and_records_rejects(spark, data_dir, tmp_path):
    expected, rejected = [], []
    for account in read_rows(data_dir, "user_accounts"):
        token = encrypt_name(account["first_name"])
        last_name = account["last_name"]
        expected.append(
            (
                account["account_id"],
                None if None in (token, last_name) else f"{token} - {last_name}",
            )
        )
        if token is None and account["first_name"] is not None:
            rejected.append((account["account_id"],))
    assert_rows(
        column_tokens.sql_job_encrypt_append(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("account_id"), rejected
    )
    assert_rows(
        column_tokens.sql_job_encrypt_append(spark, data_dir, str(tmp_path)),
        expected * 2,
    )


def test_default_caller_query_counts_accounts_per_token(spark, data_dir):
    names = [account["last_name"] for account in read_rows(data_dir, "user_accounts")]
    result_df = column_tokens.sql_job_caller_query(spark, data_dir).select(
        "family_token", "accounts"
    )
    assert_rows(
        result_df, [(encrypt_name(name), names.count(name)) for name in set(names)]
    )


def test_sql_job_supports_catalog_tables_without_leaking_views_or_functions(spark):
    create_df(spark, [("Vexa",), ("Claudine",)], "name string").write.saveAsTable(
        "job_source"
    )
    query = """
        WITH t AS (SELECT encrypt(name) AS token FROM source)
        SELECT decrypt(a.token) AS name FROM t a JOIN t b USING (token)"""
    run_sql_job(
        spark, "job_source", "job_result", query, NAME_CIPHER, cache_source=True
    )
    assert_rows(spark.table("job_result"), [("Vexa  ",), ("Claudine",)])
    assert not spark.catalog.tableExists("source") and not spark.catalog.functionExists(
        "encrypt"
    )
    with pytest.raises(ParseException):
        run_sql_job(
            spark, "job_source", "job_result", "DROP TABLE job_source", NAME_CIPHER
        )
    assert spark.catalog.tableExists("job_source")


def test_key_is_not_exposed_in_query_plans(spark):
    session = create_sql_session(spark)
    register_cipher_functions(session, NAME_CIPHER)
    result_df = session.sql("SELECT encrypt('Vexa')")
    assert result_df.collect()[0][0] == "voGOKx"
    debug_output = (get_query_plans(result_df) + repr(NAME_CIPHER)).lower()
    assert (
        plain.FORMAT_KEY.hex() not in debug_output
        and plain.FORMAT_KEY[::-1].hex() not in debug_output
    )


def test_run_sql_job_records_reject_or_raises_on_unencryptable_value(spark, tmp_path):
    create_df(
        spark, [("Vexa", 1), ("Zoë", 2), (None, 3)], "name string, id int"
    ).write.parquet(f"{tmp_path}/in")
    run_sql_job(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        "SELECT ENCRYPT( Name ) AS token FROM source",
        NAME_CIPHER,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out_rejected"),
        [(2, "name", "outside alphabet")],
    )
    expression_query = "SELECT encrypt(upper(name)) AS token FROM source"
    with pytest.raises(PySparkException, match="cannot be encrypted: outside alphabet"):
        run_sql_job(
            spark, f"{tmp_path}/in", f"{tmp_path}/strict", expression_query, NAME_CIPHER
        )
    run_sql_job(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/strict",
        f"{expression_query} WHERE id <> 2",
        NAME_CIPHER,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/strict"), [(encrypt_name("VEXA"),), (None,)]
    )
