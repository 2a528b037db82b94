"""End-to-end CLI tests covering written tables and printed output. All personal data is synthetic."""

import json
import os

import pytest

from millweir.cli import main
from tests import plain
from tests.support import add_file, assert_rows, at, create_df

TEXT = "Dear Ilvo Lund, write to ilvo@mail.example."


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).strip()

    return run_command


@pytest.fixture
def people(spark, tmp_path):
    rows = [("a", "Vexa", TEXT), ("b", "Orn", None), ("c", None, None)]
    create_df(spark, rows, "user_id string, name string, text string").write.parquet(
        f"{tmp_path}/people"
    )
    return tmp_path / "people"


@pytest.mark.parametrize(
    ("options", "column", "value"),
    [
        ("--file {}/users.ndjson --values name --refresh once", "name", "From file"),
        (
            "--file {0}/users.ndjson --values name --notices {0}/lookup_uploads.parquet",
            "name",
            "From file",
        ),
        (
            "--file {0}/users.ndjson --values name --watch {0}/markers",
            "name",
            "From file",
        ),
        ("--table {}/people --cache-seconds 60", "name", "Vexa"),
        ("--remote --trial", "gender", "female"),
        (
            "--file {}/users.ndjson --values name --merge-as who",
            "enriched",
            '{"user_id":"a","who":["From file"]}',
        ),
    ],
)
def test_enrich(spark, run, people, tmp_path, options, column, value):
    add_file(
        tmp_path,
        "queue_messages",
        [(1, at(0), None, '{"user_id":"a"}'), (2, at(0), None, "{}")],
    )
    add_file(tmp_path, "lookup_uploads", [(1, "users.ndjson", at(1), at(2))])
    (tmp_path / "users.ndjson").write_text('{"user_id":"a","name":"From file"}')
    (tmp_path / "markers").mkdir()
    (tmp_path / "markers" / "done").write_text("done")
    os.utime(tmp_path / "markers" / "done", (at(2).timestamp(),) * 2)
    run(
        "enrich",
        tmp_path / "queue_messages.parquet",
        tmp_path / "out",
        *options.format(tmp_path).split(),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/results").select("message_id", column),
        [(1, value)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/dead_letters").select("message"),
        [("error 'missing key' for {}",)],
    )


def test_deidentify_and_reidentify(spark, run, people, tmp_path):
    run("deidentify", people, tmp_path / "safe", "text", "--trial")
    run("reidentify", tmp_path / "safe", tmp_path / "clear", "text", "--trial")
    tokenized, restored = (
        spark.read.parquet(f"{tmp_path}/{name}").dropna().first().text
        for name in ("safe", "clear")
    )
    assert (
        tokenized
        == f"Dear {plain.token('Ilvo Lund')}, write to {plain.token('ilvo@mail.example')}."
    )
    assert restored == TEXT


def test_sql_and_infer(spark, run, people, tmp_path):
    query = "SELECT encrypt(name) AS token FROM source WHERE user_id = 'a'"
    run("sql", people, tmp_path / "tokens", query, "--trial")
    latency_json = run(
        "infer",
        tmp_path / "tokens",
        tmp_path / "out",
        "token",
        "--template",
        "Say {data}",
        "--trial",
    )
    assert json.loads(latency_json)["calls"] == 1
    assert (
        spark.read.parquet(f"{tmp_path}/out/responses").first().response == "Say voGOKx"
    )


def test_store_and_page(run, people, tmp_path):
    result_id = run(
        "store",
        people,
        tmp_path / "results",
        "SELECT name FROM source",
        "--order-by",
        "name:desc",
    )
    first_page = json.loads(run("page", tmp_path / "results", result_id, "--size", 2))
    assert first_page["rows"] == [{"name": "Vexa"}, {"name": "Orn"}]
    last_page = run(
        "page",
        tmp_path / "results",
        result_id,
        "--token",
        first_page["next_page_token"],
    )
    assert json.loads(last_page) == {"rows": [{"name": None}]}
    assert "malformed" in run(
        "page", tmp_path / "results", result_id, "--token", "x", status=1
    )


def test_saved_queries(run, tmp_path):
    query_args = (tmp_path, "project", "region", "--name", "answer")
    for sql_text in ("SELECT 1", "SELECT 2"):
        run("saved", "create", *query_args, "--sql", sql_text)
    _, first_id, second_id = run("saved", "list", *query_args).split("\t")
    assert second_id in run("saved", "load", *query_args, status=1)
    assert f"{tmp_path}/write_" in run(
        "saved", "delete", *query_args, "--id", first_id, status=1
    )
    run("saved", "save", *query_args, "--sql", "SELECT 6 * 7")
    assert run("saved", "load", *query_args) == "SELECT 6 * 7"
    assert "42" in run("saved", "execute", *query_args)


def test_run_builtin_job(spark, run, odd_dir, tmp_path):
    run("run", "inference_latency_stats", odd_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


@pytest.mark.parametrize(
    "command", [("deidentify", "text"), ("sql", "SELECT 1"), ("infer", "text")]
)
def test_user_tables_do_not_default_to_sample_keys_or_stub_clients(
    run, people, tmp_path, command
):
    assert "must be set" in run(
        command[0], people, tmp_path / "out", command[1], status=1
    )
    assert not (tmp_path / "out").exists()
