"""The command line: every kind of job on the caller's own tables, and the ready-made jobs by name.

Keys and service addresses never appear in arguments. They are Spark settings; see
:mod:`millweir.plans.settings`. On the caller's own tables a missing one is an error, unless ``--trial`` is given.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.format_preserving import NAME_ALPHABET
from millweir.functions.json_text import row_json
from millweir.functions.tokens import DEFAULT_SURROGATE
from millweir.operators import context_types, findings, saved_queries
from millweir.operators.call_statistics import latency_summary
from millweir.operators.calls import DEFAULT_IN_FLIGHT
from millweir.operators.inference import SUMMARY_TEMPLATE
from millweir.operators.lookups import USER_NAMES, LookupFields
from millweir.operators.paging import DEFAULT_PAGE_SIZE, ResultStore
from millweir.operators.protection import Tokenizer
from millweir.operators.reports import execute_saved_query
from millweir.operators.sql_jobs import (
    run_read_only_query,
    run_sql_job,
    create_sql_session,
)
from millweir.plans import settings
from millweir.plans.registry import discover_jobs
from millweir.session import build_session, session_settings
from millweir.sources.datasets import (
    SCHEMAS,
    append_to_location,
    read_location,
    stream_files,
    stream_kafka,
    stream_notifications,
    watch_folder,
)
from millweir.sources.lookup_files import ReplacedFile
from millweir.sources.tables import PurgeIncomplete
from millweir.streaming.enrichment import Lookup, ValidateOnly, start_enrichment
from millweir.streaming.file_lookups import LoadOnce, MergedRecordLookup, TimeToLive
from millweir.streaming.keyed_lookups import (
    Caching,
    RemoteLookup,
    TableLookup,
    WarehouseTable,
)
from millweir.streaming.on_change import ReloadOnChange
from millweir.streaming.periodic import PeriodicSnapshot
from millweir.streaming.runner import JobFolders

Options = argparse.Namespace

_FILE_POLICIES = {"once": LoadOnce, "ttl": TimeToLive, "periodic": PeriodicSnapshot}
_PATTERN_TYPES = {
    kind.name: kind
    for kind in (*context_types.ALL_TYPES, findings.IP_ADDRESS, findings.LONG_NUMBER)
}


def _run(spark: SparkSession, options: Options) -> None:
    """Run a ready-made job on a folder of tables."""
    job = discover_jobs()[options.job]
    writes = "output" in inspect.signature(job).parameters
    result = job(
        spark, options.data_dir, **({"output": options.output} if writes else {})
    )
    if options.output and not writes:
        result.write.parquet(options.output)
    else:
        result.show()


def _enrich(spark: SparkSession, options: Options) -> None:
    """Validate a message stream and enrich it from a file, a table or the name service."""
    folders = JobFolders.under(options.output)
    if options.kafka:
        messages = stream_kafka(spark, options.kafka, options.source)
    else:
        messages = stream_files(
            spark, options.source, SCHEMAS["queue_messages"], options.format
        )
    if options.merge_as and (options.file is None or options.notices or options.watch):
        raise ValueError("--merge-as needs --file with a --refresh policy")
    if not (options.notices or options.watch):
        lookup = _create_lookup(spark, options, folders)
        query = start_enrichment(
            messages, lookup, folders, options.members, every=options.every
        )
    elif options.file is None:
        raise ValueError("--notices and --watch need --file")
    else:
        notices = (
            watch_folder(spark, options.watch)
            if options.watch
            else stream_notifications(spark, options.notices)
        )
        job = ReloadOnChange(
            _create_lookup_file(options, folders),
            folders,
            LookupFields(options.key, tuple(options.values)),
        )
        query = job.start_enriching(messages, notices, options.members, options.every)
    query.awaitTermination()


def _create_lookup_file(options: Options, folders: JobFolders) -> ReplacedFile:
    return ReplacedFile(options.file, f"{folders.state}/file_history")


def _create_lookup(
    spark: SparkSession, options: Options, folders: JobFolders
) -> Lookup:
    caching = (
        Caching(timedelta(seconds=options.cache_seconds))
        if options.cache_seconds
        else None
    )
    if options.file:
        fields = LookupFields(options.key, tuple(options.values))
        policy = _FILE_POLICIES[options.refresh](
            _create_lookup_file(options, folders), fields
        )
        return (
            MergedRecordLookup(policy, options.merge_as) if options.merge_as else policy
        )
    if options.table:
        table = WarehouseTable(
            lambda session: read_location(session, options.table),
            options.key,
            options.newest_by,
        )
        return TableLookup(table, caching)
    if options.remote:
        return RemoteLookup(settings.get_name_service(spark), options.key, caching)
    return ValidateOnly(options.key)


def _deidentify(spark: SparkSession, options: Options) -> None:
    """Append a table's rows to another, with tokens in place of the personal data in one column."""
    available: dict[str, findings.FindingType] = dict(_PATTERN_TYPES)
    if options.names:
        available[findings.PERSON_NAME] = findings.NameList(
            read_location(spark, options.names)
        )
    tokenizer = Tokenizer(settings.get_token_keys(spark), options.surrogate)
    source = read_location(spark, options.source)
    protected = tokenizer.deidentify(
        source, options.column, [available[name] for name in options.types]
    )
    append_to_location(protected, options.destination)


def _reidentify(spark: SparkSession, options: Options) -> None:
    """Append a table's rows to another, with the tokens in one column restored."""
    tokenizer = Tokenizer(settings.get_token_keys(spark), options.surrogate)
    source = read_location(spark, options.source)
    append_to_location(
        tokenizer.reidentify(source, options.column), options.destination
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Append what a query selects from the view "source"; it may call encrypt() and decrypt()."""
    cipher = settings.get_format_cipher(spark, options.alphabet)
    run_sql_job(
        spark,
        options.source,
        options.destination,
        options.query,
        cipher,
        row_key=options.row_key,
    )


def _infer(spark: SparkSession, options: Options) -> None:
    """Send one prompt per row to the language model, store the outcomes and print their latency."""
    choices = {"template": options.template, "max_in_flight": options.in_flight}
    model = dataclasses.replace(settings.get_language_model(spark), **choices)
    responses = model.run(
        read_location(spark, options.source), options.column, options.destination
    )
    print(json.dumps(latency_summary(responses).first().asDict()))


def _store(spark: SparkSession, options: Options) -> None:
    """Store a query's result in order, and print the id by which its pages can be read."""
    session = create_sql_session(spark)
    read_location(session, options.source).createTempView("source")
    order = [
        (
            F.desc_nulls_last(name.removesuffix(":desc"))
            if name.endswith(":desc")
            else F.asc_nulls_last(name)
        )
        for name in options.order_by
    ]
    print(
        ResultStore(options.results)
        .save(run_read_only_query(session, options.query), order)
        .result_id
    )


def _page(spark: SparkSession, options: Options) -> None:
    """Print one page of a stored result as JSON."""
    page = ResultStore(options.results).fetch_page(
        spark, options.result_id, options.size, options.token
    )
    rows = ",".join(
        row[0] for row in page.rows.drop("row_pos").select(row_json(["*"])).collect()
    )
    link = f',"next_page_token":"{page.next_token}"' if page.next_token else ""
    print(f'{{"rows":[{rows}]{link}}}')


def _saved(spark: SparkSession, options: Options) -> None:
    """List, create, load, save, delete or execute saved queries."""
    log = saved_queries.QueryLog(options.log)
    name = (options.project, options.region, options.name)
    if options.action != "list" and options.name is None:
        raise ValueError(f"{options.action} needs --name")
    if options.action in ("create", "save") and options.sql is None:
        raise ValueError(f"{options.action} needs --sql")

    def request() -> DataFrame:
        values = dict(
            zip(saved_queries.FULL_NAME, name, strict=True), sql_text=options.sql
        )
        if options.action != "create":
            values["query_id"] = saved_queries.find_query(
                log.read(spark), *name, query_id=options.id
            )[0]
        return spark.range(1).select(
            *(
                F.lit(value).cast("string").alias(column)
                for column, value in values.items()
            )
        )

    if options.action == "list":
        names = saved_queries.group_ids_by_name(log.read(spark)).where(
            saved_queries.in_namespace(*name[:2])
        )
        for row in names.orderBy("display_name").toLocalIterator():
            print(row.display_name, *row.query_ids, sep="\t")
    elif options.action == "load":
        print(saved_queries.find_query(log.read(spark), *name, query_id=options.id)[1])
    elif options.action == "execute":
        result = execute_saved_query(
            log.read(spark), *name, tables={}, query_id=options.id
        )
        if options.destination:
            append_to_location(result, options.destination)
        else:
            result.show()
    else:
        change = {"create": log.create, "save": log.save, "delete": log.delete}[
            options.action
        ]
        change(request(), options.author, options.message)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "millweir", description="Enrich, protect and deliver data with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable[[SparkSession, Options], None], *positional: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        sub.add_argument(
            "--trial",
            action="store_true",
            help="allow the public sample keys and offline stand-ins",
        )
        for name in positional:
            sub.add_argument(name)
        return sub

    run = command(_run)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="the folder to write to")

    enrich = command(_enrich, "source", "output")
    enrich.add_argument(
        "--format",
        default="parquet",
        help="the format of the files in the source folder",
    )
    enrich.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read the topic named by source from these brokers",
    )
    enrich.add_argument(
        "--key",
        default=USER_NAMES.key,
        help="the payload member that every message needs",
    )
    enrich.add_argument(
        "--members",
        nargs="*",
        default=[],
        help="other payload members to make columns of",
    )
    enrich.add_argument(
        "--every", help='keep running, with a batch every "20 seconds", say'
    )
    lookup = enrich.add_mutually_exclusive_group()
    lookup.add_argument(
        "--file", help="look keys up in this newline-delimited JSON file"
    )
    lookup.add_argument("--table", help="look keys up in this table")
    lookup.add_argument(
        "--remote", action="store_true", help="look keys up in the name service"
    )
    enrich.add_argument(
        "--values",
        nargs="+",
        default=USER_NAMES.values,
        help="the members to take from the file",
    )
    enrich.add_argument(
        "--merge-as",
        metavar="MEMBER",
        help="also write each payload with the values as this member",
    )
    refresh = enrich.add_mutually_exclusive_group()
    refresh.add_argument(
        "--refresh",
        choices=_FILE_POLICIES,
        default="ttl",
        help="when to read the file again",
    )
    refresh.add_argument(
        "--notices",
        help="read the file again on each notification in this Parquet table",
    )
    refresh.add_argument(
        "--watch", help="read the file again whenever a new file appears in this folder"
    )
    enrich.add_argument(
        "--newest-by",
        nargs="+",
        default=[],
        help="the columns that rank a key's table rows",
    )
    enrich.add_argument(
        "--cache-seconds", type=int, help="cache table rows or replies for this long"
    )

    deidentify = command(_deidentify, "source", "destination", "column")
    deidentify.add_argument(
        "--types",
        nargs="+",
        choices=_PATTERN_TYPES,
        default=["EMAIL_ADDRESS", "PERSON_NAME"],
    )
    deidentify.add_argument(
        "--names",
        help="a table of names; without it, names are found by cues in the text",
    )
    for sub in (deidentify, command(_reidentify, "source", "destination", "column")):
        sub.add_argument("--surrogate", default=DEFAULT_SURROGATE)

    sql = command(_sql, "source", "destination", "query")
    sql.add_argument("--alphabet", default=NAME_ALPHABET)
    sql.add_argument(
        "--row-key",
        nargs="+",
        default=[],
        help="the columns that name a row in <destination>_rejected",
    )

    infer = command(_infer, "source", "destination", "column")
    infer.add_argument(
        "--template",
        default=SUMMARY_TEMPLATE,
        help="the prompt, with {data} for the column",
    )
    infer.add_argument(
        "--in-flight",
        type=int,
        default=DEFAULT_IN_FLIGHT,
        help="the most calls at a time",
    )

    store = command(_store, "source", "results", "query")
    store.add_argument("--order-by", nargs="+", required=True, metavar="COLUMN[:desc]")

    page = command(_page, "results", "result_id")
    page.add_argument("--size", type=int, default=DEFAULT_PAGE_SIZE)
    page.add_argument("--token")

    saved = command(_saved)
    saved.add_argument(
        "action", choices=["list", "create", "load", "save", "delete", "execute"]
    )
    for name in (
        "log",
        "project",
        "region",
        "--name",
        "--sql",
        "--author",
        "--message",
        "--destination",
    ):
        saved.add_argument(name)
    saved.add_argument("--id", help="which of several queries with that name is meant")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("millweir").setLevel(logging.INFO)
    spark = build_session()
    needs_own_settings = not (options.trial or options.handler is _run)
    try:
        with session_settings(
            spark,
            {settings.PREFIX + "production": "true"} if needs_own_settings else {},
        ):
            options.handler(spark, options)
    except (LookupError, ValueError, PurgeIncomplete) as error:
        print(f"millweir: {error}", file=sys.stderr)
        return 1
    return 0
