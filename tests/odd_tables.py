"""Small edge-case input tables. All names, addresses and malformed strings are synthetic test data."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path

from millweir.sources.datasets import SCHEMAS
from tests.plain import NEW_KEYS, token
from tests.support import add_file, at

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"{\\"user_id\\":\\"a\\"}"',
    "{'user_id':'a'}",
    '{"user_id":"a",}',
    '{"user_id":"a"} ok',
    '{"user_id":"a"},',
    '{"user_id":"a"}}',
    '{"user_id":"a"}}}',
    '{"user_id":"a"}{"user_id":"b"}',
    '{"user_id":"a"},"value":{"user_id":"b"}',
    '{"user_id":"a',
    '{"user_id":"a\n}',
    '{"user_id":"a","note":"\\q"}',
    '{"user_id":"a","amount":NaN}',
    '{"user_id":01}',
    '[{"user_id":"a","event":"x"}, 3, "{\\"user_id\\":\\"b\\"}", {"userId":77}, {"in":{"user_id":"a"}}, null]',
    '[{"user_id":"a"}] ok',
    "Vexa Orn wrote from vexa@mail.example {",
]
MISSING_KEY_PAYLOADS = [
    "{}",
    '{"user_id":null,"first_name":"Vexa"}',
    '{"user_id":"a","user_id":null}',
    '{"User_Id":"a"}',
    '{"userId":"b","event":"typo"}',
    '{"context":{"user_id":"a"}}',
]
ACCEPTED_PAYLOADS = [
    ' \n{"user_id" : "a", "event": "open"}\t\n',
    '{"user_id":77,"event":5,"first_name":""}',
    '{"user_id":"77","first_name":"Zoë","last_name":null}',
    '{"user_id":"","event":null,"serial":' + "7" * 50 + "} ",
    '{"user_id":false,"first_name":12}',
    '{"user_id":{"z": 1, "a": [true]}}',
    '{"user_id":"guest","user_id":"\\u0062","user_name":null}',
    '{"user_id":" A ","user_name":"old","extra":{"x":1,"x":[null,1.50]}}',
    '{"user_id":"it\'s \\"quoted\\"","first_name":"Vexa"}',
    '{"user_id":"late","sent_at":"2025-02-30T00:00:00Z","amount":"1","consent":"true","device":"x","tags":["a",1]}',
    '{"user_id":"gone","sent_at":"2024-02-29T23:59:59Z","amount":-5,"consent":false,"device":{"os":"o"},"tags":[]}',
    '{"user_id":"nameless","sent_at":"2025-01-01T00:00:60Z","amount":1e2,"device":{"os":1},"tags":["b","a","b"]}',
    '{"user_id":"a","sent_at":"2025-01-01T24:00:00Z","device":{"os":"x","os":"y"},"tags":[null],"é":1,"Z":null}',
]
PAYLOADS = MALFORMED_PAYLOADS + MISSING_KEY_PAYLOADS + ACCEPTED_PAYLOADS
PUBLISH_SECONDS = [
    0,
    90.5,
    119.999,
    120,
    130,
    200,
    3600,
    7199,
    7200,
    7300,
    10_900,
    14_500,
]

TEXTS = [
    None,
    "",
    "nothing here",
    "Vexa",
    "vexa ORN, Vexa  Orn, Vexa\u00a0Orn and Vexa-Orn's Vexas",
    "Vexa Orn <vexa.orn@mail.example> Vexa orn@mail.example",
    "ëvexa@mail.example Zoë@mail.example a@b.Zoë x@y.z a@b.cd+e@f.gh",
    "🙂 𝒜lva 𝒜lva🙂Zoë Zoe\u0308 Мила\ufeffİda Vexa\u0301",
    "\ufeffVexa. One {data} %s $1 \\1. Two. Three.",
    "x" * 120 + "@mail.example",
    f"pasted {token('Orn')} and Vexa",
    "Vexa Orn and v@mail.example. " * 400,
]
NAMES = [
    "Vexa",
    "VEXA",
    "orn",
    "Zoë",
    "𝒜lva",
    "Мила",
    "İda",
    "",
    " padded",
    "two words",
    "it's",
    "y" * 60_000,
]

_VEXA_TOKEN = token("Vexa Orn")
ARCHIVE_TEXTS = [
    None,
    "",
    f"{_VEXA_TOKEN}{_VEXA_TOKEN}abc= and {token('vexa@mail.example')}",
    f"cut {_VEXA_TOKEN[:-9]} {_VEXA_TOKEN}",
    f"cut {_VEXA_TOKEN[:-9]}{_VEXA_TOKEN} altered {_VEXA_TOKEN[:20]}AAAA{_VEXA_TOKEN[24:]}",
    _VEXA_TOKEN.replace("(48)", "(44)")
    + _VEXA_TOKEN.replace("(48)", "(0)")
    + _VEXA_TOKEN.replace("(48)", "(" + "9" * 30 + ")"),
    _VEXA_TOKEN.replace("(48)", "(0048)") + " 🔒DLP🔒():  🔒DLP🔒(4",
    f"{token('Vexa Orn', keys=NEW_KEYS)} {token('Vexa Orn', keys=NEW_KEYS)} {token('Vexa Orn', 'MAIL')}",
    f"{token('')} {token('🙂' * 40)} Vexa left vexa@mail.example {_VEXA_TOKEN}Orn",
]


def _line(
    user_id: object, first_name: str | None = "First", last_name: str | None = "Last"
) -> str:
    return json.dumps(
        {"user_id": user_id, "first_name": first_name, "last_name": last_name}
    )


def _build_lookup_lines() -> list[tuple]:
    files = {
        10: [
            "\ufeff" + _line("b"),
            _line("a", "Early"),
            _line("gone"),
            _line("a"),
            _line(77),
            _line("nameless", None),
        ],
        11: [_line("a", "Overtaken").replace(" ", "\n")],
        12: [
            _line("a"),
            "",
            _line("gone")[:-1],
            '{"user_id":"b","first_name":null}',
            _line(None),
            "{}",
        ],
        14: [
            _line("a"),
            _line("late", "unknown", "unknown"),
            _line("nameless", None, None),
        ],
        9: [
            _line("a", "Renamed"),
            _line("b"),
            _line("b"),
            _line("late"),
            _line(""),
            _line("nameless", None, None),
        ],
        20: [_line("a", "Other object")],
    }
    return [
        (upload_id, 10 * i + 3, line)
        for upload_id, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _build_accounts() -> list[dict]:
    columns = (
        "user_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "member_no",
        "card_token",
        "erase_requested",
    )
    rows = [
        (
            "a",
            "Vexa",
            "Orn",
            "vexa@mail.example",
            "+1 234-567",
            "M-0012345",
            "851 0988",
            True,
        ),
        ("a", None, "Orn", None, "12345", "", "12", False),
        ("b", "Vexa", "Orn", "VEXA@mail.example", None, "9" * 56, "1" * 57, True),
        ("77", "", 'Ö"\\\n', "", "(1) 234567", "9" * 57, None, True),
        (
            "long",
            "A" * 32,
            "L",
            "no at sign",
            "١٢٣٤٥٦",
            "1234567890" * 3,
            "0" * 29,
            None,
        ),
        ("longer", "A" * 33, "L", "no at sign", "000000", None, "", None),
        ("accent", "Zoë", None, None, None, None, None, None),
        *(
            (
                f"shared{i}",
                "O'Neil-Ash ",
                "X",
                "none@mail.example",
                "000000",
                None,
                None,
                None,
            )
            for i in range(11)
        ),
    ]
    accounts = [
        {"account_id": 100 + i, **dict(zip(columns, row))} for i, row in enumerate(rows)
    ]
    accounts[0] |= {
        "balance": Decimal("0.00"),
        "birth_date": date(1999, 1, 2),
        "address": {"town": "Old"},
    }
    accounts[2] |= {
        "balance": Decimal("-1200.50"),
        "address": {"street": "Ä Way 1", "town": "T", "postcode": "Q1"},
    }
    accounts[3] |= {"balance": Decimal("0.00")}
    return accounts


def _build_query_log() -> list[dict]:
    sql = {"single-file-asset-type": "sql"}
    totals_query = "SELECT name AS label, CAST(SUM(number) AS BIGINT) AS total FROM birth_names GROUP BY name; -- all"
    reports = ("shared-reports", "north-1")
    north = ("p", "north-1")
    west = ("p", "west-2")
    changes = [
        (
            "report",
            "create",
            reports,
            "people by name",
            sql,
            "SELECT 'old' AS label, 1 AS total",
        ),
        ("report", "save", reports, "people by name", sql, totals_query),
        (
            "notebook",
            "create",
            reports,
            "people by name",
            {"single-file-asset-type": "notebook"},
            "{}",
        ),
        ("revived", "delete", reports, "people by name", sql, None),
        ("revived", "save", reports, "people by name", sql, totals_query),
        (
            "repeats",
            "create",
            reports,
            "repeats",
            sql,
            "SELECT gender AS label, 1 AS total FROM birth_names",
        ),
        (
            "empty",
            "create",
            reports,
            "empty",
            sql,
            "SELECT title AS label, 1 AS total FROM forum_questions LIMIT 0",
        ),
        ("broken", "create", reports, None, sql, "SELECT ("),
        ("textless", "create", reports, "", sql, None),
        ("columns", "create", reports, "columns", sql, "SELECT 1 AS other"),
        ("command", "create", reports, "command", sql, "DROP VIEW birth_names"),
        (
            "x",
            "create",
            north,
            "scratch",
            sql,
            "CREATE OR REPLACE TABLE m.x AS SELECT * FROM m.z JOIN m.x",
        ),
        (
            "y",
            "create",
            north,
            "scratch",
            sql,
            "create or\nreplace table M.Y as select * from (m.x)",
        ),
        (
            "z",
            "create",
            north,
            None,
            sql,
            "CREATE OR REPLACE TABLE m.z AS SELECT 1 FROM m.y, raw.user_log",
        ),
        ("reader", "create", north, "old name", sql, None),
        ("reader", "save", north, "reader", sql, None),
        (
            "reader",
            "save",
            north,
            "reader",
            sql,
            "from m.z raw.user_log raw.user_log,raw.user_logs x.raw.user_log",
        ),
        ("alone", "create", west, "scratch", sql, "SELECT 1"),
        ("alone", "save", west, "scratch", sql, "SELECT * FROM m.x"),
        ("unnamed", "create", west, None, sql, "SELECT 2"),
        ("unlabelled", "create", west, "scratch", None, "SELECT 3"),
    ]
    rows = [
        {
            "change_id": change_id,
            "changed_ts": at(-(change_id // 2)),
            "query_id": query_id,
            "change_type": change_type,
            "project_name": project,
            "region_name": region,
            "display_name": display_name,
            "labels": labels,
            "sql_text": sql_text,
        }
        for change_id, (
            query_id,
            change_type,
            (project, region),
            display_name,
            labels,
            sql_text,
        ) in enumerate(changes)
    ]
    return rows[::-1] + rows[::3]


def build_edge_case_rows() -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    times_and_payloads = [
        (at(seconds), payload) for seconds in PUBLISH_SECONDS for payload in PAYLOADS
    ]
    messages = [
        (i, ts, [None, "d1", "d2", f"own{i}"][i % 4], payload)
        for i, (ts, payload) in enumerate(times_and_payloads)
    ]
    delays = (
        timedelta(seconds=seconds) for seconds in cycle([0, -1, 30, 700, 0, 4_000])
    )
    deliveries = [
        (i, min(publish_ts + delay, at(14_505)), message_id, publish_ts, payload)
        for i, ((message_id, publish_ts, _, payload), delay) in enumerate(
            zip(messages + messages[::7], delays)
        )
    ]
    overlapping_pii_text = (
        "1.2.3.4@h.example +1 (234) 567-8901.2.3.4 1234567890123.1.1.1 10.0.0.1"
    )
    notes = [
        (i, at(-21_600 * i), "a", [None, "mail"][i % 2], text, None)
        for i, text in enumerate(TEXTS)
    ]
    uploads = [
        (10, "users.ndjson", at(90.5), at(125)),
        (20, "users.ndjson.tmp", at(10), at(11)),
        (11, "users.ndjson", at(120), at(190)),
        (12, "users.ndjson", at(120), at(125)),
        (13, "users.ndjson", at(7200), at(7200)),
        (14, "users.ndjson", at(7250), at(10_950)),
        (9, "users.ndjson", at(14_400), at(14_401)),
    ]
    calls = [
        (1, 1, 1, "m", 0.0, 2.0, "timeout", 5, None, None),
        (2, 1, 1, "n", 2.0, 3.0, "ok", 5, 7, "first"),
        (3, 1, 2, "m", 1.0, 2.0, "ok", 5, 7, None),
        (4, 1, 3, "m", 9.0, 9.0, "blocked", 5, 7, "not ok"),
        (5, 1, 3, "m", 9.0, 10.5, "ok", 6, 1, "kept"),
        (6, 2, 1, "m", 4.0, None, "lost", None, None, None),
        (7, 3, 1, "m", -1.0, 0.0, "ok", 1, 2, "second"),
        (8, 3, 0, "m", -5.0, None, "ok", 1, 2, "for a null body"),
        (10, 3, 999, "unseen", 0.0, 1.0, "ok", 1, 2, "dangling"),
    ]
    return {
        "queue_messages": messages + messages[::7],
        "queue_deliveries": deliveries[::-1],
        "customer_letters": [(i, at(0), text, None) for i, text in enumerate(TEXTS)],
        "lookup_uploads": uploads + uploads[:2],
        "lookup_lines": _build_lookup_lines()[::-1],
        "user_accounts": _build_accounts(),
        "service_replies": [
            (1, "entity_id: Vexa", at(-60), 200, '{"gender":"male","probability":0.5}'),
            (2, "entity_id: Vexa", at(-60), 200, '{"gender":"female","probability":1}'),
            (
                3,
                "entity_id: Zoë",
                at(-86_400),
                200,
                '{"gender":"female","probability":0.9}',
            ),
            (4, "entity_id: ", at(-1), 200, "<html>"),
            (5, "entity_id: 12", at(-1), 503, '{"gender":"male","probability":0.9}'),
            (6, "entity_id: vexa", at(-1), 429, None),
            (7, "entity_id: Unasked", at(-1), 200, '{"gender":null,"probability":0.0}'),
        ],
        "known_names": [(name, None) for name in NAMES],
        "support_notes": notes + notes[::2],
        "protected_notes": [
            (i, at(0), None, text) for i, text in enumerate(ARCHIVE_TEXTS)
        ],
        "birth_names": [
            *((None, "F", 1990 + i, f"n{i % 12}", i % 3) for i in range(30)),
            *(
                (None, "M", None, name, number)
                for name in (None, "", 'q"\\', "Ｚ", "𝒜")
                for number in (2, None)
            ),
            ("S", None, 1950, "no numbers", None),
            ("S", "F", 1950, None, 4),
        ],
        "forum_questions": [
            (i, at(i), None, text, None)
            for i, text in enumerate([*TEXTS, "x" * 9, "x" * 9, None])
        ],
        "model_calls": calls + calls[:2],
        "saved_query_log": _build_query_log(),
        "documents": list(enumerate([*TEXTS, overlapping_pii_text])),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every input table. Tables missing from ``rows_by_table`` are written empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)
