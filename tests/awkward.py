"""Small tables that are all edge cases: ties, values on the limits, one dominant key and odd text.

Everything here, including the damaged lines and the broken values, is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from clicksieve.schemas import AUDIT, EVENT_NAMES, EVENTS, SEVERITIES, STATUSES
from tests.rows import audit_row, event, feed_line, rule

ODD_VALUES = {
    "event_id": [None, "", " ", "stuck", "STÚCK", "stuck ", "NULL", "e-7", "E-7"],
    "user_pseudo_id": ["", "Anon", "anon ", "NULL", "訪問者"],
    "session_id": [None, None, -1, 2**63 - 1],
    "event_name": [
        "PÚRCHASE",
        "Page_View",
        "pa\N{COMBINING ACUTE ACCENT}ge_view",
        "purchase ",
        "",
        "NULL",
        "🎁",
        "Éx",
    ],
    "source_medium": [
        *(None, None, "", "(null)", "(NULL)", "(all)", "NULL"),
        *("Promoção", "PROMOCAO", "Search ", "ma_il", ' a,"b" \\', "#x\ny"),
    ],
    "page_location": [
        *(
            None,
            "",
            "http://",
            "htp:/x",
            " https://a",
            "HTTPS://Shop.Example:80?q=/a#b",
            "https://É.example/É#?",
        ),
        *("https://a/b\nc?d", "https://a//b://c"),
    ],
    "transaction_id": [None, "", " ", "same", "SÁME"],
    "items": [None, 0, -1, 1000, 1001, 2**31 - 1],
    "value": [
        None,
        *map(Decimal, ("0", "-10", "0.01", "1000000", "1000000.01", "99999999.99")),
    ],
    "currency": [None, "", "brl", "ÚSD", "BRL ", "(null)", "€", "EUD"],
    "is_mobile": [2, -1],
    "user_agent": [
        None,
        "",
        "(null)",
        "NULL",
        'a "quoted", one\\',
        "two\nlines",
        "cr\r\nlf\r",
        " pad ",
        '"',
        '""',
    ],
}

ODD_TEXT = {
    "event_ts": [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-01-25 24:00:00",
        "2024-01-25T10:00:00",
        "2024-01-25 10:00:00.5",
    ]
    + [
        "2024-01-25 10:00:00.1234567",
        "2024-01-25 10:00:00\n",
        "2024-03-10 02:30:00",
        "2024-01-25 10:00:00.",
    ]
    + ["1706180400120"],
    "event_date": [
        None,
        "0000-01-01",
        "2024-1-5",
        "2023-02-29",
        "2024-02-29",
        " 2024-01-25",
    ]
    + ["25/01/2024", "05/01/2024"],
    "user_pseudo_id": [None, "🎁" * 64, "🎁" * 65],
    "session_id": [
        "",
        "+1",
        "1.0",
        "٣",
        "-9223372036854775808",
        "9223372036854775808",
        "007",
    ],
    "event_name": [None, "x" * 65],
    "items": ["2147483647", "2147483648", "1 ", "-0"],
    "value": [
        "99999999.994",
        "99999999.995",
        "-3.125",
        "0.004",
        ".5",
        "5.",
        "1e3",
        "NaN",
        "40",
        "1,50",
        "1,500",
    ],
    "currency": ["x" * 10, "x" * 10 + " "],
    "is_mobile": [None, "", "127", "128", "true"],
}

# Steps from a midnight that land exactly on, or just beside, the limits that the queries test.
_STEPS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 10, 30, 30, 60, 90, 120, 720)
]
_NUDGES = [timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, -1)]
_DELAYS = [
    timedelta(seconds=delay)
    for delay in (0, 0, 0, 1, 1800, 1801, 86_400, 86_401, -86_400, -86_401, 172_800)
]
_DAYS = [
    datetime(2024, 1, 1) + timedelta(days=days)
    for days in (-1, 0, 1, 7, 8, 10, 11, 20, 21, 24, 30, 31)
]


def awkward_tables(seed: int, size: int = 900) -> dict[str, list[dict]]:
    random = Random(seed)
    events = _events(random, size)
    history = _history(random, events)
    return {
        "web_events": events,
        "event_feed": _feed(random, events),
        "audit_history": history,
        "audit_export_lines": _export_lines(random),
        "check_rules": _rules(),
    }


def _events(random: Random, size: int) -> list[dict]:
    events = []
    for row_id in random.sample(range(-20, 3 * size), size):
        session = 0 if random.random() < 1 / 3 else random.randrange(1, size // 8)
        day = (
            random.choice(_DAYS)
            if session == 0 or random.random() < 0.1
            else _DAYS[session % len(_DAYS)]
        )
        on_the_minute = day + random.choice(_STEPS)
        row = event(
            row_id,
            event_ts=on_the_minute + random.choice(_NUDGES),
            event_date=(day - timedelta(days=random.random() < 0.1)).date(),
            ingested_at=on_the_minute + random.choice(_DELAYS),
            session_id=session,
            user_pseudo_id=(
                "anon"
                if session == 0
                else f"v{session // 3 + (random.random() < 0.05)}"
            ),
            event_name=random.choice(EVENT_NAMES),
            source_medium=("search", "promoção", "mail", "video")[
                (session + (random.random() < 0.2)) % 4
            ],
            items=random.randint(1, 5),
            value=Decimal(random.randint(500, 50_000)) / 100,
            currency=random.choice(("BRL", "USD", "EUR")),
            is_mobile=random.randint(0, 1),
        )
        row.update(
            {
                name: random.choice(values)
                for name, values in ODD_VALUES.items()
                if random.random() < 0.1
            }
        )
        if events and random.random() < 0.1:
            original = random.choice(events)
            row = {
                **original,
                "id": row_id,
                "ingested_at": original["ingested_at"] + random.choice(_DELAYS),
            }
        events.append(row)
    # The test session's time zone skips this time.
    return [*events, event(3 * size, event_ts=datetime(2024, 3, 10, 2, 30))]


def _feed(random: Random, stored: list[dict]) -> list[dict]:
    oddities = [{name: text} for name, texts in ODD_TEXT.items() for text in texts]
    fresh = [
        {**row, "event_id": row["event_id"] and f"{row['event_id']}+"}
        for row in _events(random, 200)
    ]
    lines = []
    for batch_id, oddity in zip(
        random.sample(range(-5, 500), 90), oddities + [{}] * 90
    ):
        received_at = datetime(2024, 1, random.randint(24, 30))
        for place, line_no in enumerate(
            random.sample(range(1, 20), random.randint(1, 8))
        ):
            line = feed_line(
                batch_id,
                line_no,
                random.choice(random.choice((stored, fresh))),
                received_at=received_at,
            )
            if random.random() < 0.2:
                line["event_date"] = "2024-01-27"
            lines += [{**line, **(oddity if place == 0 else {})}] * random.choice(
                (1, 1, 1, 3)
            )
    random.shuffle(lines)
    return lines


def _history(random: Random, events: list[dict]) -> list[dict]:
    def sample() -> str | None:
        row_id = random.choice(events[:40])["id"]
        objects = [
            {"id": row_id},
            {"id": row_id, "event_id": "Stuck"},
            {"event_id": ""},
            {"event_id": 7},
            {},
            None,
        ]
        objects += [
            {"id": str(row_id)},
            {"id": None},
            {"id": 10**30},
            {"id": row_id + 0.5},
            [{"id": row_id}],
            row_id,
        ]
        return random.choice(
            [
                None,
                "[]",
                json.dumps({"id": row_id}),
                *[json.dumps(random.choices(objects, k=5))] * 5,
            ]
        )

    times = [datetime(2024, 1, 29) + timedelta(hours=6 * step) for step in range(8)] + [
        datetime(2023, 11, 1)
    ]
    return [
        audit_row(
            row_id,
            run_at=random.choice(times),
            check_name=random.choice(
                ("DUP_event_id", "dup_event_id", "FUTURE_events", "")
            ),
            description=random.choice(("plain", "", ' a, "b"\n', "NULL")),
            severity=random.choice(SEVERITIES),
            status=random.choice(STATUSES),
            violations=random.randint(0, 3),
            sample_json=sample(),
        )
        for row_id in random.sample(range(1, 400), 150)
    ]


def _export_lines(random: Random) -> list[dict]:
    sound = '{id},"2023-12-04 01:06:40",name,"with, comma",LOW,0,3,FAIL,"[{"id": 1, "x": "a,b"}]"'
    edits = [
        ("", ""),
        (']"', ']"\r'),
        (']"', ']"\r\r'),
        ("name", '"name"'),
        ("name", ""),
        ("name", 'na"me'),
    ]
    edits += [
        ("LOW", '"LOW"'),
        ("LOW", "low"),
        (",0,", ",-0,"),
        (",3,", f",{2**63},"),
        ("12-04", "02-30"),
    ]
    edits += [
        (":40", ":40.0"),
        ("}]", "}"),
        ("}]", "}]]"),
        ("}]", "}],[1]"),
        ('"x"', "'x'"),
        ("[{", " [{"),
    ]
    edits += [
        ('"[{"id": 1, "x": "a,b"}]"', sample)
        for sample in ("NULL", '"NULL"', "[]", '"[]"', '"{}"', '""', "")
    ]
    texts = [
        sound.replace(*edit).replace("{id}", str(random.randrange(390, 410)))
        for edit in edits * 2
    ]
    texts += ["", "\r", "\N{BYTE ORDER MARK}" + ",".join(AUDIT.names)]
    random.shuffle(texts)
    return [
        {"export_id": place % 3, "line_no": place + 1, "line_text": text}
        for place, text in enumerate(texts)
    ]


def _rules() -> list[dict]:
    settings = [
        *(("unique", name, {}) for name in EVENTS.names),
        *(("not_blank", name, {"scope_event": "PÚRCHASE"}) for name in EVENTS.names),
        *(("range", name, {"min_value": Decimal("0.5")}) for name in EVENTS.names),
        (
            "unique",
            "session_id",
            {"scope_event": "begin_checkout", "threshold_violations": 10**12},
        ),
        ("not_null", "value", {"scope_event": "never_sent"}),
        ("not_null", "value", {"scope_event": ""}),
        ("not_null", "VALUE", {}),
        ("NOT_NULL", "value", {}),
        ("not_null", "1); DROP TABLE", {}),
        ("range", "value", {}),
        ("range", "items", {"min_value": Decimal(5), "max_value": Decimal(1)}),
        ("allowed", "currency", {}),
        ("allowed", "source_medium", {"accepted": [None, "", "PROMOÇÃO", "it's"]}),
        (
            "prefix",
            "page_location",
            {"accepted": ["%", "_", ".", "(", " h", "\\E", "HTTPS://É", None]},
        ),
        ("prefix", "page_location", {"accepted": [""]}),
        ("prefix", "page_location", {"accepted": []}),
        ("not_future", "event_ts", {"max_value": Decimal("-0.5")}),
        ("not_future", "event_ts", {"max_value": Decimal(10**15)}),
        ("not_future", "ingested_at", {}),
        ("not_future", "event_date", {}),
    ]
    return [
        rule(2**40 + number, kind, name, **rest)
        for number, (kind, name, rest) in enumerate(settings)
    ]
