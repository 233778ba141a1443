"""Generate a small, skewed source of edge-case values in which one key has a third of the rows.

All data is synthetic, including the deliberately malformed JSON and corrupt files.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from monthwise.sources.tables import SCHEMAS
from tests.support import table, make_zip_archive

USERS = (
    ["busy"] * 15
    + [None, "", " u1", "U1", "ü", "😀", "\uffff"]
    + [f"u{n}" for n in range(23)]
)
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 10, 1),
    datetime(2025, 10, 31),
    datetime(2026, 1, 1),
    datetime(2026, 1, 30),
    datetime(2026, 2, 22),
    *[datetime(2026, 3, day) for day in (1, 1, 2, 8, 9, 24, 31)],
    datetime(2026, 4, 1),
    datetime(2026, 4, 8),
]
TIME_OFFSETS = [timedelta(microseconds=n) for n in (0, 1, -1)] + [
    timedelta(minutes=n) for n in (-30, -10, 30, 60, 91, 230, 250, 720)
]
LABELS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "😀",
    "\uffff",
    'q"\\/',
    "x\ty",
    "b",
    "c",
    "d",
]
AMOUNTS = [None, "0", "0.01", "-0.01", "0.02", "10", "-10", "1234.5", "999999999999.99"]
EVENT_TYPES = [
    "create",
    "processed",
    "shown",
    "delivered",
    "open",
    "open",
    "OPEN",
    "open ",
    None,
]
PATHS = (
    ["/costs"] * 3
    + ["/pricing"] * 5
    + [None, "", "/", "/?a", "x/y", "/Costs", "/help/1?b"]
)
PAYLOADS = [
    '{"step": 101}',
    '{"step":"101"}',
    '{"a": {"step": 7}, "step": 101}',
    '{"a": {"step": 101}}',
    '{"step": [101]}',
    '{"step": "[101]"}',
    '{"step": " 101"}',
    '{"step": ""}',
    '{"step": true}',
    '{"step": null}',
    '{"Step": 101}',
    '{"step": 101',
    '{"step": 101} x',
    '{"step": 101}{"step": 101}',
    '{"step": 0101}',
    "{'step': 101}",
    '[{"step": 101}]',
    "101",
    "",
    None,
]
START_DATES = [
    *["2026-03-10 08:00:00", "11/03/2026 09:30:00", "2026-03-08 02:30:00.25"] * 3,
    "2026-03-01 00:00:00",
    "2026-03-31 23:59:59",
    "2026-03-31 23:59:59.5",
    "2026-02-28 23:59:59.5",
    "2025-10-01 00:00:00",
    "30/09/2025 23:59:59",
    "2026-02-30 10:00:00",
    "2026-03-10 24:00:00",
    "2026-03-10T08:00:00",
    "2026-03-10 08:00:00\n",
    "2026-3-10 08:00:00",
    "2026-03-10",
    "",
    None,
]
DURATIONS = [
    "19",
    "20",
    "21",
    "27",
    "99",
    "99.5",
    " 75 ",
    "1e2",
    "+60",
    "3600",
    "3601",
    "45d",
    "",
    None,
]
ANSWERS = [
    "😊 Fácil",
    "DIFÍCIL",
    "Diﬁ\u0301cil",
    "Nem fácil, nem difícil",
    "Ｆáｃｉｌ",
    "Taxas,Prazos, Pix,,Taxas",
    "\u3000o botão da tela\u00a0",
    "frete\ne juros",
    "ótimo",
    "ótimo!",
    "😀😀😀😀😀",
    "Sim",
    "Sim\t",
    "4",
    " ",
    "",
    None,
]
SURVEY_SPECS = [
    {"survey": "plan_offers", "doubts_column": "q3", "other_column": "q2_6_text"},
    {
        "survey": "ticks",
        "doubts_column": "q2",
        "doubts_type": "multichoice",
        "other_column": "q3",
    },
    {
        "survey": "blank_type",
        "doubts_column": "q1",
        "doubts_type": "",
        "effort_column": "q2",
    },
    {
        "survey": "no_doubts",
        "doubts_column": "q7",
        "doubts_type": "list",
        "other_column": "q3",
    },
    {"survey": "no_effort", "doubts_column": "q2_6_text", "effort_column": "Q1"},
    {"survey": "no_tab", "sheet_tab": None, "doubts_column": "q3"},
    {"survey": "blank_tab", "sheet_tab": "", "doubts_column": "q3"},
    {"survey": "silent", "doubts_column": "q3"},
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '{"result": 3}',
    '{"result": null}',
    '{"result": {}} x',
]
THEMES = [
    {"categoria": "Costos", "cantidad": 2, "porcentaje": 10.5},
    {"categoria": "Plazos [a]", "cantidad": 3, "porcentaje": 7, "nota": [1]},
    {"categoria": None, "cantidad": None, "porcentaje": None},
    {},
]
INVALID_THEMES = [
    None,
    3,
    [],
    {"categoria": 1},
    {"cantidad": 2.0},
    {"cantidad": "2"},
    {"porcentaje": True},
]


def _generate_records(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return (
            None
            if rng.random() < 0.04
            else choice(BOUNDARY_TIMESTAMPS) + choice(TIME_OFFSETS)
        )

    def random_date():
        return (timestamp := random_timestamp()) and timestamp.date()

    def generate_with_duplicates(count, make_record):
        records = [
            make_record() | {"loaded_at": choice(BOUNDARY_TIMESTAMPS)}
            for _ in range(count)
        ]
        return (
            records
            + [row | {"loaded_at": choice(BOUNDARY_TIMESTAMPS)} for row in records[::7]]
            + [records[0]] * 20
        )

    def make_catalog_page():
        names = [f"Name {n}" for n in range(5)] + [
            "name 5",
            "Pulso é",
            "Tarifas",
            None,
            7,
        ]
        elements = [
            {"id": choice([None, 1, *"ABCDEFGH"]), "name": choice(names)}
            for _ in range(6)
        ]
        return json.dumps({"result": {"elements": [*elements, None, "x", {}]}})

    def make_survey_definition():
        def make_question():
            question_type = {
                "type": choice(["MC", "TE", "te", None]),
                "selector": choice(["SL", "ESTB", None]),
            }
            text = choice([" a<br>b<BR> ", "<br>\u2003x", "", None])
            return choice(
                [{"questionText": text, "questionType": question_type}] * 4 + [{}, None]
            )

        question_ids = rng.sample(
            ["QID1", "QID2", "QID10", "QID3", "a.b"], rng.randrange(5)
        )
        return json.dumps(
            {"result": {"questions": {key: make_question() for key in question_ids}}}
        )

    def make_theme_reply():
        unique_themes = [
            {"categoria": f"T{n}", "cantidad": 1} for n in range(rng.randrange(10))
        ]
        themes = unique_themes + choice(
            [[], [], rng.choices(THEMES, k=3), [choice(INVALID_THEMES)]]
        )
        template = choice(
            ["{}", "{}", "Aquí:\n```\n{}\n```", "{} ver [1]", '{}, "x": []', "]{}"]
        )
        return choice(
            [template.format(json.dumps(themes))] * 8
            + [None, "] [", json.dumps(themes)[:-1]]
        )

    def make_export_file():
        values_by_header = {
            "ResponseId": ["", "r1", "r1", "R1", *[f"r{n}" for n in range(9)]],
            "StartDate": START_DATES,
            "Status": ["Web", "Web", "", "Survey Preview"],
            "Finished": ["True", "1", "1", ""],
            choice(["Duration (in seconds)", "TOTAL_DURATION"]): DURATIONS,
            **dict.fromkeys(
                ["Q1", "Q2", "Q2_6_TEXT", "Q3"], [*ANSWERS, *"1235", " 5 ", 'a "b"']
            ),
        }
        headers = rng.sample(list(values_by_header), choice([9, 9, 8, 5]))
        data_rows = [
            [*(choice(values_by_header[header]) for header in headers), "extra"][
                : choice([3, 9, 9, 10])
            ]
            for _ in range(choice([0, 1, 15, 60]))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=choice(["\n", "\r\n"])).writerows(
            [headers] * 3 + data_rows
        )
        content = buffer.getvalue().encode(
            choice(["utf-8"] * 6 + ["utf-8-sig"] * 3 + ["utf-16"])
        )
        archive = make_zip_archive(("a.csv", content))
        intact_files = [("a.csv", content), ("a.zip", archive)] * 6
        return choice(
            [
                *intact_files,
                ("a.csv", b""),
                ("a.zip", archive[:-9]),
                ("a.zip", make_zip_archive()),
            ]
        )

    edge_case_bodies = MALFORMED_BODIES + [
        '{"result": {}}',
        '{"result": {"questions": [1], "elements": {}}}',
    ]
    return {
        "campaigns": [
            {
                "campaign_id": n,
                "flow": f"f{n % 2}",
                "country": f"X{n % 3}",
                "channel": f"C{n // 6}",
            }
            for n in range(-1, 9)
        ],
        "message_events": generate_with_duplicates(
            2500,
            lambda: {
                "event_id": rng.randrange(2000),
                "campaign_id": choice([0, 0, 0, 0, *range(-1, 8), 99, None]),
                "user_id": choice(USERS),
                "event_date": random_date(),
                "event_type": choice(EVENT_TYPES),
            },
        ),
        "page_tracks": generate_with_duplicates(
            1200,
            lambda: {
                "track_id": rng.randrange(900),
                "usr": choice(
                    [
                        {
                            "user_id": choice(USERS),
                            "device_id": choice([None, ""] * 30 + [*"ab"]),
                        }
                    ]
                    * 9
                    + [None]
                ),
                "ds": random_date(),
                "path": choice(PATHS),
                "event_data": choice(PAYLOADS[:3] * 3 + PAYLOADS),
                "tracked_at": random_timestamp(),
            },
        ),
        "payment_transactions": generate_with_duplicates(
            400,
            lambda: {
                "transaction_id": rng.randrange(300),
                "user_id": choice(USERS),
                "created_at": random_timestamp(),
                "amount": (amount := choice(AMOUNTS)) and Decimal(amount),
                "category": choice(LABELS),
            },
        ),
        "support_tickets": generate_with_duplicates(
            150,
            lambda: {
                "ticket_id": choice([-5, 2**40, 2**62, *range(40)]),
                "user_id": choice(USERS),
                "created_at": random_timestamp(),
                "reason": choice(LABELS),
                "resolution_time_hours": choice(
                    [None, 0.0, -1.1, 1.2, 48.0, 48.5, float("nan"), 1e999]
                ),
            },
        ),
        "nps_responses": generate_with_duplicates(
            400,
            lambda: {
                "nps_id": rng.randrange(300),
                "user_id": choice(USERS),
                "response_date": random_timestamp(),
                "score": choice([None, -1, 0, 6, 7, 8, 9, 10, 99]),
            },
        ),
        "survey_specs": [
            {"survey_name": f"Name {n}", "sheet_tab": "tab", "display_order": n % 3}
            | spec
            for n, spec in enumerate(SURVEY_SPECS)
        ],
        "survey_responses": [
            {
                "row_seq": (n - 700) * choice([1, 1, 1, 70_001, 2**41 + 1]),
                "survey": choice(
                    ["ticks"] * 3
                    + ["unknown"]
                    + [spec["survey"] for spec in SURVEY_SPECS[:-1]]
                ),
                "response_id": choice([None, "", f"r{n}", f"r{n}", "again"]),
                "start_date": choice(START_DATES),
                "status": choice(
                    ["Web"] * 6 + [None, "", "SURVEY PREVIEW", "Survey Preview "]
                ),
                "finished": choice(
                    ["True", "VERDADERO", "1"] * 4 + [None, "", " true"]
                ),
                "duration_seconds": choice(DURATIONS),
                "coded_theme": choice([None, "fees", "praise", ""]),
                **{
                    column: choice(ANSWERS)
                    for column in ("q1", "q2", "q2_6_text", "q3")
                },
            }
            for n in range(1500)
        ],
        "survey_catalog_pages": [
            {"page_offset": (5 - n) * 50_000 ** (n % 3), "body": body}
            for n, body in enumerate(
                [make_catalog_page() for _ in range(12)]
                + edge_case_bodies
                + [make_catalog_page()[:-1]]
            )
        ],
        "survey_definitions": [
            {"survey_id": chr(ord("B") + n), "body": body}
            for n, body in enumerate(
                [None]
                + [make_survey_definition() for _ in range(30)]
                + edge_case_bodies
            )
        ],
        "survey_export_files": [
            {
                "file_id": n,
                "survey": choice(
                    [
                        "plan_offers",
                        "unknown",
                        *[spec["survey"] for spec in SURVEY_SPECS],
                    ]
                ),
                "exported_at": choice(BOUNDARY_TIMESTAMPS),
                **dict(zip(("file_name", "file_bytes"), make_export_file())),
            }
            for n in range(120)
        ],
        "theme_replies": [
            {
                "reply_id": n,
                "survey": "ticks",
                "mentions_sent": 6,
                "reply_text": make_theme_reply(),
            }
            for n in range(200)
        ],
    }


def write_source(spark, output_dir, records_by_table):
    """Write each input table as Parquet (empty if it has no records) and return the source path."""
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, records_by_table.get(name, [])).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_messy_source(spark, output_dir, seed=7):
    return write_source(spark, output_dir, _generate_records(seed))
