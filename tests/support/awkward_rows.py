"""Edge-case rows for every rule. All data, including the malformed values, is synthetic."""

from datetime import datetime, timedelta
from itertools import cycle
from math import inf, nan

# This local time does not exist in America/New_York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\f",
    "\u00a0\u3000\x1c\x85",
    " a B ",
    "A  b",
    "card\u00a0declined\x1fabroad",
    "İSTANBUL ΟΔΟΣ Straße",
    "😀 \uffff 卡片 被拒",
    'say "hi", \\ 100% {context} %s\r\nnext\rline\n',
    "\n\nIssue:\nContext:\n",
    "Unknown",
    "zzyzx",
    " ".join(f"w{i}" for i in range(3000)),
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-0.0",
        " 7 ",
        "\t7",
        "7\n",
        "+5.",
        ".75",
        "-3.9",
        "1e3",
        "1E-400",
        "1e400",
        ".",
    ),
    *(
        "12d",
        "0x1p3",
        "nan",
        "inf",
        "1,200",
        "-$5",
        "($5)",
        "€5",
        "$ 1,234.50",
        "٣",
        "2147483647.9",
        "2147483648",
    ),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00",
        " 2024-02-29 ",
        "2023-02-29",
        "2024-3-1",
        "13/01/2024",
    ),
    *(
        "03/10/2024 02:30",
        "03/10/2024 02:30:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01\n",
    ),
    *("1500-01-01", "2024-01-01 10:00:00.5"),
]
VALID_FORM = {
    "contact_type": "Phone",
    "category": "ATM Services",
    "impact": "Low",
    "urgency": "High",
    "regulatory_risk": "Yes",
    "affected_customers": 1,
    "financial_impact": 0.0,
    "short_description": "Note feeder keeps failing",
}
FORM_OVERRIDES = [
    *({"short_description": text} for text in TEXTS),
    *({"affected_customers": count} for count in (None, -1, 0, 1_000_000, 1_000_001)),
    *(
        {"financial_impact": amount}
        for amount in (None, -0.01, 1e8, 1e8 + 1, nan, inf, -inf)
    ),
    *(
        {"contact_type": channel}
        for channel in (None, "", "phone", "Phone ", "Unknown")
    ),
    dict.fromkeys(VALID_FORM),
]
FILES = {
    "_index.md": "Start here.",
    "_drafts/a b+c%20[1]#?.md": "line one\r\nline two\rline three\r\r\n",
    "a/b/c/d/e/deep.md": "\n\n\n".join(
        ["😀" * 499, "x" * 500, "y" * 1300, "word " * 300, "row\n" * 300]
    ),
    "a/b/c/d/.hidden/deep.md": "hidden",
    ".md": "hidden",
    "folder.md/inner.txt": "not Markdown",
    "upper.MD": "not Markdown",
    "empty.md": "",
    "blank.md": " \u00a0\n",
    "binary.md": None,
    "bom.md": "\ufeffNote feeder keeps failing",
    **{f"copies/{name}.md": "Note feeder keeps failing" for name in ("B", "a", "z")},
    "copies/A.md": "failing keeps FEEDER note",
    "shrinks.md": "long paragraph " * 200,
}
EDITS = [
    ("shrinks.md", 0, "put", "short now"),
    ("copies/A.md", 5, "delete", "text of a delete"),
    ("copies/A.md", 1, "put", "an older edit that arrives late"),
    ("copies/a.md", 0, "put", None),
    ("copies/z.md", 0, "PUT", "not a known kind"),
    ("_index.md", 0, "put", "first of two in one second"),
    ("_index.md", 0, "put", "Start here."),
    ("bom.md", 0, "put", ""),
    ("absent.md", 0, "delete", None),
    ("back.md", 0, "delete", None),
    ("back.md", 1, "put", "zzyzx\r\nis back"),
    ("new.txt", 0, "put", "not Markdown"),
]
EMBEDDINGS = [
    *(
        ("plane", 2, vector)
        for vector in (
            [10, 0],
            [1, 1],
            [1, -1],
            [1, 0.5],
            [1, 0.5],
            [1, 0.5],
            [0, 0],
            [-0.0, 0],
        )
    ),
    *(
        ("plane", 2, vector)
        for vector in (
            None,
            [],
            [1],
            [1, None],
            [nan, 1],
            [1, inf],
            [-inf, 1],
            [3e38, -3e38],
        )
    ),
    *(
        ("plane", None, [1, 1]),
        ("plane", 3, [1, 2, 3]),
        (None, 2, [1, 1]),
        ("", 1, [2]),
        ("Plane/é 1", 2, [1, 1]),
    ),
]
LABEL_PREDICTION_PAIRS = [
    (0, 0),
    (1, 0),
    (3, 3),
    (-0.0, 0),
    (None, 1),
    (1, None),
    (nan, 1),
    (1, nan),
    (-1, 0),
    (0.5, 9),
    (inf, 1e12),
]
PROBABILITIES = [
    None,
    [],
    [1.0, 0.0],
    [0.3, 0.7],
    [None, 0.5],
    [nan, 0.5],
    [1.5, 0.1],
    [0.5, -0.1],
    [0.1] * 4,
]
TICKET_NUMBERS = [None, "", " ", "Unknown", "ODD1", "odd1", "ODD1", "ODD2"]


def _make_ticket_rows() -> list[dict]:
    row_values = zip(
        range(90),
        cycle(TEXTS),
        cycle(NUMERIC_STRINGS),
        cycle(TIMESTAMP_STRINGS),
        cycle(["", None, "low", "\uffff", "😀", "1"]),
    )
    return [
        VALID_FORM
        | dict.fromkeys(
            ["resolution_time_hours", "affected_customers", "financial_impact"],
            numeric_str,
        )
        | {
            "row_id": -i,
            "exported_at": DST_GAP_TIMESTAMP + timedelta(days=300 * (i % 3 == 0)),
            "number": TICKET_NUMBERS[i % len(TICKET_NUMBERS)] if i < 24 else f"ODD{i}",
            "sys_created_on": timestamp_str,
            "priority": priority,
            "short_description": text,
            "state": "Closed",
            "close_notes": text,
        }
        for i, text, numeric_str, timestamp_str, priority in row_values
    ]


def _make_score_rows() -> list[dict]:
    row_values = zip(
        range(200),
        cycle([1, 2, 3, 4, 99]),
        cycle(TICKET_NUMBERS),
        cycle(LABEL_PREDICTION_PAIRS),
        cycle(PROBABILITIES),
    )
    return [
        {
            "score_id": i,
            "run_id": run_id,
            "number": number,
            "scored_at": DST_GAP_TIMESTAMP + timedelta(days=i % 3),
        }
        | {"label": label, "prediction": prediction, "probability": probability}
        for i, run_id, number, (label, prediction), probability in row_values
    ] + [{"score_id": -1, "run_id": 98, "scored_at": DST_GAP_TIMESTAMP}]


def _make_call_rows() -> list[dict]:
    answers = [
        None,
        "",
        None,
        "I do not know",
        "i do not know",
        None,
        "[Simulated Response] I do not know",
        "A b CARD",
    ]
    row_values = zip(
        range(130), cycle(TEXTS), cycle(TEXTS[:-2]), cycle([*answers, None])
    )
    calls = [
        {
            "call_id": i,
            "run_id": 1 + i % 3,
            "called_at": DST_GAP_TIMESTAMP + timedelta(days=i % 2),
        }
        | {"number": TICKET_NUMBERS[i % len(TICKET_NUMBERS)] if i < 70 else f"ODD{i}"}
        | {"issue": issue, "context": context, "answer": answer}
        for i, issue, context, answer in row_values
    ]
    concat_collisions = [
        {"call_id": -1, "issue": "ab", "context": "c"},
        {"call_id": -2, "issue": "a", "context": "bc"},
    ]
    return calls + [
        {"run_id": 1, "called_at": DST_GAP_TIMESTAMP, "answer": "x"} | call
        for call in concat_collisions
    ]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::3]


EDGE_CASE_ROWS = {
    "raw_tickets": _make_ticket_rows(),
    "triage_requests": _with_duplicates(
        [
            {"request_id": i, "submitted_at": DST_GAP_TIMESTAMP} | VALID_FORM | override
            for i, override in enumerate(FORM_OVERRIDES)
        ]
    ),
    "kb_files": [
        {"source": source, "modified_at": DST_GAP_TIMESTAMP, "text": text}
        for source, text in FILES.items()
    ],
    "kb_edits": _with_duplicates(
        [
            {
                "edit_id": i,
                "source": source,
                "edited_at": DST_GAP_TIMESTAMP + timedelta(hours=hour),
                "edit_kind": kind,
                "text": text,
            }
            for i, (source, hour, kind, text) in enumerate(EDITS)
        ]
    ),
    "passage_vectors": [
        {"chunk_id": i, "source": "odd", "chunk_no": i, "chunk_text": TEXTS[i % 3]}
        | {"embedder": embedder, "dim": dim, "embedding": vector}
        for i, (embedder, dim, vector) in enumerate(EMBEDDINGS)
    ],
    "query_vectors": [
        {"query_id": i, "embedder": embedder, "dim": dim, "embedding": vector}
        for i, (embedder, dim, vector) in enumerate(
            [*EMBEDDINGS, ("plane", 2, [1, 0]), ("lonely", 1, [1])]
        )
    ],
    "model_runs": [
        {
            "run_id": run_id,
            "started_at": DST_GAP_TIMESTAMP,
            "run_status": "FINISHED",
            "class_names": class_names,
        }
        for run_id, class_names in enumerate(
            [["Critical", "Low", None, "Critical"], ["", "Critical"], [], None], 1
        )
    ],
    "prediction_log": _with_duplicates(_make_score_rows()),
    "answer_log": _with_duplicates(_make_call_rows()),
}
