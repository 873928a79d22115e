"""Generate small source datasets with frequent edge cases and data quality issues.

All values, including session tokens, are synthetic test data. Values are drawn from short lists
so that ties, duplicates and cycles are common. Only keys and sync timestamps are never null.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tallyhouse.sources.schemas import (
    ACCOUNT_CHANGES,
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    FEEDBACK,
    FEEDBACK_CHANGES,
    FINANCE_UPLOADS,
    FINANCIAL_LINES,
    ISSUE_CHANGES,
    ISSUES,
    MONEY,
    SESSION_CHANGES,
    SESSIONS,
    TIME,
    Source,
)

# North American DST transitions: 02:30 on 2024-03-10 is skipped; 01:30 on 2023-11-05 occurs twice.
TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59),
    datetime(2024, 1, 1, 0, 1),
    datetime(2024, 2, 29, 23, 59, 59, 500000),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30, 0, 250000),
]
DAYS = [date(1970, 1, 1), date(2023, 11, 11), date(2023, 11, 12), date(2042, 2, 11)]
DAYS += [
    date.min,
    date(1582, 10, 10),
    date.max,
    *(timestamp.date() for timestamp in TIMES),
]
TEXTS = ["", " ", "a", "A", " a", "Ünï 商事", "\U0001f600", "～"]
AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "1",
    "8",
    "200",
    "197.99",
    "-50.50",
    "9999999999999999.99",
]
TOKENS = [
    "",
    "fake.one",
    "fake.One",
    "fake-two_2",
    ".fake",
    "x",
    "fake." + "long" * 1500,
]

ACCOUNT_IDS = [f"A{n}" for n in range(24)] + ["a1", "A1 ", ""]
FILES = [
    "f/north/a.csv",
    "f/north/A.csv",
    "f/south/～.csv",
    "f/south/\U0001f600.csv",
    "x",
    "",
]
REPORT_DATES = [
    "2023-11-05",
    "2023-12-31",
    "2024-01-01",
    " 2024-1-1 ",
    "2024-02-29",
    "2023-06-30",
]
REPORT_DATES *= 3
REPORT_DATES += [
    "2023-02-29",
    "2024-01-01\n",
    "\t2024-01-01",
    "2024-01-01 10:00",
    "24-01-01",
]
REPORT_DATES += ["2024-01", "0000-01-01", "1500-03-01", "2024-001-01", "", "٢٠٢٤-٠١-٠١"]
REPORT_DATES += ["0001-01-01", "9999-12-31"]
UPLOAD_LINES = [
    "L1,2024-01-01,10,4",
    " L2 , 2023-12-31 , -0.5 , ",
    ",n/a,7.25,1\r",
    "L3,2024-02-29,,3",
    "L4,2024-02-29,9999999999999999.99,-9999999999999999.99",
    "L5,2024-02-29,99999999999999999,1",
    "L6,2024-01-01,1.005,1",
    "L7,2024-01-01,1,1\r\r",
    "L8,2024-01-01,,#REF!",
    'L9,2024-01-01,"1,000",1',
    "L1,2024-01-01",
    ",,,",
    " ",
    "\r",
    "",
]


def session_id(started_at: datetime, serial: int) -> str:
    """Build a session ID from a UTC start time and a serial number."""
    return (
        f"{int(started_at.replace(tzinfo=timezone.utc).timestamp()):08x}{serial:016x}"
    )


SESSION_IDS = [
    session_id(timestamp, serial) for serial in range(14) for timestamp in TIMES
]
SESSION_IDS = [
    SESSION_IDS[0].upper(),
    SESSION_IDS[1] + "\n",
    "imported-1",
    "f" * 24,
    *SESSION_IDS,
]

CUSTOMERS = ["A1"] * 12 + ["A2"] * 4 + ACCOUNT_IDS + ["unknown"]
SECONDS = [0, 17, 18, -18, 900, 3600, 3618, 5400, 7201, 10**13, 2**63 - 1]
FREE_TEXT_VALUES = [
    "",
    "  ",
    "\t",
    " ",
    " not good ",
    "Good!",
    "see...fake.one.",
    "FAKE.ONE",
    "x\ny",
]
FREE_TEXT_VALUES += [
    "(fake-two_2) fake-two_2",
    "a.fake.one",
    "word " * 3000 + TOKENS[-1],
]

VALUES_BY_TYPE = {
    "string": TEXTS,
    "int": [0, -1, 2**31 - 1],
    "bigint": [1, 2, 3],
    "boolean": [False, False, False, False, True],
    "date": DAYS,
    TIME: TIMES,
    MONEY: [Decimal(amount) for amount in AMOUNTS],
}
VALUES_BY_COLUMN = {
    "customer_id": CUSTOMERS,
    "user_id": CUSTOMERS,
    "product_id": ["P1"] * 5 + ["P2", "P3", "p1", " P1", "", " "],
    "type": ["Customer"] * 5 + ["customer"],
    "owner_id": ["O1"] * 8 + ["o1"],
    "industry": ["Retail"] * 6 + ["retail ", ""],
    "active_c": ["Yes", " TRUE ", "No", "y", "\tyes"],
    "assignee": ["queue"] * 6 + ["ann", "ann", "Ann", "bo", "cy", ""],
    "priority": [0, 1, 2, 3, 4, 5, 6],
    "comment": FREE_TEXT_VALUES,
    "summary": FREE_TEXT_VALUES,
    "description": FREE_TEXT_VALUES,
    "jwt": TOKENS,
    "time_spent": SECONDS,
    "original_estimate": SECONDS,
    "remaining_estimate": SECONDS,
    "report_date": REPORT_DATES,
    "_landed": [
        datetime(2024, 3, 10, 1, 45) + timedelta(minutes=37.01 * n) for n in range(6)
    ],
}
RATINGS = [1, 2, 3, 4, 4, 5, 5, 5] * 6 + [-1, 0, 6, 10, -(2**31), 2**31 - 1]


def generate_messy_sources(seed: int) -> dict[str, list[dict]]:
    """Generate rows per source. Change feeds include new keys, existing keys and duplicates."""
    rng = random.Random(seed)

    def make_row(source: Source, **choices: list) -> dict:
        required_columns = {*source.key, "_synced", "_landed"}
        return {
            name: rng.choice(
                choices.get(name) or VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[dtype]
            )
            for name, dtype in source.columns.items()
            if name in required_columns
            or rng.random() > (0.25 if name == "resolved" else 0.08)
        }

    def make_table(source: Source, keys: list, **choices: list) -> list[dict]:
        return [make_row(source, **choices, **{source.key[-1]: [key]}) for key in keys]

    def make_feed(source: Source, keys: list, size: int, **choices: list) -> list[dict]:
        choices[source.key[0]] = keys + keys[1:2] * (len(keys) // 2)
        rows = [
            make_row(source, **choices) | {"_seq": n}
            for n in rng.sample(range(-9, 999), size)
        ]
        tombstone_columns = {*source.key, "_seq", "_synced", "_landed", "_deleted"}
        rows = [
            {k: r[k] for k in r if k in tombstone_columns} if r.get("_deleted") else r
            for r in rows
        ]
        rows += rng.choices(rows, k=size // 4)
        rng.shuffle(rows)
        return rows

    issue_ids = list(range(70))
    contents = [
        "\n".join(["id,report_date", *rng.sample(UPLOAD_LINES, 9)]) for _ in range(9)
    ]
    return {
        ACCOUNTS.name: make_table(
            ACCOUNTS, ACCOUNT_IDS[1:20] + ACCOUNT_IDS[24:], parent_id=CUSTOMERS
        ),
        FEEDBACK.name: make_table(FEEDBACK, list(range(150)), rating=RATINGS),
        SESSIONS.name: make_table(SESSIONS, SESSION_IDS[:90], _deleted=[True, False]),
        ISSUES.name: make_table(
            ISSUES, issue_ids[:60], parent_id=issue_ids[:25] + [1] * 6 + [69]
        ),
        FINANCIAL_LINES.name: make_table(
            FINANCIAL_LINES, list(range(1, 120)), _file=FILES[1:]
        ),
        ACCOUNT_CHANGES.name: make_feed(
            ACCOUNT_CHANGES, ACCOUNT_IDS, 60, parent_id=CUSTOMERS
        ),
        FEEDBACK_CHANGES.name: make_feed(
            FEEDBACK_CHANGES, list(range(170)), 100, rating=RATINGS
        ),
        SESSION_CHANGES.name: make_feed(
            SESSION_CHANGES, SESSION_IDS, 100, _deleted=[True, False]
        ),
        ISSUE_CHANGES.name: make_feed(
            ISSUE_CHANGES, issue_ids, 100, parent_id=issue_ids
        ),
        FINANCE_UPLOADS.name: make_feed(
            FINANCE_UPLOADS, FILES[:4], 12, content=[*contents, ""]
        ),
        ACCOUNT_VERSIONS.name: [
            version | {"id": rng.choice([*CUSTOMERS[:-1], "purged"])}
            for version in make_table(ACCOUNT_VERSIONS, list(range(90)))
        ],
    }
