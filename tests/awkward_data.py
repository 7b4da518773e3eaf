"""Generate raw test tables with ties, nulls, boundary values and hot keys.

All names, contact details and malformed lines are synthetic. Values are sampled from short lists so that
duplicate keys, tied timestamps and values exactly on a threshold occur frequently.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from paystrata.entities import (
    ACCOUNT_HISTORY_FIELDS,
    ACCOUNTS,
    CUSTOMERS,
    LINEAGE_FIELDS,
    MERCHANTS,
    TRANSACTIONS,
)
from tests.builders import make_arrow_table

_CUSTOMER_IDS = [None, "", " C1", *(f"C{number}" for number in range(25))]
_ACCOUNT_IDS = [None, "", "X", "a:1", *(f"A{number}" for number in range(12))]
_MERCHANT_IDS = [None, "", "X", *(f"M{number}" for number in range(12))]
_LOAD_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 5),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 5),
    datetime(2024, 4, 20),
]
_BASE_TIMESTAMPS = [
    datetime(2024, 1, 18),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 5),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 5),
    datetime(2024, 4, 1),
    datetime(2024, 4, 16),
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    -1,
    -0.000001,
    0.5,
    1,
    120,
    120.5,
    300,
    600,
    601,
    1800,
    1801,
    3600,
    86400,
    -604800,
]

_COLUMN_VALUES = {
    "customer_id": _CUSTOMER_IDS,
    "account_id": _ACCOUNT_IDS,
    "merchant_id": _MERCHANT_IDS,
    "first_name": [
        None,
        "",
        " mARY-jane  o'NEIL ",
        "\tÉLODIE",
        'a,"b"\nc',
        "x\r\ny",
        "ЯНА",
        "back\\slash",
    ],
    "last_name": [None, "de la cruz", " nbsp", "#hash"],
    "email": [
        None,
        "",
        "none",
        *(f" U{number}@Example.invalid" for number in range(20)),
        "u1@example.invalid",
    ],
    "phone": [
        None,
        "n/a",
        "٣",
        "(555) 01",
        *(f"555-{number:02}" for number in range(25)),
    ],
    "signup_date": [None, date(2023, 1, 1)],
    "risk_segment": [None, "", "low", "high", "High"],
    "account_type": [None, "", "checking", "checking", " CHECKING ", "credit"],
    "open_date": [None, date(2023, 5, 1), date(2024, 2, 1)],
    "close_date": [None, None, date(2024, 2, 29), date(2023, 1, 1)],
    "category": [None, "", "retail", " Retail ", "GAMBLING", "travel\t"],
    "mcc_code": [None, 742, 5411],
    "risk_score": [None, -1.0, 0.2, 0.2000001, 1.0, 7.0],
    "is_foreign": [None, True, False],
    "source_file": ["a.csv", "b.csv", "c d.csv"],
    "ingested_at": _LOAD_TIMESTAMPS,
    "status": [None, "", "active", "active", "closed", "frozen", "Frozen"],
    "status_flag": [None, "unexpected_status"],
    "effective_start_date": [
        date(2022, 6, 1),
        date(2023, 1, 1),
        date(2023, 7, 1),
        date(2023, 12, 31),
    ],
    "effective_end_date": [
        None,
        date(2023, 1, 1),
        date(2023, 7, 1),
        date(2023, 9, 1),
        date(2024, 5, 1),
    ],
    "is_current": [True, False],
}
_PAYMENT_VALUES = _COLUMN_VALUES | {
    "transaction_id": [
        None,
        "",
        *["hot"] * 300,
        *(f"T{number}" for number in range(2000)),
    ],
    "account_id": [*_ACCOUNT_IDS, "unknown", *["A1"] * 8],
    "merchant_id": [*_MERCHANT_IDS, "unknown", *["M1"] * 8],
    "type": [
        None,
        "",
        "Purchase",
        *["purchase"] * 4,
        "deposit",
        "deposit",
        "withdrawal",
        "transfer",
    ],
    "amount": [
        None,
        0.0,
        -2.675,
        0.004,
        1.005,
        1.005,
        1.01,
        3.03,
        4.99,
        5.0,
        10.0,
        400.0,
        499.995,
        500.0,
        1.5e7,
    ],
    "channel": [None, "", "web", " WEB ", "Web", "atm", "mobile\t", 'kiosk, "north"'],
    "status": [None, "Approved", *["approved"] * 5, *["declined"] * 6, "reversed"],
    "is_fraud": [None, True, *[False] * 9],
}
_CSV_VALUES_BY_TYPE = {
    "string": [
        "",
        '""',
        "x",
        " X ",
        "M1",
        "T1",
        "T2",
        '"a,b"',
        '"say ""hi"""',
        "\\",
        "#x",
        "é",
    ],
    "double": ["", "1", "-2.50", ".5", '"3.25"', '"1,204.50"', "1d", "NaN", "$4"],
    "int": ["", "0742", "742", "-1"],
    "date": ["", "2024-02-29", "2023-01-01"],
    "timestamp": [
        "",
        "2024",
        "2024-05-01 10:00:00",
        "2024-05-02T23:59:59",
        "2024-02-30 00:00:00",
        "1/5/2024 10:00",
    ],
    "boolean": ["", "True", "FALSE", "false", "yes", "1"],
}
_LINE_FIELDS = {
    "source_file": "string",
    "line_no": "bigint",
    "line_text": "string",
    "ingested_at": "timestamp",
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all raw tables as Parquet files."""
    rng = random.Random(seed)

    def write_table(name: str, fields: dict[str, str], rows: list[dict]) -> None:
        pq.write_table(make_arrow_table(fields, rows), output_dir / f"{name}.parquet")

    def generate_rows(
        fields: dict[str, str], count: int, values: dict[str, list]
    ) -> list[dict]:
        return [
            {name: rng.choice(values[name]) for name in fields if name in values}
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    for entity in (CUSTOMERS, ACCOUNTS, MERCHANTS):
        fields = entity.fields | LINEAGE_FIELDS
        write_table(
            f"raw_{entity.name}",
            fields,
            add_duplicates(generate_rows(fields, 110, _COLUMN_VALUES)),
        )
    write_table(
        "account_history",
        ACCOUNT_HISTORY_FIELDS,
        add_duplicates(generate_rows(ACCOUNT_HISTORY_FIELDS, 70, _COLUMN_VALUES)),
    )

    payments = generate_rows(
        TRANSACTIONS.fields | LINEAGE_FIELDS, 3000, _PAYMENT_VALUES
    )
    for payment in payments:
        base_times = [
            ts for ts in _BASE_TIMESTAMPS if ts <= payment["ingested_at"]
        ] or _BASE_TIMESTAMPS[:1]
        event_time = rng.choice(base_times) + timedelta(
            seconds=rng.choice(_OFFSET_SECONDS)
        )
        payment["timestamp"] = event_time if rng.random() < 0.97 else None
    write_table(
        "raw_transactions",
        TRANSACTIONS.fields | LINEAGE_FIELDS,
        add_duplicates(payments),
    )

    arrival_days = {
        "day 1+1%.csv": 1,
        "day2.csv": 10,
        "day3.csv": 11,
        "delayed.csv": 28,
    }
    lines = [
        line
        for name, day in arrival_days.items()
        for line in _generate_file_lines(rng, name, TRANSACTIONS.fields, day)
    ]
    header_only = _generate_file_lines(rng, "empty.csv", TRANSACTIONS.fields, 2)[:1]
    write_table("transaction_file_lines", _LINE_FIELDS, lines + header_only)
    snapshot_schemas = {
        entity.name: entity.fields for entity in (CUSTOMERS, ACCOUNTS, MERCHANTS)
    }
    lines = [
        line | {"entity": name}
        for name, fields in (
            snapshot_schemas
            | {"Bank branches": {"branch.no": "int", "opened on": "date"}}
        ).items()
        for part in (1, 2)
        for line in _generate_file_lines(rng, f"{name}_{part}.csv", fields, 20 + part)
    ]
    write_table("snapshot_file_lines", _LINE_FIELDS | {"entity": "string"}, lines)


def _generate_file_lines(
    rng: random.Random, file_name: str, fields: dict[str, str], arrival_day: int
) -> list[dict]:
    header = ",".join(fields)
    lines = [header]
    for _ in range(60):
        record = [
            rng.choice(_CSV_VALUES_BY_TYPE[data_type]) for data_type in fields.values()
        ]
        malformed_lines = [
            "",
            " \t",
            ",".join(record[:-1]),
            ",".join([*record, "surplus"]),
        ]
        malformed_lines += [header] if "timestamp" in fields else []
        lines.append(
            ",".join(record) if rng.random() < 0.8 else rng.choice(malformed_lines)
        )
    arrival_time = datetime(2024, 5, arrival_day)
    return [
        {
            "source_file": file_name,
            "line_no": index + 1,
            "line_text": line,
            "ingested_at": arrival_time + timedelta(hours=index),
        }
        for index, line in enumerate(lines)
    ]
