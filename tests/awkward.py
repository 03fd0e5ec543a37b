"""Add edge-case rows to a copy of the test data. All added rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"

CURRENCY_CODES = [
    "USD",
    " usd",
    f"gbp{NBSP}",
    "EUR",
    "\tUSD",
    "",
    "  ",
    None,
    "ß",
    "a.b",
    "`q`",
    "Ａ",
    "𝔸",
    "odd",
]
DENOMINATORS = ["EUR"] * 8 + ["eur", "EUR ", "USD", "ODD", "SS", "A.B", "", None]
EDGE_CASE_DATES = [
    "2026-10",
    "2026-Q3",
    "2026-02-30",
    "2026-10-01T",
    "2026-10-01 junk",
    "\t2026-10-01",
    "",
    None,
]
EDGE_CASE_RATES = [
    "0",
    "-0.0",
    "-1.5",
    "NaN",
    "-inf",
    "1e999",
    "n/a",
    "1,25",
    "1.25d",
    "0x1p3",
    '"',
    "",
    None,
]
VALID_RATES = [
    "1.5",
    " 1.50",
    "15e-1",
    "+1.6",
    ".5",
    "2.",
    f"1.55{NBSP}",
    "1.00005",
    "0.00002",
]

# The second timestamp falls in a daylight saving time gap in the test session's time zone.
_TIMESTAMPS = [
    datetime(2026, 10, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 10, 9, 17),
]
_HEADER = "CURRENCY,CURRENCY_DENOM,TIME_PERIOD,OBS_VALUE"

EDGE_CASE_FILES = {
    "rates_blank_lines.csv": f"{BOM}\r\n \t\r\n{_HEADER}\r\n\r\nUSD,EUR,2026-10-02,1.1730\r\n  \r\n",
    "rates_quoted.csv": (
        '"obs_value", Currency ,"a,b",TIME_PERIOD,"CURRENCY_DENOM"\r\n'
        '"1,25","say ""usd""",x,"2026-10-02","EUR"\r\n" 1.5 ",back\\slash,,"",""\r\n'
    ),
    "rates_ragged.csv": f"{_HEADER}\n#USD\n,,,\nGBP,EUR,2026-10-02,0.87,surplus\n{_HEADER}\nJPY,EUR,2026-1",
    "rates_with space+50%[1]{é}'.csv": f"{_HEADER}\nCHF,EUR,2026-10-02,0.93",
    "rates_.csv": f"{_HEADER}\nCHF,EUR,2026-10-05,null",
    "rates_late_header.csv": f"a remark\n{_HEADER}\nUSD,EUR,2026-10-02,9",
    "rates_no_table.csv": "{\n" + "1," * 30_000 + "\n}",
    "rates_only_header.csv": _HEADER,
    "rates_empty.csv": "",
    "RATES_upper.csv": f"{_HEADER}\nUSD,EUR,2026-10-02,9",
    ".rates_hidden.csv": f"{_HEADER}\nUSD,EUR,2026-10-02,9",
    "_MARKER": "",
}


def copy_with_edge_cases(source: Path, target: Path) -> None:
    rng = random.Random(7)
    extra_rows_by_table = {
        "bronze_rates": generate_edge_case_bronze_rows(rng, 3000),
        "rate_source": [
            (
                "key",
                "D",
                code,
                "EUR",
                "SP00",
                "A",
                _day(rng),
                rng.choice([*VALID_RATES, *EDGE_CASE_RATES[6:]]),
            )
            for code in filter(None, CURRENCY_CODES * 40)
        ]
        # Future-dated, so a backfill picks it up but it doesn't block daily runs from publishing.
        + [("key", "D", "", "EUR", "SP00", "A", "2026-10-12", "1.5")],
        "landing_files": [
            (name, _TIMESTAMPS[0], text) for name, text in EDGE_CASE_FILES.items()
        ],
        "tracked_currencies": [
            (-n, code)
            for n, code in enumerate(CURRENCY_CODES, start=1)
            if code is not None
        ],
        "recalled_files": [("rates_odd_2.csv", _TIMESTAMPS[0], None)] * 2,
        "foreign_payments": [_generate_payment(rng, -n) for n in range(1, 1500)] * 2,
        "closing_days": [(date(2026, 9, 29), None)] * 2,
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, extra_table]),
            target / f"{name}.parquet",
            row_group_size=30_000,
        )


def generate_edge_case_bronze_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    """Generate bronze rows with few distinct keys, files and load times to exercise every deduplication tiebreaker."""
    return [
        (
            rng.choice(CURRENCY_CODES),
            rng.choice(DENOMINATORS),
            _day(rng),
            rng.choice(VALID_RATES * 4 + EDGE_CASE_RATES),
            f"rates_odd_{rng.randrange(4)}.csv",
            _TIMESTAMPS[0]
            + timedelta(
                hours=rng.choice([0, 0, 30, 96, 192]), microseconds=rng.randrange(2)
            ),
        )
        for _ in range(n_rows)
    ] + [
        ("OLD", "EUR", "2026-03-06", "1.5", "rates_odd_old.csv", loaded_at)
        for loaded_at in _TIMESTAMPS
    ]


def _day(rng: random.Random) -> str | None:
    day = date(2026, 10, 9) - timedelta(days=int(rng.triangular(0, 60, 0)))
    date_variants = [
        f"{day.year}/{day.month}/{day.day}",
        f"{NBSP}{day} ",
        f"{day}T9:30Z",
        rng.choice(EDGE_CASE_DATES),
    ]
    return rng.choice([str(day)] * 6 + date_variants)


def _generate_payment(rng: random.Random, payment_id: int) -> tuple:
    offset = timedelta(
        hours=rng.choice([0, 30, 96, 192, 400]), seconds=rng.randint(-1, 1)
    )
    near_load_time = _TIMESTAMPS[0] + offset
    booked_at = rng.choice([near_load_time] * 12 + [*_TIMESTAMPS, None])
    amount = rng.choice(
        [
            Decimal("10.00"),
            Decimal("-0.01"),
            Decimal("0.00"),
            Decimal("123456789.99"),
            None,
        ]
    )
    return (
        payment_id,
        rng.randrange(3),
        booked_at,
        rng.choice([*CURRENCY_CODES, "old"]),
        amount,
    )
