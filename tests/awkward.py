"""Small input tables of edge cases. All names, accounts and malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachbook.schemas import KNOWN_LAYOUTS, TABLES
from tests.workbooks import (
    CALL_HEADER,
    GC_HEADER,
    QUEUE_HEADER,
    TITLE_ROWS,
    build_workbook,
)

CATCH_ALL_ACCOUNT = "0000000000"
LONG_NAME = (
    "GC-Orla Vex (covers " + " / ".join(f"desk {number}" for number in range(12)) + ")"
)
ACCOUNTS = [
    *(f"{number:04d}" for number in range(30)),
    None,
    "",
    " ",
    "7",
    "0007 ",
    "NULL",
    "a|b",
]
NAMES = [
    *(
        "GC-Orla Vex",
        "gc-orla vex",
        "GC-Orla Vx",
        "GC-Ola Vx",
        "\xa0GC-Orla Vex",
        "\x1c cr Tam",
    ),
    *("Craig", "CR-Tam", "CR-Tom", "G", " ", "", None, "NULL", "007", "#1"),
    "\N{ZERO WIDTH SPACE}gc",
    *(
        'Bex, "B"',
        '"',
        "back\\",
        'slash\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "<a&b>",
        "=1+1",
        " pad ",
    ),
    *("Žöe", "ŽÖE", "\N{GRINNING FACE}\N{GRINNING FACE}x", "\N{FULLWIDTH TILDE}x"),
    *(LONG_NAME, LONG_NAME.replace("desk 3", "dsk 3").replace("desk 9", "desk 99")),
]
RAW_TEXTS = [
    "bell\x07",
    "nul\x00",
    "_x0041_",
    "_x005F_x0041_",
    "\N{ZERO WIDTH NO-BREAK SPACE}bom",
]
BUCKETS = [
    "GC-P30",
    "GC-P30",
    "Mid In",
    "60 Day",
    "mid in",
    "",
    " Legal, Hold",
    "(left)",
]
ACTIONS = [
    "THC",
    "TP",
    " tO",
    "\N{IDEOGRAPHIC SPACE}T",
    "\x85t",
    "CC",
    "XT",
    "",
    " ",
    None,
]
RESULTS = [
    "PP",
    "PP",
    "PPAY",
    "pp",
    " PP",
    "P",
    "NPP",
    "",
    None,
    "\N{GRINNING FACE}PP",
    "PP\nmore",
]
DELINQUENCIES = [None, -5, 0, 1, 2, 30, 31, 59, 60, 2**31 - 1, -(2**31)]
VALID_DATES = [
    *("02/01/24", "2/1/24", "12/31/68", "1/1/69", "2/29/72", "\xa02/1/24\n"),
    *("2/1/2024", "2024-2-1"),
    *(
        "2024-03-10 2:30:0",
        "1-FEB-24",
        "01-feb-99",
        "Feb 1, 2024",
        "1500-3-1",
        None,
        "",
    ),
]
INVALID_DATES = [
    *(
        "2/30/24",
        "13/1/24",
        "0/1/24",
        "2/1/024",
        "002/1/24",
        "2024-2-1 24:0:0",
        "2024-2-1 1:60:0",
    ),
    *(
        "2024-2-1 1:1:60",
        "2024-2-1T1:1:1",
        "1-Sept-24",
        "1-Foo-24",
        "Feb  1, 2024",
        "2/29/2100",
    ),
    *("0000-1-1", "2/1/24 x", "\N{ARABIC-INDIC DIGIT TWO}/1/24", "45323", " ", "TBD"),
]
NUMBERS = [
    "45",
    "007",
    "-3",
    "-0",
    "+3",
    " 3",
    "3\n",
    "3.0",
    "2147483648",
    "-2147483648",
    None,
]
CALL_TIMES = [
    "2024-03-10 02:30:00",
    "2024-2-1 7:5:3",
    "2024-02-30 01:00:00",
    "2024-02-01",
    None,
]
# Two date ranges more than a month apart. The second includes the start of daylight saving time.
DAYS = [
    date(2023, 12, 27) + timedelta(day)
    for day in (0, 1, 2, 5, 6, 7, 8, 9, 13, 14, 15, 21)
]
DAYS += [date(2024, 3, 8) + timedelta(day) for day in (0, 2, 3, 7, 9, 24, 25)]


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_positions(rng: random.Random, count: int) -> list[int]:
    """Generate unique, shuffled positions: dense, sparse, negative and both bigint limits."""
    dense = rng.sample(range(65_000, 66_500), count // 2)
    sparse = [rng.getrandbits(64) - 2**63 for _ in range(count - len(dense) - 2)]
    return rng.sample([*dense, *sparse, 2**63 - 1, -(2**63)], count)


def _generate_history(rng: random.Random) -> dict[str, list[tuple]]:
    export_dates = DAYS + DAYS[:2] + DAYS[:1] + DAYS[-1:]
    batch_dates = dict(zip(rng.sample(range(-3, 60), len(export_dates)), export_dates))
    headers = [None, None, "", "week 1", "../up", "x" * 300]
    batches = [
        (
            batch_id,
            day,
            datetime.combine(day, time(rng.choice([2, 22]), 30)),
            rng.choice(headers),
        )
        for batch_id, day in list(batch_dates.items())[:-1]
    ]
    assignments = {
        key: (rng.choice(BUCKETS), rng.choice(NAMES))
        for key in [*ACCOUNTS, CATCH_ALL_ACCOUNT]
    }
    queue, calls = [], []
    for _ in range(800):
        batch_id = rng.choice(list(batch_dates)[1:])
        account = CATCH_ALL_ACCOUNT if rng.random() < 0.15 else rng.choice(ACCOUNTS)
        reassignment = rng.choice(BUCKETS), rng.choice(NAMES[::2] + RAW_TEXTS)
        bucket, associate = reassignment if rng.random() < 0.2 else assignments[account]
        day = (
            batch_dates[batch_id]
            if rng.random() < 0.9
            else rng.choice([None, *DAYS[:3]])
        )
        queue.append(
            (batch_id, bucket, account, rng.choice(DELINQUENCIES), day, associate)
        )
    for _ in range(900):
        batch_id = rng.choice([*list(batch_dates)[:3], *list(batch_dates)[4:]])
        account = (
            CATCH_ALL_ACCOUNT
            if rng.random() < 0.33
            else rng.choice([*ACCOUNTS[8:], "unqueued"])
        )
        call_ts = datetime.combine(batch_dates[batch_id], time(2)) + timedelta(
            days=rng.choice([0, 0, 0, 0, -1, -7, 1]),
            minutes=rng.choice([0, 15, 30, 59, 60, 85, 1310, 1325]),
            microseconds=rng.choice([0, 0, 0, -1, 700_000]),
        )
        call_ts = (
            call_ts
            if rng.random() < 0.93
            else rng.choice([None, datetime(1899, 5, 6, 7, 8, 9)])
        )
        agent = rng.choice(NAMES[:2] if rng.random() < 0.4 else NAMES + RAW_TEXTS)
        calls.append(
            (
                batch_id,
                account,
                call_ts,
                agent,
                rng.choice(ACTIONS),
                rng.choice(RESULTS),
            )
        )
    queue += rng.sample(queue, 60)
    calls += rng.sample(calls, 60) + [
        (rng.choice(list(batch_dates)), *call[1:]) for call in calls[:60]
    ]
    registry = [
        (a, "account", 3 * n, f"Acct {3 * n}")
        for n, a in enumerate([*ACCOUNTS[:20], ""])
    ]
    registry += [
        (name, "staff", n, f"{name[:2]}-Agent {n}") for n, name in enumerate(NAMES[:8])
    ]
    registry += [
        ("0025", "staff", 40, "00-Agent 40"),
        ("0026", "other", 900, "?"),
        *registry[5:25],
    ]
    return {
        "export_batches": batches,
        "queue_entries": [
            (p, *row) for p, row in zip(_generate_positions(rng, len(queue)), queue)
        ],
        "call_log": [
            (p, *row) for p, row in zip(_generate_positions(rng, len(calls)), calls)
        ],
        "alias_registry": registry,
    }


def _perturb_columns(
    rng: random.Random, rows: list[list], error_rate: float
) -> list[list]:
    """Shuffle a table's columns, randomly adding blank or duplicate ones or corrupting a header."""
    if rng.random() < error_rate:
        rows[0][rng.randrange(len(rows[0]))] += " "
    columns = [*range(len(rows[0])), *rng.choice([[], [None], [0], [2, None]])]
    rng.shuffle(columns)
    table = [
        [None if column is None else row[column] for column in columns] for row in rows
    ]
    return table + rng.choice([[], [[]], [["", None]]])


def _random_call_sheet(rng: random.Random, error_rate: float) -> list[list]:
    choices = ACCOUNTS[25:], CALL_TIMES, NAMES[:14], ACTIONS, RESULTS
    rows = [
        [rng.choice(values) for values in choices]
        for _ in range(rng.choice([0, 8, 25]))
    ]
    invalid_titles = [[None] * 9 + ["page 1"]] if rng.random() < error_rate else []
    titles = invalid_titles or rng.choice(
        [TITLE_ROWS, TITLE_ROWS, TITLE_ROWS, [], TITLE_ROWS + TITLE_ROWS]
    )
    return titles + _perturb_columns(rng, [list(CALL_HEADER), *rows], error_rate)


def _random_queue_sheet(rng: random.Random, name: str, error_rate: float) -> list[list]:
    if rng.random() < error_rate / 2:
        return rng.choice([[], [[], QUEUE_HEADER]])
    header = (
        GC_HEADER
        if name == "GC-P30"
        else rng.choice([QUEUE_HEADER] * 3 + [QUEUE_HEADER[:3]])
    )
    dates = VALID_DATES + INVALID_DATES if rng.random() < error_rate else VALID_DATES
    choices = (ACCOUNTS[25:], NUMBERS, dates, NAMES[:14])[: len(header)]
    rows = [
        [rng.choice(values) for values in choices]
        for _ in range(rng.choice([0, 1, 12, 30]))
    ]
    return _perturb_columns(rng, [list(header), *rows], error_rate / 2)


def _random_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    sheets = []
    rows = [(999, 0, ["unlisted", None]), (998, 4, []), (998, 5, [None, ""])]
    for sheet_id in range(90):
        slot = rng.choice(["calls", "queue", "queue", "notes"])
        name = rng.choice(BUCKETS)
        sheets.append((sheet_id, sheet_id // 4, slot, sheet_id % 4, name))
        cells = (
            _random_call_sheet(rng, 0.2)
            if slot == "calls"
            else _random_queue_sheet(rng, name, 0.4)
        )
        if sheet_id % 15:
            rows += [
                (sheet_id, index, row)
                for index, row in enumerate(cells)
                if row or index % 2
            ]
    return {"raw_sheets": sheets, "sheet_rows": rng.sample(rows, len(rows))}


def _random_uploads(rng: random.Random) -> list[tuple]:
    def sanitize_cells(rows: list[list]) -> list[list]:
        return [[text and text.replace("\x1c", "\t") for text in row] for row in rows]

    files = []
    for drop_id in range(1, 46):
        file_counts = {
            slot: rng.choice([1] * 9 + [0, 2]) for slot in ("calls", "queue", None)
        }
        slots = [slot for slot, count in file_counts.items() for _ in range(count)]
        for slot in slots:
            if slot == "queue":
                names = rng.sample(
                    ["GC-P30", "Mid In", "60 Day", "Legal Hold"], rng.randint(1, 3)
                )
                sheets = {
                    name: sanitize_cells(_random_queue_sheet(rng, name, 0.06))
                    for name in names
                }
            else:
                sheets = {
                    "Calls": sanitize_cells(_random_call_sheet(rng, 0.08)),
                    "Notes": [["ignore me"]],
                }
            content = build_workbook(sheets)
            content = (
                content
                if rng.random() < 0.95
                else rng.choice([None, b"", content[:200]])
            )
            edge_case_names = ["b.XLSM", ".xlsx", "c.xlsx.bak", "d.xlsx/e", "..f.xls"]
            name = rng.choice(["a.xlsx"] * 20 + edge_case_names)
            modified_at = datetime(2024, 2, rng.choice([1, 2]))
            files.append(
                (
                    drop_id,
                    "north",
                    slot,
                    f"north/{drop_id}/{name}",
                    modified_at,
                    content,
                )
            )
    return [
        (file_id, *file)
        for file_id, file in zip(rng.sample(range(999), len(files)), files)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables."""
    rng = random.Random(seed)
    layouts = [(name, *headers) for name, headers in KNOWN_LAYOUTS.items()]
    tables = _generate_history(rng) | _random_archive_tables(rng)
    return tables | {"landing_files": _random_uploads(rng), "bucket_layouts": layouts}
