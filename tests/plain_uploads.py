"""Plain Python reference implementation of the upload rules, processing one drop at a time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, datetime
from operator import itemgetter

import pyarrow.parquet as pq

from tests.workbooks import CALL_HEADER, QUEUE_HEADER, read_workbook

DATE_FORMATS = {
    r"\d\d?/\d\d?/\d\d": "%m/%d/%y",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
    r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?": "%Y-%m-%d %H:%M:%S",
    r"\d\d?-\w{3}-\d\d": "%d-%b-%y",
    r"\w{3} \d\d?, \d{4}": "%b %d, %Y",
}


@dataclass
class ParsedDrop:
    """Parsed rows and findings for one drop. A slot that fails validation has no rows."""

    drop_id: int
    files: list[dict]
    calls: list[tuple] = field(default_factory=list)
    queue: list[tuple] = field(default_factory=list)
    fatal: set[tuple] = field(default_factory=set)
    suspicious: set[tuple] = field(default_factory=set)
    faults: list[tuple] = field(default_factory=list)

    def reject(self, slot: str, finding: str, subject: str, *details) -> None:
        """Record a fatal finding with its file, sheet, row and cell values, where applicable."""
        self.fatal.add((slot, finding, subject))
        self.faults.append(
            (self.drop_id, slot, finding, *details, *[None] * (6 - len(details)))
        )

    def findings(self) -> list[tuple]:
        if self.fatal:
            return [(self.drop_id, *finding, "fatal") for finding in self.fatal]
        account_counts = Counter(row[5] for row in self.queue)
        duplicates = {
            ("duplicate_account", account)
            for account in account_counts
            if account_counts[account] > 1
        }
        queue_findings = [
            (*finding, "warning") for finding in self.suspicious | duplicates
        ]
        if not {row[8] for row in self.queue} & {row[5] for row in self.calls} - {None}:
            queue_findings.append(("roster_mismatch", "", "error"))
        return [(self.drop_id, "queue", *finding) for finding in queue_findings]

    def scrubbed(self) -> list[tuple]:
        rows = [
            ("queue", r[5], r[8], r[4], r[6], r[7], None, None, None)
            for r in self.queue
        ]
        rows += [
            ("calls", r[3], r[5], None, None, None, r[4], r[6], r[7])
            for r in self.calls
        ]
        account_aliases = {None: None}
        agent_aliases = {None: None}
        pseudonymized_rows = []
        for position, (slot, account, agent, *rest) in enumerate(rows):
            account = account_aliases.setdefault(account, f"Acct {position}")
            agent = agent_aliases.setdefault(
                agent, f"{(agent or '')[:2]}-Agent {position}"
            )
            pseudonymized_rows.append(
                (self.drop_id, position, slot, account, agent, *rest)
            )
        return [] if self.fatal else pseudonymized_rows


def _time(text: str, formats: dict[str, str]) -> datetime | None:
    for regex, time_format in formats.items():
        if re.fullmatch(regex, text, re.ASCII):
            try:
                return datetime.strptime(text, time_format)
            except ValueError:
                return None
    return None


def reference_parse_date(text: str | None) -> date | None:
    parsed = _time((text or "").strip(), DATE_FORMATS)
    return parsed and parsed.date()


def _extract_fields(header: list, row: list, columns: list[str]) -> list[str | None]:
    padded = row + [None] * len(header)
    return [
        padded[header.index(column)] if column in header else None for column in columns
    ]


def is_workbook_name(path: str) -> bool:
    name = path.split("/")[-1].lstrip(".").lower()
    return name.endswith((".xls", ".xlsx", ".xlsb", ".xlsm"))


def _open_latest_workbook(drop: ParsedDrop, slot: str) -> tuple[int | None, list]:
    candidates = [file for file in drop.files if file["slot"] == slot]
    candidates = [
        file
        for file in candidates
        if slot == "queue" or is_workbook_name(file["file_path"])
    ]
    if not candidates:
        drop.reject(slot, "missing_file", "")
        return None, []
    latest = max(candidates, key=lambda file: (file["modified_at"], file["file_id"]))
    sheets = read_workbook(latest["content"])
    if sheets is None:
        drop.reject(slot, "unreadable", "", latest["file_id"])
    return latest["file_id"], sheets or []


def _read_calls(
    drop: ParsedDrop, file_id: int, sheets: list, header_row: int | None = None
) -> None:
    if not sheets:
        return
    rows = sheets[0][1]
    sheet_location = (file_id, 0, sheets[0][0])
    populated_columns = {
        row_idx: {i for i, text in enumerate(row) if text}
        for row_idx, row in rows.items()
    }
    header_candidates = [
        row_idx
        for row_idx in rows
        if populated_columns[row_idx] == set().union(*populated_columns.values())
    ]
    header_idx = (
        min(header_candidates, default=None) if header_row is None else header_row
    )
    if header_idx not in rows:
        drop.reject("calls", "no_header", "", *sheet_location)
        return
    missing_columns = set(CALL_HEADER) - set(rows[header_idx]) - {"Call Time"}
    for column in missing_columns:
        actual_columns = list(filter(None, rows[header_idx]))
        drop.reject(
            "calls",
            "missing_column",
            column,
            *sheet_location,
            header_idx,
            column,
            actual_columns,
        )
    timestamp_formats = {
        regex: time_format
        for regex, time_format in DATE_FORMATS.items()
        if "%H" in time_format
    }
    for row_idx, row in rows.items():
        if row_idx > header_idx and not missing_columns:
            account, call_time, *rest = _extract_fields(
                rows[header_idx], row, CALL_HEADER
            )
            call_time = _time(call_time or "", timestamp_formats)
            drop.calls.append(
                (drop.drop_id, file_id, row_idx, account, call_time, *rest)
            )


def _read_queue(
    drop: ParsedDrop, file_id: int, sheets: list, layouts: dict[str, list[str]]
) -> None:
    for sheet_idx, (sheet_name, rows) in enumerate(sheets):
        required_columns = layouts.get(sheet_name, QUEUE_HEADER[:3])
        header = rows.pop(0, [])
        sheet_location = (file_id, sheet_idx, sheet_name)
        actual_columns = list(filter(None, header))
        if missing_columns := set(required_columns) - set(header):
            for column in missing_columns:
                drop.reject(
                    "queue",
                    "missing_column",
                    sheet_name,
                    *sheet_location,
                    0,
                    column,
                    actual_columns,
                )
            continue
        initial_row_count = len(drop.queue)
        for row_idx, row in rows.items():
            account, days, date_text, owner = _extract_fields(
                header, row, [*required_columns, "Associate"]
            )
            if date_text and not reference_parse_date(date_text):
                drop.reject(
                    "queue",
                    "bad_date",
                    sheet_name,
                    *sheet_location,
                    row_idx,
                    required_columns[2],
                    [date_text],
                )
            is_int32 = (
                re.fullmatch("-?[0-9]+", days or "") and -(2**31) <= int(days) < 2**31
            )
            if account:
                fields = (
                    sheet_name,
                    account,
                    int(days) if is_int32 else None,
                    reference_parse_date(date_text),
                    owner,
                )
                drop.queue.append((drop.drop_id, file_id, sheet_idx, row_idx, *fields))
        if sheet_name not in layouts:
            drop.suspicious.add(("unknown_bucket", sheet_name))
        if len(drop.queue) == initial_row_count:
            drop.suspicious.add(("empty_bucket", sheet_name))
    if any(slot == "queue" for slot, _, _ in drop.fatal):
        drop.queue.clear()


def _load_layouts(data_dir: str) -> dict[str, list[str]]:
    layouts = pq.read_table(f"{data_dir}/bucket_layouts.parquet").to_pylist()
    return {layout["sheet_name"]: list(layout.values())[1:] for layout in layouts}


def reference_recover_drop(
    rejected_drop: ParsedDrop, data_dir: str
) -> tuple[str, int | None, int | None, ParsedDrop]:
    """Retry a rejected drop and return (outcome, calls file ID, queue file ID, parsed drop)."""
    candidates = [
        file
        for file in rejected_drop.files
        if is_workbook_name(file["file_path"]) or read_workbook(file["content"])
    ]
    latest_by_slot = {
        file["slot"]: file
        for file in sorted(candidates, key=itemgetter("modified_at", "file_id"))
    }
    file_pair = [latest_by_slot.get("calls"), latest_by_slot.get("queue")]
    if not all(file and read_workbook(file["content"]) for file in file_pair):
        return "rejected", None, None, rejected_drop
    for outcome, (calls_file, queue_file) in [
        ("recovered", file_pair),
        ("swapped", file_pair[::-1]),
    ]:
        drop, (sheet_name, rows) = (
            ParsedDrop(rejected_drop.drop_id, []),
            read_workbook(calls_file["content"])[0],
        )
        header_column_numbers = [
            n + 1
            for row in rows.values()
            for n, text in enumerate(row)
            if text in CALL_HEADER
        ]
        trimmed_rows = {
            row_idx: row[: max(header_column_numbers, default=0)]
            for row_idx, row in rows.items()
        }
        _read_calls(
            drop,
            calls_file["file_id"],
            [
                (
                    sheet_name,
                    {row_idx: row for row_idx, row in trimmed_rows.items() if any(row)},
                )
            ],
        )
        _read_queue(
            drop,
            queue_file["file_id"],
            read_workbook(queue_file["content"]),
            _load_layouts(data_dir),
        )
        if not drop.fatal:
            return outcome, calls_file["file_id"], queue_file["file_id"], drop
    return "rejected", None, None, rejected_drop


def load_reference_drops(
    data_dir: str, header_row: int | None = None
) -> list[ParsedDrop]:
    """Parse and validate every drop in a data directory."""
    files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    layouts = _load_layouts(data_dir)
    drops = [
        ParsedDrop(drop_id, [file for file in files if file["drop_id"] == drop_id])
        for drop_id in {file["drop_id"] for file in files}
    ]
    for drop in drops:
        _read_calls(drop, *_open_latest_workbook(drop, "calls"), header_row)
        _read_queue(drop, *_open_latest_workbook(drop, "queue"), layouts)
    return drops
