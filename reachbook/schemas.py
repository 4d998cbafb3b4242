"""Input table schemas and column headers of the spreadsheet exports."""

TABLES = {
    "queue_entries": (
        "src_pos bigint, batch_id bigint, bucket string, acct_num string, delinq int, "
        "queue_date date, associate string"
    ),
    "call_log": (
        "src_pos bigint, batch_id bigint, acct_id string, call_ts timestamp_ntz, agent string, "
        "action_type string, result_type string"
    ),
    "export_batches": (
        "batch_id bigint, business_date date, received_at timestamp_ntz, output_header string"
    ),
    "bucket_layouts": (
        "sheet_name string, account_header string, delinq_header string, date_header string"
    ),
    "landing_files": (
        "file_id bigint, drop_id bigint, branch string, slot string, file_path string, "
        "modified_at timestamp_ntz, content binary"
    ),
    "raw_sheets": (
        "sheet_id bigint, workbook_id bigint, slot string, sheet_idx int, sheet_name string"
    ),
    "sheet_rows": "sheet_id bigint, row_idx int, cells array<string>",
    "alias_registry": "real_value string, kind string, alias_no bigint, pseudonym string",
}

# A scope lists the columns that identify a run. Calls join only to queue rows of the same run.
BATCH_KEY = ("batch_id",)
DROP_KEY = ("drop_id",)

# Join key for calls and queue rows. The account comes first, as in all such keys: a sort compares
# a prefix of the first column before reading the full row, and batch_id has low cardinality.
BATCH_ACCOUNT_KEY = ["acct_num", "batch_id"]

QUEUE_FIELDS = ("bucket", "acct_num", "delinq", "queue_date", "associate")

# Calls have no primary key: rows that match on all of these columns are the same call.
CALL_FIELDS = ("acct_id", "call_ts", "agent", "action_type", "result_type")

# Column headers of a call-log export. Only the call time is optional.
CALL_HEADERS = {
    "acct_id": "Acct Id Acc",
    "call_ts": "Call Time",
    "agent": "Created By Qcc",
    "action_type": "Call Action Type Qcc",
    "result_type": "Call Result Type Qcc",
}
REQUIRED_CALL_HEADERS = tuple(
    header for field, header in CALL_HEADERS.items() if field != "call_ts"
)

# Account, delinquency and date headers of the known queue sheets. Other sheets use the default.
DEFAULT_LAYOUT = ("Acct Number", "Days Delinquent", "Current Date")
GC_LAYOUT = ("Acct Id Acc", "Days Dlq Acf", "Current Date")
KNOWN_LAYOUTS = {
    "60 Day": DEFAULT_LAYOUT,
    "Mid GC": DEFAULT_LAYOUT,
    "Mid In": DEFAULT_LAYOUT,
    "EPD 31+": DEFAULT_LAYOUT,
    "FPD 2-30": DEFAULT_LAYOUT,
    "Can 2-30": DEFAULT_LAYOUT,
    "Can 31+": DEFAULT_LAYOUT,
    "GC-P30": GC_LAYOUT,
    "GC-EPD": GC_LAYOUT,
}
OWNER_HEADER = "Associate"
