"""Tests for column expressions."""

import sys
from datetime import date, datetime
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reachbook.functions.calls import DEFAULT_CALL_RULES, CallRules
from reachbook.functions.dates import floor_time, parse_date, parse_time
from reachbook.functions.paths import extension, has_extension, sanitize_filename
from reachbook.functions.text import WHITE_SPACE, parse_int
from reachbook.sources.tables import conform_table
from tests.awkward import INVALID_DATES, VALID_DATES
from tests.compare import collect_sorted_rows
from tests.plain_uploads import reference_parse_date


@pytest.fixture(scope="module")
def check(frame):
    """Assert that an expression maps each input to its expected value."""

    def assert_expression_results(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = frame(f"value {data_type}", [(value,) for value in expected])
        assert (
            dict(
                collect_sorted_rows(
                    input_df.withColumn("result", expression(col("value")))
                )
            )
            == expected
        )

    return assert_expression_results


def test_white_space_matches_unicode_whitespace():
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_direction(check):
    outbound = [
        "THC",
        "TWL",
        "tO",
        " tO",
        "    tO ",
        "\N{LATIN SMALL LETTER T WITH DIAERESIS}",
    ]
    outbound += [f"{space}T" for space in WHITE_SPACE]
    inbound = ["CC", "OC", " other ", "XT", "\N{ZERO WIDTH SPACE}T", "x\nT", "", None]
    check(
        DEFAULT_CALL_RULES.direction,
        dict.fromkeys(outbound, "OB") | dict.fromkeys(inbound, "IB"),
    )


def test_is_promise_is_case_and_whitespace_sensitive(check):
    non_promises = dict.fromkeys(["pp", " PP", "P", "UPP", "", None], False)
    check(DEFAULT_CALL_RULES.is_promise, {"PP": True, "PPAY": True} | non_promises)
    check(
        DEFAULT_CALL_RULES.result_code, {"PPAY": "PP", " PP": " P", "P": "P", None: ""}
    )


def test_team(check):
    teams = {
        "GC-Bo": "GC",
        "\tgc": "GC",
        "Craig": "CR",
        " cR 1": "CR",
        "G C": "HD",
        None: "HD",
    }
    check(DEFAULT_CALL_RULES.team, teams)


def test_team_prefixes_match_literally(check):
    check(
        CallRules(team_prefixes=("A.",), default_team="Z").team,
        {"a.1": "A.", "AB": "Z"},
    )


def test_two_digit_years_pivot_at_69(check):
    check(parse_date, {"12/31/68": date(2068, 12, 31), "1/1/69": date(1969, 1, 1)})


def test_parse_date_handles_valid_and_invalid_dates(check):
    assert all(reference_parse_date(text) for text in VALID_DATES if text)
    check(
        parse_date,
        {text: reference_parse_date(text) for text in VALID_DATES}
        | dict.fromkeys(INVALID_DATES),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_parse_date_matches_python_reference_on_fuzzed_input(check, rng):
    fields = "0 1 02 12 13 29 31 68 69 001 1900 2024 feb Dec".split()
    templates = [
        "{}/{}/{}",
        "{}-{}-{}",
        "{} {}, {}",
        "2024-{}-{} {}:{}:{}",
        " {}/{}/{}\t",
    ]
    texts = [
        rng.choice(templates).format(*rng.choices(fields, k=5)) for _ in range(600)
    ]
    check(parse_date, {text: reference_parse_date(text) for text in texts})


def test_date_formats_are_configurable(check):
    expected = {"1.2.2024": date(2024, 2, 1), "1x2x2024": None}
    check(lambda text: parse_date(text, ["d.M.yyyy"]), expected)


def test_timestamps_ignore_daylight_saving(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 45, 1)
    texts = ["2024-3-10", "2024-3-10 24:0:0", "2024-3-10 1:1:60", "2023-2-29 1:1:1"]
    invalid = dict.fromkeys(texts)
    check(parse_time, {"2024-3-10 2:45:01": dst_gap_time} | invalid)
    floored = {dst_gap_time: datetime(2024, 3, 10, 2, 30)}
    check(lambda timestamp: floor_time(timestamp, 30), floored, "timestamp_ntz")


def test_parse_int(check):
    invalid = dict.fromkeys(["+3", " 3", "3\n", "3.0", "2147483648", "-", "", None])
    check(parse_int, {"007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1} | invalid)


def test_extension(check):
    no_extension = dict.fromkeys(
        [".xlsx", "..xlsx", "xls", "old.xlsx/notes", "a.", ""], ""
    )
    check(
        extension,
        {"a/b.XLSX": "xlsx", "a.xlsx.bak": "bak", ".a.xls ": "xls "} | no_extension,
    )


def test_allowed_extensions_and_case_sensitivity_are_configurable(check):
    workbooks = dict.fromkeys(["a.xls", "a.XLSX", "a.xlsm", "a.xlsb"], True)
    check(
        has_extension,
        workbooks | dict.fromkeys(["a.csv", "a.xlsx\n", "a.xlsxx"], False),
    )
    check(
        lambda path: has_extension(path, ["txt", "XLS"]),
        {"a.xls": True, "a.xlsx": False},
    )
    check(
        lambda path: has_extension(path, ["xls"], True), {"a.xls": True, "a.XLS": False}
    )


def test_sanitize_filename_prevents_path_traversal(check):
    check(
        sanitize_filename,
        {"../up": ".._up", "/a/b/": "_a_b_", "cut\x00short": "cut_short"},
    )


def test_sanitize_filename_preserves_valid_names_and_hashes_overlong_names(check):
    check(
        sanitize_filename,
        {name: name for name in ("a\\b\n", "redo 01.02", "09:30", "", "x" * 237)},
    )
    check(
        sanitize_filename,
        {name: sha256(name.encode()).hexdigest() for name in ("x" * 238, "é" * 119)},
    )


def test_conform_table_casts_numeric_accounts_to_plain_strings(frame):
    schema = "real_value double, kind string, alias_no int, pseudonym string, extra int"
    df = frame(
        schema,
        [(value, "account", 1, "Acct 1", 0) for value in (12345678.0, 1.5, None)],
    )
    conformed_df = conform_table(df, "alias_registry")
    assert collect_sorted_rows(conformed_df, "real_value") == [
        ("1.5",),
        ("12345678",),
        (None,),
    ]
    assert "extra" not in conformed_df.columns
