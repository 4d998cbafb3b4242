"""End-to-end CLI tests, from input workbooks to output files. All data is synthetic."""

import pytest

from reachbook.catalog import load_sql_definitions
from reachbook.cli import EXIT_BAD_ARGUMENTS, EXIT_REJECTED_INPUT, main
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.workbooks import (
    CALL_HEADER,
    GC_HEADER,
    QUEUE_HEADER,
    build_workbook,
    build_call_workbook,
    build_queue_workbook,
    read_workbook,
)


@pytest.fixture
def paths(spark, tmp_path):
    """Create both input workbooks and an output directory, and return their CLI options."""
    sheets = {
        "Mid In": [
            QUEUE_HEADER,
            *([account, 35, "02/01/24", "GC-Bo"] for account in range(1, 4)),
        ],
        "GC-P30": [
            GC_HEADER,
            *([account, 9, "02/01/24"] for account in range(3, 2003)),
        ],
    }
    (tmp_path / "queue.xlsx").write_bytes(build_workbook(sheets))
    (tmp_path / "calls.xlsx").write_bytes(
        build_call_workbook(["3", None, "GC-Bo", "THC", "PP"])
    )
    (tmp_path / "out").mkdir()
    path_by_option = {
        "--calls": "calls.xlsx",
        "--queue": "queue.xlsx",
        "--output": "out",
    }
    return [f"{option}={tmp_path / path}" for option, path in path_by_option.items()]


def test_reports_round_trip(spark, paths, tmp_path):
    assert main(["reports", *paths, "--header", "12"]) == 0
    output_dir = tmp_path / "out"
    assert (output_dir / "12_Agent_Summary.csv").read_text().splitlines() == [
        "Bucket,Agent,Date,Unique_RPC,Unique_PTP,Outbound_RPC,Outbound_PTP,Inbound_RPC,Inbound_PTP",
        "GC-P30,GC-Bo,2024-02-01,1,1,1,1,0,0",
        "Mid In,GC-Bo,2024-02-01,1,1,1,1,0,0",
    ]
    _, large_bucket_line, small_bucket_line = (
        (output_dir / "12_RPC_Summary.csv").read_text().splitlines()
    )
    assert large_bucket_line.startswith(
        "GC-P30,2024-02-01,2000,1,1,1,1,0.0005,0.0005,1,1,0,0,"
    )
    assert small_bucket_line.startswith(
        "Mid In,2024-02-01,3,1,1,1,1,0.3333333333333333,"
    )

    assert (
        main(
            [
                "load-reports",
                f"--archive={output_dir}",
                f"--output={tmp_path / 'loaded'}",
            ]
        )
        == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "loaded/result"))
    assert collect_sorted_rows(loaded_df, "batch_id", "Associate", "U_RPC_Q") == [
        (12, "GC-Bo", 1 / 3)
    ]


def test_rejected_input_sets_exit_code_and_writes_no_reports(
    paths, tmp_path, caplog, capsys
):
    (tmp_path / "calls.xlsx").write_bytes(build_workbook({"Calls": [CALL_HEADER[:4]]}))
    assert main(["reports", *paths]) == EXIT_REJECTED_INPUT
    assert "Call Result Type Qcc" in caplog.text
    assert not list(tmp_path.rglob("*.csv"))

    assert main(["findings", str(tmp_path / "out/_ledger"), "--drop=0"]) == 0
    assert "Call Result Type Qcc" in capsys.readouterr().out


def test_reader_options(paths, tmp_path, caplog):
    rows = [
        ["1", 5, "1.2.2024", "Bo"],
        ["N/A", 5, "N/A", "Bo"],
        ["N/A", 5, "02/01/24", "Bo"],
    ]
    (tmp_path / "queue.xlsx").write_bytes(build_queue_workbook(*rows))
    sheet_with_title_row = [[None] * 7 + ["page 1"], CALL_HEADER, ["1", None, "Bo"]]
    (tmp_path / "calls.xlsx").write_bytes(
        build_workbook({"Calls": sheet_with_title_row})
    )
    options = ["--date-format=d.M.yyyy", "--null-value=N/A", "--title-rows=1"]
    assert main(["validate", *paths, "--strict", *options]) == 0
    assert (
        "duplicate_account" not in caplog.text and "roster_mismatch" not in caplog.text
    )
    assert main(["validate", *paths, "--strict"]) == EXIT_REJECTED_INPUT
    assert "bad_date" in caplog.text and "no_header" in caplog.text


def test_call_log_with_wrong_extension_and_extra_cells_loads_via_overrides_or_recovery(
    paths, tmp_path, capsys
):
    sheet = [[None] * 6 + ["page 1"], CALL_HEADER, ["3", None, "GC-Bo", "THC", "PP"]]
    (tmp_path / "calls.bak").write_bytes(build_workbook({"Calls": sheet}))
    paths[0] = f"--calls={tmp_path / 'calls.bak'}"
    assert (
        main(["reports", *paths, "--header=", "--call-format=excel", "--last-column=4"])
        == 0
    )
    swapped_options = [
        paths[1].replace("--queue", "--calls"),
        paths[0].replace("--calls", "--queue"),
    ]
    assert main(["recover", *swapped_options, paths[2], "--header=at 9:30"]) == 0
    assert len(list(tmp_path.glob("out/*.csv"))) == 6

    output_dir = str(tmp_path / "out")
    assert (
        main(["compare", "--old", output_dir, "", "--new", output_dir, "at 9:30"]) == 0
    )
    assert "Summary" not in capsys.readouterr().out
    assert (
        main(
            [
                "compare",
                "--old",
                output_dir,
                "never",
                "--new",
                output_dir,
                "",
                "--rows=999",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("added") == 3 * 29 + 2 * 6


def test_scrub(paths, tmp_path):
    assert main(["scrub", *paths]) == 0
    ((_, rows),) = read_workbook((tmp_path / "out/0/calls-0.xlsx").read_bytes())
    assert rows == {0: CALL_HEADER, 1: ["Acct 2", None, "GC-Agent 0", "THC", "PP"]}


@pytest.mark.parametrize("command", ["reports", "scrub", "validate"])
@pytest.mark.parametrize("wrong", range(3))
def test_paths_must_exist(paths, command, wrong):
    paths[wrong] += ".absent"
    assert main([command, *paths]) == EXIT_BAD_ARGUMENTS


def test_options_are_required():
    with pytest.raises(SystemExit) as exc_info:
        main(["reports", "--header"])
    assert exc_info.value.code == EXIT_BAD_ARGUMENTS


@pytest.mark.parametrize(
    "name, table", [("code_profile", "result"), ("assignment_history", "periods")]
)
def test_query(spark, awkward_dir, tmp_path, name, table):
    assert main(["query", name, "--data", awkward_dir, "--output", str(tmp_path)]) == 0
    output_df = spark.read.parquet(str(tmp_path / table))
    assert_matches_sql(output_df, load_sql_definitions()[name], awkward_dir)
