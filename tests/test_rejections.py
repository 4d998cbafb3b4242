"""Test the error details for rejected drops against a pure-Python reference implementation."""

from reachbook.plans.rejections import run_rejection_details
from tests.compare import assert_rows
from tests.plain_uploads import load_reference_drops


def test_rejection_details(spark, data_dir):
    expected = [
        error for drop in load_reference_drops(data_dir) for error in drop.faults
    ]
    assert_rows(run_rejection_details(spark, data_dir), expected)
