import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from reachbook.llm.warc import read_warc, resolve_pages, run_warc_round_trip, write_warc
from reachbook.llm.warc_records import labelled_digest, pack_record, read_records
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import random_text, write_data_dir, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, some of which mimic WARC headers and record delimiters.
EDGE_CASE_PAGES = [
    *((1, None, None), (2, "", ""), (3, "http://a/\r\nWARC-Type: revisit", "é\x00漢")),
    (4, "http://a/ü b", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *((5, "http://b", "twice"), (5, "http://b", "twice"), (None, "http://c", "twice")),
    *((None, None, "no id"), (6, "http://d", "one id"), (6, "http://d", "two pages")),
    (7, "http://long", random_text(random.Random(1), 300_000)),
    *(
        (n, f"http://hot/{n}", "<p>a page that most rows have</p>")
        for n in range(100, 140)
    ),
]


def expected_pages(pages, least=0):
    page_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: -1 if page[0] is None else page[0]
    )[::-1]:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in page_id_by_payload and len(payload) >= least:
            yield page_id, len(payload), digest, "revisit", page_id_by_payload[
                payload
            ], None
        else:
            page_id_by_payload[payload] = page_id
            yield page_id, len(payload), digest, "response", None, None


def resource(content):
    return pack_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(content)},
        content,
    )


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


def read(archive):
    return list(read_records(io.BytesIO(archive)))


def test_query_matches_reference_implementation(spark, frame, tmp_path, no_broadcast):
    pages_df = with_conflicting_columns(
        frame(PAGES_SCHEMA, EDGE_CASE_PAGES), "payload hash original record_id uri"
    )
    assert_rows(
        run_warc_round_trip(spark, write_data_dir(tmp_path, pages=pages_df)),
        expected_pages(EDGE_CASE_PAGES),
    )


def test_sample_pages(spark, small_dir):
    pages = collect_sorted_rows(spark.read.parquet(f"{small_dir}/pages.parquet"))
    assert_rows(run_warc_round_trip(spark, small_dir), expected_pages(pages))


def test_payloads_round_trip_through_small_archives(frame, tmp_path):
    output_dir = tmp_path / "crawl 1"
    archives_df = write_warc(
        frame(PAGES_SCHEMA, EDGE_CASE_PAGES),
        str(output_dir),
        min_revisit_bytes=6,
        archive_bytes=2000,
    )
    files = list(output_dir.glob("*.warc.gz"))
    assert archives_df.count() == len(files) > 8
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    records_df = read_warc(
        archives_df.union(archives_df).union(frame("uri string", [(None,)]))
    )
    assert_rows(resolve_pages(records_df), expected_pages(EDGE_CASE_PAGES, least=6))
    uri_by_payload = dict(
        collect_sorted_rows(
            records_df.filter("record_type = 'response'"), "payload", "target_uri"
        )
    )
    assert uri_by_payload.keys() == {
        (html or "").encode() for _, _, html in EDGE_CASE_PAGES
    }
    assert uri_by_payload["é\x00漢".encode()] == "http://a/%0D%0AWARC-Type:%20revisit"
    unmatched_revisits_df = resolve_pages(records_df.filter("record_type = 'revisit'"))
    assert set(collect_sorted_rows(unmatched_revisits_df, "problem")) == {
        ("its response is missing",)
    }
    with pytest.raises(FileExistsError):
        write_warc(frame(PAGES_SCHEMA, EDGE_CASE_PAGES), str(output_dir))


def test_empty_table(frame, tmp_path):
    assert resolve_pages(
        read_warc(write_warc(frame(PAGES_SCHEMA, []), str(tmp_path)))
    ).isEmpty()


def test_reads_records_from_third_party_writers():
    block = b"HTTP/1.0 200 OK\n\nhello"
    header = (
        f"WARC/1.0\r\nwarc-type:response\r\nNote: one\r\n\ttwo\r\ncontent-length: {len(block)}\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'hello').hexdigest()}\r\n"
        "Content-Type: application/http;msgtype=response\r\n\r\n"
    )
    member = gzip.compress(header.encode() + block + b"\r\n\r\n")
    first, second = read(member + resource(b""))
    assert (first.payload, first.headers["note"], first.problem) == (
        b"hello",
        "one two",
        None,
    )
    assert (second.offset, second.payload, second.problem) == (len(member), b"", None)
    assert read(b"") == []


# Each case deliberately corrupts the second of three records.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            replace_in_gzip_member(resource(b"second"), b"second", b"s3cond"),
            "wrong payload digest",
        ),
        (
            replace_in_gzip_member(
                resource(b"second"), b"Block-Digest: sha1:", b"Block-Digest: md5:"
            ),
            "wrong block",
        ),
        (
            replace_in_gzip_member(resource(b"second"), b"Length: 6", b"Length: 5"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(resource(b"second"), b"Length: 6", b"Length: 99"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(resource(b"second"), b"Length: 6", b"Length: -6"),
            "Content-Length",
        ),
        (
            gzip.compress(gzip.decompress(resource(b"a") + resource(b"b"))),
            "more than one",
        ),
        (gzip.compress(b"plain text"), "not a WARC"),
        (resource(b"second")[:-8] + bytes(8), "decompressing"),
        (b"junk \x1f\x8b\x08 junk" * 9000, "decompressing"),
    ],
    ids=range(9),
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    first, second, third = read(resource(b"first") + damaged + resource(b"third"))
    assert (first.payload, third.payload) == (b"first", b"third")
    assert problem in second.problem and first.problem is third.problem is None


def test_detects_truncation_at_any_offset():
    member = resource(b"some content")
    for offset in range(1, len(member)):
        assert [bool(record.problem) for record in read(member + member[:offset])] == [
            False,
            True,
        ]


def test_memory_usage_is_bounded_for_large_records():
    archive = io.BytesIO(resource(bytes(50_000_000)))
    tracemalloc.start()
    (record,) = read_records(archive, keep_payload=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.payload_bytes, record.problem) == (
        50_000_000,
        None,
    ) and peak_bytes < 2_000_000
