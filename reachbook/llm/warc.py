"""Read and write WARC archives in parallel, streaming each archive within a single task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachbook.functions.text import null_to_blank
from reachbook.llm.batches import BLOCK_BYTES, batch_by_size
from reachbook.llm.corpus import read_corpus
from reachbook.llm.warc_records import (
    Record,
    labelled_digest,
    pack_record,
    read_records,
)
from reachbook.operators.sieve import add_bloom_filter_flag
from reachbook.operators.skew import lookup_join
from reachbook.session import get_shuffle_partitions
from reachbook.sinks.files import open_atomic_writer
from reachbook.storage.folders import (
    list_names,
    materialize,
    create_scratch_folder,
    to_uri,
)

_RECORD_SCHEMA = (
    "uri string, offset bigint, headers map<string, string>, http_head binary, payload binary, "
    "payload_bytes bigint, payload_digest string, problem string"
)
# The revisit profile that WARC 1.1 defines for a payload that is already archived.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RECORD_OVERHEAD = 512


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read all records from the ``.warc.gz`` file at each ``uri``, as returned by ``list_files``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the bytes read. Corrupt
    records and digest mismatches are reported in ``problem``, and the rest of the file is still
    read. Empty files and null URIs produce no rows, and duplicate URIs are read once.

    Args:
        payloads: whether to return ``payload``. If false, memory use is independent of record size.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def estimate_size(record: Record) -> int:
        return _RECORD_OVERHEAD + len(record.payload or b"")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            filesystem, path = FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as archive:
                for block in batch_by_size(
                    read_records(archive, payloads), estimate_size, 4 * BLOCK_BYTES
                ):
                    rows = [vars(record) | {"uri": uri} for record in block]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    num_partitions = get_shuffle_partitions(archives.sparkSession)
    uris = archives.select("uri").dropna().repartition(num_partitions, "uri").distinct()
    column_to_header = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "target_uri": "warc-target-uri",
        "original_id": "warc-refers-to",
    }
    fields = {
        name: try_element_at("headers", lit(header))
        for name, header in column_to_header.items()
    }
    return uris.mapInArrow(read_partition, _RECORD_SCHEMA).withColumns(fields)


def _with_record_ids(pages: DataFrame, folder: str) -> DataFrame:
    """Add a name-based UUID that is unique even across duplicate rows."""
    name = concat_ws(" ", lit(folder), "page_id", "hash", monotonically_increasing_id())
    uuid_format = "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return pages.withColumn("record_id", regexp_replace(md5(name), *uuid_format))


def _plan_records(pages: DataFrame, folder: str, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id`` and link each revisit to its ``original``.

    Only pages with potentially duplicate payloads are shuffled. SHA-256 confirms the duplicates.
    """
    payload = null_to_blank("html").cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("bigint"), "url", payload)
    pages = pages.withColumn("hash", xxhash64("payload"))
    is_eligible = octet_length("payload") >= min_revisit_bytes
    duplicate_hashes = (
        pages.where(is_eligible)
        .groupBy("hash")
        .count()
        .where("count > 1")
        .select("hash")
    )
    duplicate_hashes = materialize(duplicate_hashes, "repeated-payloads")
    if duplicate_hashes.isEmpty():
        return _with_record_ids(pages, folder)
    flagged = add_bloom_filter_flag(pages, col("hash"), duplicate_hashes, "suspect")
    is_candidate = col("suspect") & is_eligible
    candidates = _with_record_ids(flagged.where(is_candidate), folder)
    candidates = materialize(
        candidates.withColumn("sha256", sha2("payload", 256)), "suspects"
    )
    latest = F.max(struct("page_id", "url", "record_id")).alias("original")
    matched = lookup_join(
        candidates, candidates.groupBy("sha256").agg(latest), ["sha256"], "record_id"
    )
    original = expr("if(original.record_id = record_id, NULL, original)")
    non_candidates = _with_record_ids(flagged.where(~is_candidate), folder)
    return non_candidates.unionByName(
        matched.withColumn("original", original), allowMissingColumns=True
    )


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _pack_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return pack_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if original else payload)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return each file's ``uri``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest ``page_id``
    stores the payload and the others become revisits. Null IDs rank lowest, and among duplicate rows
    one becomes the response. Null HTML becomes an empty payload, a blank URL ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. Other columns are ignored, and empty
    input produces no files. Files are written atomically, and a retried task overwrites its own.

    Args:
        folder: output folder, which must be empty or not yet exist.
        archive_bytes: the size at which a task rolls over to a new file.
        captured_at: capture timestamp for all records. Defaults to now.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    root_uri = to_uri(spark, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(root_uri)
        members = (
            _pack_page(page, date) for batch in batches for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            name = (
                f"pages-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
            )
            with open_atomic_writer(filesystem, root, name) as archive:
                bytes_written = archive.write(first_member)
                while bytes_written < archive_bytes and (member := next(members, None)):
                    bytes_written += archive.write(member)
            yield pa.record_batch({"uri": [f"{root_uri}/{name}"]})

    records = _plan_records(pages, folder, min_revisit_bytes)
    sorted_records = records.sortWithinPartitions("page_id", "hash", "url")
    return materialize(
        sorted_records.mapInArrow(write_partition, "uri string"), "archives"
    )


def resolve_pages(records: DataFrame) -> DataFrame:
    """Return each archived page's payload size and digest, resolving revisits to their responses.

    ``refers_to`` is the ``page_id`` of a revisit's response. A revisit has a ``problem`` if that
    response is missing or its payload doesn't match the revisit's declared digest.
    """
    pages = records.where(
        "problem IS NOT NULL OR record_type IN ('response', 'revisit')"
    )
    pages = pages.selectExpr(
        "try_cast(try_element_at(headers, 'page-id') AS bigint) AS page_id",
        "try_element_at(headers, 'warc-payload-digest') AS stated",
        *(
            "payload_bytes",
            "payload_digest",
            "record_type",
            "record_id",
            "original_id",
            "problem",
        ),
    )
    pages = materialize(pages, "warc-index")
    non_revisits = pages.where("record_type IS DISTINCT FROM 'revisit'")
    originals = non_revisits.groupBy(col("record_id").alias("original_id")).agg(
        F.max(struct("payload_digest", "payload_bytes", "page_id")).alias("original")
    )
    revisits = pages.where("record_type = 'revisit'")
    problem_sql = (
        "CASE WHEN original IS NULL THEN 'its response is missing' "
        "WHEN stated != 'sha1:' || original.payload_digest THEN 'its response differs' END"
    )
    resolved = lookup_join(
        revisits, originals, ["original_id"], "record_id"
    ).selectExpr(
        *(
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
        ),
        "original.page_id AS refers_to",
        f"coalesce(problem, {problem_sql}) AS problem",
    )
    direct = non_revisits.withColumn("refers_to", lit(None).cast("bigint"))
    return direct.select(*resolved.columns).union(resolved)


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and report the result for each page."""
    pages = read_corpus(spark, data_dir, "pages")
    archives = write_warc(pages, output or create_scratch_folder(spark, "warc"))
    return resolve_pages(read_warc(archives, payloads=False))
