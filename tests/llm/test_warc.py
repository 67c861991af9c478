"""Tests for WARC round trips through Spark and for reading corrupt files. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from pagetide.llm.warc.archives import read_archives, resolve_revisits, write_archives
from pagetide.llm.warc.records import encode_record, read_records
from pagetide.sources.folders import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes = b"body", **fields: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **fields}, block)


def corrupt_record(member: bytes, old: bytes, new: bytes) -> bytes:
    """Replace bytes in a record to corrupt it while keeping its gzip member valid."""
    return gzip.compress(gzip.decompress(member).replace(old, new))


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        entry.get("error") or entry["payload"]
        for entry in read_records(io.BufferedReader(io.BytesIO(archive)))
    ]


def test_content_length_delimits_records_with_arbitrary_payloads():
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n", record()]
    blocks += [random.Random(0).randbytes(300_000), bytes(10**6)]
    assert read_payloads_or_errors(b"".join(map(record, blocks))) == blocks
    assert read_payloads_or_errors(
        gzip.compress(gzip.decompress(record(b"one") + record(b"two")))
    ) == [b"one", b"two"]
    assert read_payloads_or_errors(b"") == []


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (corrupt_record(record(), b"body", b"b0dy"), "bad_block_digest"),
        (
            record(
                **{
                    "WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'other').hexdigest()}"
                }
            ),
            "bad_payload_digest",
        ),
        (corrupt_record(record(), b"Length: 4", b"Length: 9"), "bad_length"),
        (corrupt_record(record(), b"Length: 4", b"Length: x"), "bad_length"),
        (corrupt_record(record(), b"WARC/", b"HTTP/"), "bad_header"),
        (record()[:-8] + bytes(8), "bad_gzip"),
        (b"noise" * 10_000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    assert read_payloads_or_errors(record(b"before") + damaged + record(b"after")) == [
        b"before",
        error,
        b"after",
    ]


def test_reader_reports_truncated_file():
    assert read_payloads_or_errors(record(b"whole") + record()[:-12]) == [
        b"whole",
        "truncated",
    ]


def test_round_trip_deduplicates_identical_payloads(spark, tmp_path, at_any_size):
    long_html = "é😀\r\n\r\n" * 100_000
    pages = [(n, f"https://a.example/{n}", "<p>same</p>") for n in range(30)]
    pages += [
        (40, "https://a.example/é x\r\nWARC-Type: x", long_html),
        (41, None, None),
        (42, "", ""),
        (None, None, long_html),
    ]
    pages += [(50, None, "twice")] * 2
    original_ids = {"<p>same</p>": 29, long_html: 40, "": 42, "twice": 50}
    archive_dir = str(tmp_path / "two words")
    write_archives(table(spark, PAGE_SCHEMA, pages), archive_dir)
    records_df = materialize(read_archives(spark, archive_dir), "records")

    def make_expected_row(page_id: int | None, html: str) -> tuple:
        digest = (
            "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        )
        record_fields = (
            ("response", None, html.encode())
            if original_ids[html] == page_id
            else ("revisit", original_ids[html], None)
        )
        return page_id, len(html.encode()), digest, *record_fields, None

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
        "error",
    ]
    assert_same_rows(
        resolve_revisits(records_df).select(columns),
        [make_expected_row(n, html or "") for n, _, html in pages],
    )

    ((file_path, offset),) = collect_rows(
        records_df.filter("page_id = 40").select("file", "offset")
    )
    bytes_from_offset = gzip.decompress(
        (tmp_path / "two words" / file_path.rpartition("/")[2]).read_bytes()[offset:]
    )
    header = bytes_from_offset.partition(b"\r\n\r\n")[0]
    assert (
        b"WARC-Target-URI: https://a.example/%C3%A9%20x%0D%0AWARC-Type:%20x\r\n"
        in header
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGE_SCHEMA, pages), archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    assert_same_rows(
        read_archives(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .select("page_id"),
        [(3,)],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()
