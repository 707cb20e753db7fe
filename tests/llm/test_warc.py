"""Round-trip tests for WARC archives, using synthetic pages and deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark import TaskContext

from brackish.llm import queries, warc
from brackish.llm.audits import compute_page_digests
from brackish.llm.warc import read_archives, write_archives
from brackish.llm.warc_records import read_records, compress_record
from brackish.session import session_settings
from tests.llm.support import NO_BROADCAST_CONF, sample_rows, table
from tests.support import assert_same_rows

RANDOM_BYTES = random.Random(14).randbytes(200_000)
VALID_RECORD = compress_record(
    {"WARC-Type": "resource"}, b"sound\r\n\r\nWARC/1.1\r\n\r\n"
)


def make_modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new, 1))


def expected_digests(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    digests = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            page_id not in (None, original_id) and len(payload) >= min_revisit_bytes
        )
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        digests.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
                None,
            )
        )
    return digests


@pytest.mark.parametrize(
    ("member", "fault"),
    [
        (compress_record({}, RANDOM_BYTES), None),
        (compress_record({}, bytes(2_500_000)), None),
        (compress_record({}, b""), None),
        (
            compress_record(
                {"WARC-Payload-Digest": f"SHA-256:{hashlib.sha256(b'x').hexdigest()}"},
                b"x",
            ),
            None,
        ),
        (
            compress_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "wrong payload digest",
        ),
        (compress_record({}, bytes(4_000_000)), "oversized"),
        (make_modified_record(b"sound", b"bound"), "wrong block digest"),
        (make_modified_record(b"sound", b"unsound"), "wrong length"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "bad header"),
        (VALID_RECORD[:-8] + bytes(8), "corrupt gzip"),
        (b"no gzip at all" * 10_000, "corrupt gzip"),
    ],
    ids=lambda value: str(len(value)) if isinstance(value, bytes) else value,
)
def test_validates_record_without_affecting_adjacent_records(member, fault):
    first, middle, last = read_records(
        io.BytesIO(VALID_RECORD + member + VALID_RECORD), max_record_bytes=3_000_000
    )
    assert (middle.offset, middle.length, middle.fault) == (
        len(VALID_RECORD),
        len(member),
        fault,
    )
    assert first.payload == last.payload == b"sound\r\n\r\nWARC/1.1\r\n\r\n"


def test_reads_complete_records_from_truncated_archive():
    assert [
        record.fault
        for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-1]))
    ] == [None, "truncated"]
    assert list(read_records(io.BytesIO())) == []


@pytest.mark.parametrize(
    ("min_revisit_bytes", "settings"), [(0, {}), (5, NO_BROADCAST_CONF)]
)
def test_edge_case_pages_round_trip_byte_for_byte(
    spark, tmp_path, min_revisit_bytes, settings
):
    long_page = "é\r\n\r\n" + RANDOM_BYTES.hex()
    rows = [
        (5, None, None),
        (4, "", ""),
        (3, "http://example.org/é\r\nWARC-Type: forged", long_page),
    ]
    rows += [
        (None, "http://example.org/", "<p>hot"),
        *[(9, "http://example.org/", "<p>hot")] * 2,
    ]
    rows += [
        (page_id, f"http://example.org/{page_id}", "<p>hot")
        for page_id in range(10, 900)
    ]
    output_dir = str(tmp_path / "new archives")
    with session_settings(spark, settings):
        manifest = write_archives(
            table(spark, rows, "pages").repartition(3), output_dir, min_revisit_bytes
        ).collect()
    records_df = read_archives(spark, output_dir)
    assert_same_rows(
        compute_page_digests(records_df), expected_digests(rows, min_revisit_bytes)
    )
    assert_same_rows(
        records_df.groupBy("archive").sum("length"),
        [(row.archive, row.n_bytes) for row in manifest],
    )

    records = records_df.collect()
    payloads = {row.headers["warc-record-id"]: row.payload for row in records}
    assert long_page.encode() in payloads.values()
    revisited = {
        payloads[row.headers["warc-refers-to"]]
        for row in records
        if row.headers["warc-type"] == "revisit"
    }
    assert revisited - {b""} == {b"<p>hot"}
    with pytest.raises(FileExistsError):
        write_archives(table(spark, rows, "pages"), output_dir)


def test_task_retry_after_write_does_not_duplicate_archive(
    spark, tmp_path, monkeypatch
):
    write_archive = warc._write_archive

    def write_then_fail_once(*args):
        yield from write_archive(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(warc, "_write_archive", write_then_fail_once)
    rows = [(page_id, None, f"page {page_id % 5}") for page_id in range(20)]
    output_dir = str(tmp_path / "archives")
    write_archives(table(spark, rows, "pages").repartition(2), output_dir)
    assert_same_rows(
        compute_page_digests(read_archives(spark, output_dir)), expected_digests(rows)
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(
        table(spark, [], "pages"), str(tmp_path / "archives")
    ).isEmpty()
    assert read_archives(spark, str(tmp_path / "archives")).isEmpty()


def test_sample_pages_round_trip(spark, sample_dir):
    assert_same_rows(
        queries.archived_pages(spark, sample_dir),
        expected_digests(sample_rows(sample_dir, "pages")),
    )
