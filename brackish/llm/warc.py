"""WARC source and sink. Each `.warc.gz` file is streamed by a single task, one record at a time.

The directory must be accessible to all executors, on a file system supported by both Spark and pyarrow.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.llm.batches import map_rows
from brackish.llm.frames import materialize_lookup
from brackish.llm.warc_records import (
    MAX_RECORD_BYTES,
    format_digest,
    read_records,
    compress_record,
)
from brackish.scratch import materialize
from brackish.sources.filesystem import SharedPath

RECORD_SCHEMA = (
    "archive string, offset long, length long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, fault string"
)
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all WARC records under `folder` as `(archive, offset, length, headers, http_headers, payload, fault)`.

    Lengths and digests are validated. An invalid record has a `fault` and no content, and does not abort the read.
    Header names are lowercased. The result is empty if the folder has no archives.
    """

    def read_partition(archives: Iterator[tuple]) -> Iterator[tuple]:
        for (archive,) in archives:
            filesystem, path = _resolve_filesystem(archive)
            with filesystem.open_input_file(path) as stream:
                yield from (
                    (archive, *record)
                    for record in read_records(stream, max_record_bytes)
                )

    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return map_rows(files.select("path"), read_partition, RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to a new folder and return `(archive, n_records, n_bytes)`.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the smallest ID is written as a response record and the rest as revisit records referring to it. Rows
    with that same ID or a null ID are also written as responses. Invalid URI characters are percent-encoded, and a null
    URL becomes `about:blank`. Pages are never truncated, extra columns are ignored, and empty input writes no archive.

    Each task writes one archive to a temporary file and renames it on completion, so a retry replaces earlier output.
    """
    output_dir = SharedPath(pages.sparkSession, folder)
    if output_dir.child_names():
        raise FileExistsError(folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))

    eligible_df = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    id_ranges = eligible_df.groupBy("content").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = materialize_lookup(
        id_ranges.filter("original < last").drop("last"),
        "originals",
        F.length("content"),
    )
    is_revisit = F.col("original") < F.col("page_id")
    records = pages.join(originals, "content", "left").select(
        "page_id",
        "url",
        F.when(is_revisit, F.col("original")).alias("original"),
        F.length("payload").alias("n_bytes"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_archive, output_dir.qualified(), date)
    manifest = materialize(
        map_rows(records, write_fn, "archive string, n_records long, n_bytes long"),
        "archives",
    )
    (output_dir / "_SUCCESS").publish_text("")
    return manifest


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop location to a pyarrow file system and path. Hadoop paths are unescaped and use 's3a' for S3."""
    scheme, _, rest = quote(location, safe="/:@").partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _write_archive(folder: str, date: str, pages: Iterator[tuple]) -> Iterator[tuple]:
    if (first_page := next(pages, None)) is None:
        return
    (filesystem, path), task_context = _resolve_filesystem(folder), TaskContext.get()
    filename = f"part-{task_context.partitionId():05}.warc.gz"
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}.draft"
    filesystem.create_dir(path)
    n_records = n_bytes = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for page in chain([first_page], pages):
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(
                _build_page_member(date, *page)
            )
    filesystem.move(temp_path, f"{path}/{filename}")
    yield f"{folder}/{filename}", n_records, n_bytes


def _build_page_member(
    date: str,
    page_id: int | None,
    url: str | None,
    original_id: int | None,
    n_bytes: int,
    sha1: bytes,
    payload: bytes,
) -> bytes:
    digest = format_digest(sha1)

    def make_urn(page_key: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_key}').urn}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_urn(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if original_id is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_urn(original_id),
            REFERS_TO_PAGE_ID: original_id,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    return compress_record(headers, http_head.encode() + payload)
